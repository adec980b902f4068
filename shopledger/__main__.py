"""Run one job from the command line.

    python -m shopledger JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N] [--tables FOLDER]
                         [--master local[*]]

ROOT is the folder with one ``<table>.parquet`` per store table. Without
``--out`` the first rows are printed; with it the whole result is written
(the folder must not exist yet). Jobs that change tables or hand out files put
these in the folder given by ``--tables``, else in one under the shared work folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopledger import jobs
from shopledger.session import build_session
from shopledger.sources.exports import write_export, write_json_lines


def main(argv: list[str] | None = None) -> int:
    names = sorted(n for n in dir(jobs) if not n.startswith("_")
                   and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
    p = argparse.ArgumentParser(prog="python -m shopledger", description="Run one store job.")
    p.add_argument("job", choices=names)
    p.add_argument("root")
    p.add_argument("--out")
    p.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--tables")
    p.add_argument("--master", default="local[*]")
    args = p.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.tables and "folder" not in inspect.signature(job).parameters:
        p.error(f"{args.job} writes no tables")
    where = {"folder": args.tables} if args.tables else {}
    spark = build_session(args.master)
    df = job(spark, args.root, **where)
    if not args.out:
        df.show(args.show, truncate=False)
    elif args.format == "csv":
        write_export(df, args.out)
    elif args.format == "json":
        write_json_lines(df, args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
