"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shopledger",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the store jobs assume.

    UTC session time, adaptive execution with partition coalescing and skew
    join splitting, and no web UI.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints and intermediate tables of one run.

    It lives under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). Only a local session without that setting gets
    a folder of its own, made here and registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="shopledger-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    path = os.path.join(root.removeprefix("file:"), f"{name}-{uuid.uuid4().hex}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
