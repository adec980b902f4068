"""Plan shape: date filters reach the Parquet scan, reports read only the columns they use,
and no batch report runs Python on the executors."""

import re

import pytest

from shopledger import jobs


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


DATED = ["earnings_series", "refund_series", "range_totals", "export_daily_sales", "top_customers", "sales_log",
         "file_download_series", "export_taxed_customers"]


@pytest.mark.parametrize("name", DATED)
def test_date_range_reaches_the_scan(spark, small, name):
    p = plan(getattr(jobs, name)(spark, small))
    assert "PushedFilters" in p and "GreaterThanOrEqual(date_created" in p


def test_scan_reads_only_used_columns(spark, small):
    p = plan(jobs.earnings_series(spark, small))
    schemas = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("payment_key" not in s and "meta" not in s and "email" not in s for s in schemas)


def test_download_log_is_shuffled_once_for_its_users(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(jobs.export_download_history(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^]]*\bip#[^]]*\]\nArguments: hashpartitioning\(([^\n]*)", p)
    assert len(keys) == 3 and sum("product_id" in k for k in keys) == 2


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapGroupsInArrow")


@pytest.mark.parametrize("name", sorted(n for n in dir(jobs) if not n.startswith("_")
                                        and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
                                        and n not in {"abuse_flags", "number_orders", "resolve_customers",
                                                      "apply_refunds"}))
def test_batch_reports_stay_on_the_jvm(spark, small, name):
    p = plan(getattr(jobs, name)(spark, small))
    assert not any(node in p for node in PYTHON_NODES)
