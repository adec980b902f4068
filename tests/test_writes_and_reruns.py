"""Jobs that write files produce the promised formats, and maintenance jobs change nothing on a second run."""

import glob
import os

from pyspark.sql import functions as F

from shopledger.operators import maintenance
from shopledger.sources import exports, load
from shopledger.sources.store import open_store
from tests.conftest import make_store


def test_typed_store_is_partitioned_by_month_with_quarantine(spark, small, tmp_path):
    store = open_store(spark, small)
    out = str(tmp_path / "typed")
    load.write_typed_store(store, out)
    months = glob.glob(os.path.join(out, "store_orders.parquet", "month=*"))
    assert len(months) >= 12
    back = spark.read.parquet(os.path.join(out, "store_orders.parquet"))
    assert back.filter(F.col("customer_id") == 0).count() == 0
    assert back.filter(F.col("status") == "publish").count() == 0
    assert back.count() == load.load_store(store).count()
    from shopledger.operators import series
    again = series.earnings_series(open_store(spark, out))
    assert sorted(again.collect()) == sorted(series.earnings_series(store).collect())


def test_quarantine_keeps_bad_orders_with_a_reason(spark):
    store = make_store(spark, store_orders=[
        dict(id=1, type="sale", status=" Publish ", rate="1", date_created="2024-01-01 00:00:00", customer_id=0),
        dict(id=2, type="gift", status="complete", rate="1", date_created="2024-01-01 00:00:00"),
        dict(id=3, type="sale", status="complete", rate="0", date_created="2024-01-01 00:00:00"),
        dict(id=4, type="sale", status="complete", rate="1", date_created=None)])
    clean, bad = load.load_orders(store)
    row = clean.collect()
    assert [(r.id, r.status, r.customer_id) for r in row] == [(1, "complete", None)]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [
        (2, "unknown type"), (3, "rate not above 0"), (4, "missing creation date")]


def test_order_export_csv_is_quoted_crlf_and_escaped(spark, tmp_path):
    # made-up rows for the test, including text a spreadsheet would run as a formula
    df = spark.createDataFrame([(1, "=HYPERLINK(x)", "plain"), (2, "@sum", 'say "hi"')], "id long, a string, b string")
    out = str(tmp_path / "csv")
    exports.write_export(df, out, single_file=True)
    part = [p for p in glob.glob(os.path.join(out, "part-*.csv"))]
    assert len(part) == 1
    raw = open(part[0], "rb").read().decode("utf-8")
    assert raw.startswith('"id","a","b"\r\n')
    assert '"\'=HYPERLINK(x)"' in raw and '"\'@sum"' in raw
    assert '"say ""hi"""' in raw
    assert "\n" not in raw.replace("\r\n", "")


def test_documents_write_as_json_lines(spark, small, tmp_path):
    docs = exports.customer_documents(open_store(spark, small))
    out = str(tmp_path / "json")
    exports.write_json_lines(docs, out)
    back = spark.read.json(out)
    assert back.count() == docs.count()


def test_status_merge_is_idempotent(spark, small):
    store = open_store(spark, small)
    merged = maintenance.merge_status_changes(store)
    again = maintenance.merge_status_changes(store.with_tables(
        store_orders=maintenance.apply_statuses(store.store_orders, merged)))
    assert again.filter("changed").count() == 0


def test_backfills_add_nothing_the_second_time(spark, small):
    store = open_store(spark, small)
    new_aliases = maintenance.backfill_customer_emails(store)
    aliases = store.customer_emails.unionByName(new_aliases, allowMissingColumns=True)
    assert maintenance.backfill_customer_emails(store.with_tables(customer_emails=aliases)).count() == 0
    rows = maintenance.backfill_discount_rows(store)
    adj = store.order_adjustments.unionByName(rows.withColumn("object_type", F.lit("order")), allowMissingColumns=True)
    assert maintenance.backfill_discount_rows(store.with_tables(order_adjustments=adj)).count() == 0


def test_completion_stamps_are_stable(spark, small):
    store = open_store(spark, small)
    first = maintenance.complete_orders(store)
    stamped = store.store_orders.join(first.select("id", F.col("date_completed").alias("dc"),
                                                   F.col("date_refundable").alias("dr")), "id", "left") \
        .withColumn("date_completed", F.coalesce("dc", "date_completed")) \
        .withColumn("date_refundable", F.coalesce("dr", "date_refundable")).drop("dc", "dr")
    second = maintenance.complete_orders(store.with_tables(store_orders=stamped))
    assert sorted(first.collect()) == sorted(second.collect())


def test_affected_keys_shortcut_matches_full_comparison(spark, small):
    store = open_store(spark, small)
    after = maintenance.apply_statuses(store.store_orders, maintenance.merge_status_changes(store))
    quick = sorted(tuple(r) for r in maintenance.affected_keys(store).collect())
    full = sorted(tuple(r) for r in maintenance.affected_keys(store, after).collect())
    assert quick == full and len(quick) > 0


def test_command_line_writes_a_job(spark, small, tmp_path):
    from shopledger.__main__ import main
    out = str(tmp_path / "taxes")
    assert main(["tax_by_year", small, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["year", "tax"] and back.count() >= 1
