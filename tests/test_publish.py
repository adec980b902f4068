"""Jobs that change tables or hand out files write them, and running one on its own tables changes nothing more."""

import json
import os

import pytest

from shopledger import jobs
from shopledger.sources import publish
from shopledger.sources.store import open_store
from tests.conftest import make_store

DAY = "2022-01-01 00:00:00"


def tables(spark, folder):
    """The store tables that a job wrote."""
    from shopledger.sources.schemas import SCHEMAS
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in SCHEMAS if os.path.exists(f"{folder}/{n}.parquet")}


def listed(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("job, table", [
    (publish.status_changes, "store_orders"), (publish.completed_orders, "discounts"),
    (publish.completed_orders, "store_orders"), (publish.completed_orders, "order_items"),
    (publish.abandoned_orders, "store_orders"), (publish.promoted_dates, "store_orders"),
    (publish.single_current, "customer_emails"), (publish.recalculated_orders, "store_orders"),
    (publish.customer_figures, "store_customers"), (publish.filled_aliases, "customer_emails"),
    (publish.filled_discounts, "order_adjustments"), (publish.filled_downloads, "file_downloads"),
    (publish.without_disabled_customers, "store_orders"), (publish.retained_logs, "order_events")])
def test_second_run_changes_nothing(spark, small, tmp_path, job, table):
    store = open_store(spark, small)
    job(store, f"{tmp_path}/first")
    once = tables(spark, f"{tmp_path}/first")
    assert once[table].columns == store.table(table).columns
    job(store.with_tables(**once), f"{tmp_path}/second")
    twice = tables(spark, f"{tmp_path}/second")
    assert once[table].exceptAll(twice[table]).isEmpty() and twice[table].exceptAll(once[table]).isEmpty()


def test_orders_keep_their_rows_and_previous_status(spark, tmp_path):
    store = make_store(spark, store_orders=[
        dict(id=1, type="sale", status="failed", date_created=DAY),
        dict(id=2, type="sale", status="pending", date_created=DAY),
        dict(id=2, type="sale", status="pending", date_created=DAY),
        dict(id=None, type="sale", status="complete", date_created=DAY)])
    publish.trashed_orders(store, f"{tmp_path}/trash")
    trash = spark.read.parquet(f"{tmp_path}/trash/store_orders.parquet")
    assert listed(trash, "id", "status", "previous_status") == [
        (1, "trash", "failed"), (2, "pending", None), (2, "pending", None), (None, "complete", None)]
    publish.abandoned_orders(store, f"{tmp_path}/old")
    assert listed(spark.read.parquet(f"{tmp_path}/old/store_orders.parquet"), "id", "status") == [
        (1, "failed"), (2, "abandoned"), (2, "abandoned"), (None, "complete")]


def test_completion_counts_a_discount_use_once(spark, tmp_path):
    store = make_store(
        spark, store_orders=[dict(id=1, type="sale", status="complete", date_created=DAY)],
        order_events=[dict(event_id="a", source="store", event_type="status_change", order_id=1, status_to="complete", event_time=DAY)],
        order_adjustments=[dict(id=1, object_id=1, object_type="order", type="discount", type_id=5)],
        discounts=[dict(id=5, use_count=3), dict(id=6, use_count=1)],
        order_items=[dict(id=1, order_id=1, status="pending"), dict(id=2, order_id=1, status="refunded")])
    for folder in ("first", "second"):
        publish.completed_orders(store, f"{tmp_path}/{folder}")
        done = tables(spark, f"{tmp_path}/{folder}")
        assert listed(done["discounts"], "id", "use_count") == [(5, 4), (6, 1)]
        assert listed(done["order_items"], "id", "status") == [(1, "complete"), (2, "refunded")]
        store = store.with_tables(**done)


def test_new_rows_continue_the_ids(spark, tmp_path):
    store = make_store(
        spark, store_customers=[dict(id=1, email="a@shop.test"), dict(id=2, email=" B@shop.test ")],
        customer_emails=[dict(id=7, customer_id=1, email="A@shop.test", type="primary")])
    publish.filled_aliases(store, str(tmp_path))
    assert listed(tables(spark, tmp_path)["customer_emails"], "id", "customer_id", "email", "type") == [
        (7, 1, "A@shop.test", "primary"), (8, 2, "B@shop.test", "primary")]


def test_files_hold_every_returned_row(spark, small, tmp_path):
    for job, name in ((jobs.export_orders_csv, "orders.csv"), (jobs.export_taxed_orders, "taxed_orders.csv"),
                      (jobs.export_customers, "customers.csv")):
        rows = job(spark, small, f"{tmp_path}/{job.__name__}")
        back = spark.read.options(header=True, escape='"', multiLine=True).csv(f"{tmp_path}/{job.__name__}/{name}")
        assert back.columns == rows.columns and back.count() == rows.count() > 0
    for job, name in ((jobs.order_documents, "orders.json"), (jobs.customer_documents, "customers.json")):
        rows = job(spark, small, f"{tmp_path}/{job.__name__}")
        assert spark.read.text(f"{tmp_path}/{job.__name__}/{name}").count() == rows.count() > 0
    feed = jobs.product_feed(spark, small, f"{tmp_path}/feed")
    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/feed/products.json").collect()]
    assert len(lines) == feed.select("product_id").distinct().count()
    assert sum(len(x["offers"]) for x in lines) == feed.count()
