"""Refund requests, custom reports and exports and notes on rows the tests build."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import custom, maintenance, pricing, refunds
from shopledger.plans.report_filter import ReportFilter
from shopledger.sources import publish
from tests.conftest import make_store, make_table


@pytest.fixture(scope="module")
def shop(spark):
    orders = [dict(id=1, type="sale", status="complete", rate="1", subtotal="100", tax="10", total="110",
                   customer_id=5, date_created="2024-01-01 00:00:00", gateway="stripe", currency="USD"),
              dict(id=2, type="sale", status="pending", rate="1", subtotal="20", tax="0", total="20",
                   customer_id=5, date_created="2024-01-02 00:00:00", gateway="stripe", currency="USD")]
    items = [dict(id=10, parent=0, order_id=1, product_id=3, quantity=2, subtotal="60", discount="0", tax="6",
                  total="66", rate="1", status="complete", cart_index=0),
             dict(id=11, parent=0, order_id=1, product_id=4, quantity=1, subtotal="40", discount="0", tax="4",
                  total="44", rate="1", status="complete", cart_index=1),
             dict(id=20, parent=0, order_id=2, product_id=3, quantity=1, subtotal="20", discount="0", tax="0",
                  total="20", rate="1", status="pending", cart_index=0)]
    return make_store(spark, store_orders=orders, order_items=items)


def requests_df(spark, rows):
    return spark.createDataFrame(
        [(r, o, dt.datetime(2024, 2, d), i, q, Decimal(s), Decimal(t), Decimal(tot)) for r, o, d, i, q, s, t, tot in rows],
        "request_id string, order_id long, requested_at timestamp, item_id long, quantity int, "
        "subtotal decimal(18,9), tax decimal(18,9), total decimal(18,9)")


def test_earliest_valid_request_per_order_is_accepted(spark, shop):
    req = requests_df(spark, [("a", 1, 1, 10, 1, "30", "3", "33"), ("b", 1, 2, 11, 1, "40", "4", "44"),
                              ("c", 1, 3, 10, 1, "99", "3", "102"), ("d", 2, 1, 20, 1, "20", "0", "20"),
                              ("e", 1, 4, 20, 1, "1", "0", "1")])
    got = {r.request_id: (r.state, r.reason) for r in refunds.validate_requests(shop, req).collect()}
    assert got["a"] == ("accepted", None)
    assert got["b"] == ("deferred", None)
    assert got["c"] == ("rejected", "subtotal_exceeds")
    assert got["d"] == ("rejected", "status")
    assert got["e"] == ("rejected", "unknown_line")


def test_full_refund_marks_sale_refunded_and_nets_to_zero(spark, shop):
    req = requests_df(spark, [("all", 1, 1, 10, 2, "60", "6", "66"), ("all", 1, 1, 11, 1, "40", "4", "44")])
    orders, lines, _ = refunds.refund_rows(shop, req)
    head = orders.collect()
    assert len(head) == 1 and head[0].total == Decimal("-110") and head[0].order_number == "1-R-1"
    assert head[0].id > 2 and sorted(r.parent for r in lines.collect()) == [10, 11]
    line_status, sale_status = refunds.refunded_statuses(shop, lines)
    assert {r.status for r in line_status.filter("id IN (10, 11)").collect()} == {"refunded"}
    assert sale_status.collect()[0].status == "refunded"
    after = shop.with_tables(store_orders=shop.store_orders.unionByName(orders, allowMissingColumns=True),
                             order_items=shop.order_items.unionByName(lines, allowMissingColumns=True))
    balance = pricing.order_balances(after).filter("product_id IS NULL AND order_id = 1").first().balance
    assert balance == 0


def test_partial_refund_keeps_money_on_the_line(spark, shop):
    req = requests_df(spark, [("p", 1, 1, 10, 1, "30", "3", "33")])
    _, lines, _ = refunds.refund_rows(shop, req)
    line_status, sale_status = refunds.refunded_statuses(shop, lines)
    assert line_status.filter("id = 10").first().status == "partially_refunded"
    assert sale_status.first().status == "partially_refunded"


def test_lines_of_one_request_count_together(spark, shop):
    req = requests_df(spark, [("twice", 1, 1, 10, 1, "40", "3", "43"), ("twice", 1, 1, 10, 1, "40", "3", "43")])
    assert refunds.validate_requests(shop, req).first().reason == "subtotal_exceeds"


def test_recorded_full_refund_was_valid(spark, shop):
    refunded = make_store(
        spark, store_orders=[dict(id=1, type="sale", status="refunded", total="11"),
                             dict(id=2, type="refund", parent=1, status="complete", total="-11", date_created="2024-01-05 00:00:00")],
        order_items=[dict(id=10, parent=0, order_id=1, quantity=1, subtotal="10", discount="0", tax="1", total="11", status="refunded"),
                     dict(id=11, parent=10, order_id=2, quantity=-1, subtotal="-10", discount="0", tax="-1", total="-11", status="complete")])
    row = refunds.validate_refunds(refunded).first()
    assert (row.state, row.reason) == ("accepted", None)


def test_refund_of_a_fee_writes_orders_lines_and_adjustments(spark, shop, tmp_path):
    fee = dict(id=7, parent=0, object_id=1, object_type="order", type="fee", type_key="wrap", subtotal="5", tax="0", total="5", rate="1")
    orders = shop.store_orders.withColumn("total", F.when(F.col("id") == 1, 115).otherwise(F.col("total")).cast("decimal(18,9)"))
    store = shop.with_tables(order_adjustments=make_table(spark, "order_adjustments", [fee]), store_orders=orders)
    lines = requests_df(spark, [("all", 1, 1, 10, 2, "60", "6", "66"), ("all", 1, 1, 11, 1, "40", "4", "44")])
    asked = lines.withColumn("kind", F.lit("item"))
    for name, requests, status in (
            ("lines", asked, "partially_refunded"),
            ("all", asked.union(requests_df(spark, [("all", 1, 1, 7, 1, "5", "0", "5")]).withColumn("kind", F.lit("adjustment"))), "refunded")):
        row = publish.refunded_orders(store, f"{tmp_path}/{name}", requests=requests).first()
        assert row.sale_status == status and row.subtotal == -100
    assert row.total == -115
    after = {n: {r.id: r for r in spark.read.parquet(f"{tmp_path}/all/{n}.parquet").collect()}
             for n in ("store_orders", "order_items", "order_adjustments")}
    assert after["store_orders"][1].status == "refunded" and after["store_orders"][2].status == "pending"
    assert after["order_items"][10].status == after["order_items"][11].status == "refunded"
    new, = (r for r in after["order_adjustments"].values() if r.id != 7)
    assert (new.parent, new.object_id, new.type_key, new.total) == (7, row.refund_id, "wrap", -5)
    again = shop.with_tables(**{n: spark.read.parquet(f"{tmp_path}/all/{n}.parquet") for n in after})
    assert refunds.validate_requests(again, requests).first().state == "rejected"


def test_custom_report_as_series_and_table(spark, shop):
    f = ReportFilter(start="2024-01-01", end="2024-03-01", statuses=("complete", "pending"))
    series = custom.custom_report(shop, f, {"n": F.count(F.lit(1))}, grain="month").collect()
    assert sorted((str(r.bucket), r.n) for r in series) == [("2024-01-01", 2), ("2024-02-01", 0)]
    table = custom.custom_report(shop, f, {"units": F.sum("units")}, by=["gateway"]).collect()
    assert [(r.gateway, r.units) for r in table] == [("stripe", 4)]


def test_custom_export_rewrites_adds_and_drops(spark, shop):
    out = custom.custom_export(shop.store_orders.select("id", "status", "total"),
                               add={"double": F.col("total") * 2}, drop=("status",),
                               keep=F.col("id") == 1, transform=lambda d: d.withColumn("tag", F.lit("x")))
    r = out.collect()
    assert out.columns == ["id", "total", "double", "tag"] and len(r) == 1 and r[0].double == Decimal("220")


def test_changes_upsert_and_delete(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    changes = spark.createDataFrame([(2, "B", 1, "update"), (2, "BB", 2, "update"), (1, None, 1, "delete"),
                                     (3, "c", 1, "insert")], "id long, v string, version long, op string")
    got = sorted(tuple(r) for r in maintenance.apply_changes(base, changes).collect())
    assert got == [(2, "BB"), (3, "c")]
