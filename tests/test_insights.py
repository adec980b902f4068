"""Buyer reports, erasure and small jobs on rows made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions.text import normalize_locations
from shopledger.operators import custom, erasure, insights, maintenance, pricing
from shopledger.sources import publish
from tests.conftest import make_store
from tests.test_ledger_changes import sale


def test_companions_are_ranked(spark):
    store = make_store(spark, store_orders=[sale(k) for k in range(1, 5)] + [sale(9, status="failed")],
                       order_items=[dict(id=n, order_id=o, product_id=p) for n, (o, p) in enumerate([(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 3), (4, 4), (9, 1), (9, 4)])])
    got = {(r.product_id, r.other_id): (r.sales, round(r.share, 4), round(r.lift, 4), r.position) for r in insights.bought_together(store).collect()}
    assert got == {(1, 2): (2, 0.6667, 1.3333, 1), (2, 1): (2, 1.0, 1.3333, 1), (1, 3): (1, 0.3333, 1.3333, 2), (3, 1): (1, 1.0, 1.3333, 1)}


def test_cohorts_have_a_row_for_every_month(spark):
    dates = [(1, "2024-01-31"), (1, "2024-03-01"), (2, "2024-01-01"), (3, "2024-03-31"), (0, "2024-04-01")]
    store = make_store(spark, store_orders=[sale(k, customer_id=c, date_created=f"{d} 23:00:00") for k, (c, d) in enumerate(dates)])
    got = [(str(r.cohort)[:7], r.months_after, r["size"], r.customers, r.earnings, r.retention) for r in sorted(insights.cohort_retention(store).collect())]
    assert got == [("2024-01", 0, 2, 2, 20, 1.0), ("2024-01", 1, 2, 0, 0, 0.0), ("2024-01", 2, 2, 1, 10, 0.5), ("2024-03", 0, 1, 1, 10, 1.0)]


def test_every_broken_discount_rule_is_named(spark):
    store = make_store(spark, discounts=[dict(id=1, start_date="2024-01-02 00:00:00", end_date="2024-01-04 00:00:00", min_charge_amount=5, max_uses=2, once_per_customer=True)],
                       store_orders=[sale(k, date_created=f"2024-01-0{k} 00:00:00", subtotal=9 - 2 * k, customer_id=k % 2, rate=2) for k in (1, 2, 3, 5)],
                       order_adjustments=[dict(id=n, type="discount", object_type="order", object_id=o, type_id=1, total=1) for n, o in enumerate((1, 1, 2, 3, 5))])
    rows = insights.discount_breaches(store).collect()
    assert {(r.order_id, r.rule) for r in rows} == {(1, "early"), (3, "minimum"), (3, "max_uses"), (3, "once"), (5, "late"), (5, "minimum"), (5, "max_uses"), (5, "once")}
    assert {r.saved for r in rows if r.order_id == 1} == {1} and {r.saved for r in rows if r.order_id == 3} == {Decimal("0.5")}


def test_statuses_at_month_ends(spark):
    change = dict(source="store", event_type="status_change", order_id=1)
    store = make_store(spark, store_orders=[sale(1, date_created="2024-01-10 00:00:00", status="refunded"), sale(2, date_created="2024-02-01 00:00:00", status="failed"), sale(3, date_created="2021-01-01 00:00:00")],
                       order_events=[change | dict(event_id="b", event_time="2024-03-01 00:00:00", status_from="complete", status_to="refunded"),
                                     change | dict(event_id="a", event_time="2024-01-20 00:00:00", status_from="pending", status_to="complete"),
                                     change | dict(event_id="c", event_time="2024-01-20 00:00:00", status_from="x", status_to="on_hold")])
    got = {(str(r.month)[:7], r.status): r.sales for r in insights.month_end_statuses(store, "2023-12-01", "2024-03-01").collect()}
    assert got == {("2023-12", "complete"): 1, ("2024-01", "complete"): 1, ("2024-01", "on_hold"): 1, ("2024-02", "complete"): 1, ("2024-02", "on_hold"): 1, ("2024-02", "failed"): 1,
                   ("2024-03", "complete"): 1, ("2024-03", "refunded"): 1, ("2024-03", "failed"): 1}


def test_erased_customers_leave_amounts_only(spark, tmp_path):
    store = make_store(spark, store_customers=[dict(id=1, status="disabled", name="Ann", email="a@x.example"), dict(id=2, status="active", name="Bo")],
                       store_orders=[sale(1, ip="1.1.1.1"), sale(2, status="failed"), sale(3, status="pending"), sale(4, customer_id=2)],
                       order_items=[dict(id=k, order_id=k, total=5) for k in (1, 2, 3, 4)], order_adjustments=[dict(id=1, object_type="order_item", object_id=2), dict(id=2, object_type="order_item", object_id=1)],
                       order_addresses=[dict(id=k, order_id=k, name="Ann") for k in (1, 2, 3)], email_log=[dict(id=1, type="sent", object_id=1, email="a@x.example"), dict(id=2, type="bounce", object_id=1)])
    rows = {(r.source, r.id): r.action for r in publish.erased_customers(store, f"{tmp_path}/out").collect()}
    assert rows == {("store_customers", 1): "anonymize", ("store_orders", 1): "anonymize", ("store_orders", 2): "delete", ("order_addresses", 1): "anonymize", ("order_addresses", 2): "delete",
                    ("email_log", 1): "anonymize", ("order_items", 2): "delete", ("order_adjustments", 1): "delete"}
    orders = {r.id: (r.email, r.ip, r.total) for r in spark.read.parquet(f"{tmp_path}/out/store_orders.parquet").collect()}
    assert orders == {1: ("", "", 10), 3: ("a@x.example", None, 10), 4: ("a@x.example", None, 10)}
    assert {r.id: r.name for r in erasure.erased(store, "store_customers", erasure.erase_customers(store)).collect()} == {1: "", 2: "Bo"}


def test_changed_lines_affect_their_products(spark):
    store = make_store(spark, store_orders=[sale(1), sale(2, customer_id=2)], order_items=[dict(id=1, order_id=1, product_id=5, quantity=2), dict(id=2, order_id=2, product_id=6, quantity=1)])
    fewer = store.order_items.withColumn("quantity", F.lit(1))
    assert {tuple(r) for r in maintenance.affected_keys(store, store.store_orders, fewer).collect()} == {("customer", 1), ("product", 5)}
    moved = store.store_orders.withColumn("customer_id", F.when(F.col("id") == 2, 3).otherwise(F.col("customer_id")).cast("long"))
    assert {tuple(r) for r in maintenance.affected_keys(store, moved).collect()} == {("customer", 2), ("customer", 3), ("product", 6)}


def test_fees_of_a_cart(spark):
    fee = dict(type="fee", parent=0)
    store = make_store(spark, order_items=[dict(id=1, order_id=1, status="complete"), dict(id=2, order_id=1, status="refunded")],
                       order_adjustments=[fee | dict(id=1, object_type="order", object_id=1, type_key="gift", total=3), fee | dict(id=2, object_type="order", object_id=1, type_key="gift", total=4),
                                          fee | dict(id=3, object_type="order_item", object_id=1, type_key="a", total=-1), fee | dict(id=4, object_type="order_item", object_id=2, type_key="b", total=9)])
    assert {tuple(r) for r in pricing.cart_fee_totals(store).collect()} == {(1, "fee", 1, 4), (1, "credit", 1, -1)}


def test_notes_reach_the_customer(spark):
    store = make_store(spark, store_orders=[sale(1, customer_id=5), sale(2, customer_id=0)])
    notes = spark.createDataFrame([("n1", "order", 1, "late"), ("n2", "order", 2, "guest"), ("n3", "customer", 5, "call")], "note_id string, object_type string, object_id long, content string") \
        .withColumn("date_created", F.current_timestamp())
    assert {(r.customer_id, r.note_id) for r in custom.customer_notes(store, notes).collect()} == {(5, "n1"), (5, "n3")}


def test_places_become_codes_and_names(spark):
    places = spark.createDataFrame([("DE", "Germany", None, None), ("DE", "Germany", "BY", "Bavaria"), ("US", "United States", None, None), ("US", "United States", "BY", "Bayou")],
                                   "country_code string, country_name string, region_code string, region_name string")
    rows = spark.createDataFrame([(1, " germany", "BAVARIA"), (2, "Atlantis", "Bavaria"), (3, None, None), (4, "United States", "Bavaria")], "id int, country string, region string")
    assert {tuple(r) for r in normalize_locations(rows, places).collect()} == {(1, "DE", "BY"), (2, "Atlantis", "Bavaria"), (3, None, None), (4, "US", "Bavaria")}
    codes = spark.createDataFrame([(1, "us", "by ")], "id int, country string, region string")
    assert tuple(normalize_locations(codes, places, to="name").first()) == (1, "United States", "Bayou")
