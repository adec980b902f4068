"""Discount rules, report filters, ownership, full refunds and ledger batches on rows made up for the tests."""

import pytest

from shopledger.operators import finders, full_refunds, ledger, listings, maintenance, metrics, ownership, pricing
from shopledger.plans.report_filter import ReportFilter, filter_store
from shopledger.session import work_dir
from shopledger.sources import publish
from tests.conftest import make_store


def test_first_fitting_discount_rule_decides(spark):
    need = [{"product_id": 1, "price_id": None}]
    codes = {1: dict(scope="global", excluded=[1], required=need), 2: dict(scope="not_global", required=need, categories=[9]), 3: dict(scope="not_global", required=[{"product_id": 2, "price_id": 5}]),
             4: dict(scope="global", categories=[9]), 5: dict(scope="not_global"), 6: dict(scope="global", amount_type="flat", required=need, categories=[9]),
             7: dict(scope="global", required=[{"product_id": 2, "price_id": 5}])}
    store = make_store(spark, discounts=[dict(id=k, amount_type="percent") | v for k, v in codes.items()],
                       order_items=[dict(id=10, order_id=1, product_id=1, parent=0), dict(id=11, order_id=1, product_id=2, price_id=5, parent=0)],
                       products=[dict(id=1), dict(id=2, terms=[{"term_id": 9, "taxonomy": "t", "name": "n", "slug": "s", "parent": 0}])],
                       order_adjustments=[dict(id=k, type="discount", object_type="order", object_id=1, type_id=k) for k in codes])
    got = {(r.item_id, r.discount_id): r.eligible for r in pricing.discount_eligibility(store).collect()}
    assert [got[10, k] for k in codes] == [False, True, False, False, True, False, True]
    assert [got[11, k] for k in codes] == [True, False, True, True, True, True, True]


def test_discount_uses_are_counted_once(spark, tmp_path):
    event = dict(source="store", event_type="status_change", status_to="complete", event_time="2024-01-02 00:00:00")
    store = make_store(spark, store_orders=[dict(id=k, type="sale", date_completed="2024-01-02 00:00:00") for k in (1, 2, 3)],
                       order_events=[event | dict(event_id=f"e{k}", order_id=k) for k in (1, 2)], discounts=[dict(id=5, use_count=3)],
                       order_adjustments=[dict(id=k, type="discount", object_type="order", object_id=o, type_id=5) for k, o in ((1, 1), (2, 1), (3, 2), (4, 3))])
    for folder in ("first", "second"):
        publish.completed_orders(store, f"{tmp_path}/{folder}")
        store = store.with_tables(**{n: spark.read.parquet(f"{tmp_path}/{folder}/{n}.parquet") for n in ("store_orders", "discounts", "order_items")})
        assert [r.use_count for r in store.discounts.collect()] == [5]


def sale(id, **more):
    return dict(id=id, parent=0, type="sale", status="complete", customer_id=1, user_id=10, email="a@x.example", currency="USD", rate=1, total=10, tax=1, subtotal=9, discount=0,
                gateway="g", mode="live", date_created="2024-02-01 00:00:00", date_completed="2024-11-20 00:00:00") | more


def test_filters_by_what_belongs_to_a_sale(spark):
    store = make_store(
        spark, store_orders=[sale(1), sale(2, currency=" eur", rate=2, total=20, customer_id=0), sale(3, date_created="2024-07-01 00:00:00"), sale(4, status="failed"),
                             sale(5, type="refund", parent=1, total=-10, date_created="2024-03-01 00:00:00")],
        order_items=[dict(id=1, order_id=1, product_id=7, price_id=1), dict(id=2, order_id=1, product_id=7, price_id=1), dict(id=3, order_id=2, product_id=7)],
        order_addresses=[dict(id=1, order_id=2, country="us ", region="ca"), dict(id=2, order_id=1, country="US")])
    got = {r.filter: (r.sales, r.customers, r.gross, r.average) for r in metrics.filtered_metrics(store).collect()}
    assert got == {"range": (2, 1, 20, 10.0), "currency": (1, 0, 20, 20.0), "variant": (1, 1, 10, 10.0), "region": (1, 0, 10, 10.0), "discount": (0, 0, 0, None)}
    one = filter_store(store, ReportFilter(start="2024-01-01", end="2024-07-01", product_id=7, price_id=1))
    assert sorted(r.id for r in one.store_orders.collect()) == [1, 5]
    assert {r.currency: (r.gross, r.net) for r in metrics.order_earnings(one).collect()} == {"USD": (10, 0), None: (10, 0)}


def test_orders_of_disabled_customers_go_to_the_next_active_one(spark):
    people = [(1, "active"), (2, "disabled"), (3, "disabled"), (4, "pending"), (5, "active"), (6, "disabled")]
    store = make_store(spark, store_customers=[dict(id=k, status=s, user_id=10 * k, email=f"{k}@x.example") for k, s in people],
                       store_orders=[sale(k, customer_id=c) for k, c in enumerate((2, 2, 3, 6, 1, 0, 9), 1)])
    moves = ownership.successors(store.store_customers)
    assert {tuple(r) for r in moves.collect()} == {(2, 5), (3, 5), (6, 1)}
    after = ownership.hand_over(store, moves)
    assert {r.id: (r.customer_id, r.user_id, r.email) for r in after.collect()} == {k: (5, 50, "5@x.example") for k in (1, 2, 3)} | {4: (1, 10, "1@x.example")} \
        | {k: (c, 10, "a@x.example") for k, c in ((5, 1), (6, 0), (7, 9))}
    assert {tuple(r) for r in ownership.moved_figures(store, after, moves).collect()} == {(2, 2, 0, 0, 0), (3, 1, 0, 0, 0), (6, 1, 0, 0, 0), (5, 0, 3, 3, 30), (1, 0, 1, 2, 20)}
    assert ownership.successors(store.store_customers.filter("status <> 'active'")).count() == 0


def test_full_refunds_take_fees_and_credits(spark, tmp_path):
    lines = [dict(id=k, parent=0, order_id=o, product_id=1, status="complete", quantity=1, subtotal=9, discount=0, tax=1, total=10, rate=1) for k, o in ((1, 1), (2, 2), (3, 3))]
    fee = dict(parent=0, object_type="order", rate=1, tax=0)
    store = make_store(spark, store_orders=[sale(1, total=11), sale(2), sale(3, total=5), sale(4), sale(5, date_completed="2024-01-01 00:00:00")], order_items=lines,
                       order_adjustments=[fee | dict(id=1, object_id=1, type="fee", subtotal=3, total=3), fee | dict(id=2, object_id=1, type="credit", subtotal=2, total=2),
                                          fee | dict(id=3, object_id=2, type="fee", subtotal=0, total=0)])
    rows = {(r.kind, r.source_id): (r.subtotal, r.tax, r.total) for r in publish.full_refunds_written(store, f"{tmp_path}/out").collect()}
    assert rows == {("order", 1): (-9, -1, -11), ("item", 1): (-9, -1, -10), ("adjustment", 1): (-3, 0, -3), ("adjustment", 2): (-2, 0, -2)}

    def read(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}.parquet")

    assert {r.order_id: r.reason for r in read("refused").collect()} == {2: "a part has nothing left", 3: "total exceeds what was paid", 4: "nothing to refund"}
    new = read("store_orders").filter("type = 'refund'").first()
    assert (new.id, new.parent, new.total, new.status) == (6, 1, -11, "complete") and read("store_orders").filter("id = 1").first().status == "refunded"
    assert {(r.parent, r.order_id) for r in read("order_items").filter("parent > 0").collect()} == {(1, 6)}
    assert {(r.parent, r.object_id) for r in read("order_adjustments").filter("parent > 0").collect()} == {(1, 6), (2, 6)}
    again = store.with_tables(**{n: read(n) for n in ("store_orders", "order_items", "order_adjustments")})
    assert full_refunds.refund_in_full(again)[0].count() == 0


def test_listings_have_no_gaps(spark):
    rows = [dict(id=k, status="draft" if k == 4 else "publish", featured=k % 2 == 0, author_id=k, date_created=f"2024-01-{1 + k % 3:02} 00:00:00") for k in range(1, 8)]
    got = {}
    for r in sorted(listings.catalog_listings(make_store(spark, products=rows)).collect()):
        got.setdefault(r.listing, []).append((r.position, r.id))
    assert got == {"sales": list(enumerate((1, 2, 3, 5, 6, 7), 1)), "earnings": list(enumerate((1, 2, 3, 5, 6, 7), 1)), "date": list(enumerate((2, 5, 1, 7, 3, 6), 1)),
                   "featured": [(1, 2), (2, 6)], "author": [(1, 1), (2, 3)], "ids": [(1, 7)]}


def test_batch_changes_totals_by_the_difference(spark):
    def line(id, order, product=1, quantity=1, **more):
        return dict(id=id, parent=0, order_id=order, product_id=product, status="complete", quantity=quantity, amount=5, subtotal=5 * quantity, total=5 * quantity, rate=1) | more

    tables = dict(store_customers=[dict(id=1), dict(id=2)], products=[dict(id=1), dict(id=2)],
                  store_orders=[sale(1), sale(2, date_created="2024-03-01 00:00:00"), sale(3, status="pending"), sale(4, type="refund", parent=1, total=-4), sale(5, date_created="2024-04-01 00:00:00"),
                                sale(6, date_created="2024-04-02 00:00:00")],
                  order_items=[line(1, 1, quantity=3), line(2, 2, product=2), line(3, 3), line(5, 5), line(6, 6)])
    store = make_store(spark, **tables)
    new = make_store(spark, store_orders=[sale(1, customer_id=2), sale(3), sale(7, date_created="2024-05-01 00:00:00")], order_items=[line(1, 1, quantity=2), line(7, 7, product=2)])
    ids = spark.createDataFrame([(5,)], "id long")
    batch = ledger.Batch(new.store_orders, new.order_items, ids, ids)
    folder = work_dir(spark, "test-ledger")
    ledger.write_by_month(store, folder)
    changes = {(r.owner, r.id): (r.count_change, r.value_change) for r in ledger.change_ledger(store, folder, batch).collect()}
    # customer 1 loses sale 1 (with its refund) and 5, gains 3 and 7
    assert changes == {("customer", 1): (0, 4), ("customer", 2): (1, 6), ("product", 1): (-1, -5), ("product", 2): (1, 5)}
    after = ledger.read_by_month(store, folder)
    assert sorted(r.id for r in after.store_orders.collect()) == [1, 2, 3, 4, 6, 7]
    assert {r.id: (r.quantity, r.month) for r in after.order_items.collect()} == {1: (2, "2024-02"), 2: (1, "2024-03"), 3: (1, "2024-02"), 6: (1, "2024-04"), 7: (1, "2024-05")}
    assert ledger.rewrite_months(store, folder, batch) == []
    with pytest.raises(ValueError, match="without rows"):
        none = batch.orders.limit(0), batch.items.limit(0)
        ledger.rewrite_months(store, folder, ledger.Batch(*none, spark.createDataFrame([(2,)], "id long"), ids))


def test_searches_find_customers_and_requests(spark):
    store = make_store(spark, store_customers=[dict(id=1, user_id=0, email="Ab@x.example", name="Żó Müller"), dict(id=12, user_id=5, email=" c@x.example"), dict(id=3, user_id=12, email="d@x.example")],
                       customer_emails=[dict(id=1, customer_id=3, email="AB@x.example "), dict(id=2, customer_id=99, email="ab@x.example")],
                       request_log=[dict(id=1, type="api", ip="1.1.1.1", request="a_b", api_key="k"), dict(id=2, type="api", ip="1.1.1.11", request="aXb"), dict(id=3, type="checkout", ip="1.1.1.1")])
    got = {(r.search, r.customer_id) for r in finders.lookup_customers(store, ["ab@X.example", "12", "c:12", "u:12", "user:0", "MÜ", "x.EXAMPLE", "nobody"]).collect()}
    assert got == {(1, 1), (1, 3), (2, 12), (3, 12), (4, 3), (6, 1), (7, 1), (7, 12), (7, 3)}
    assert {tuple(r) for r in finders.search_api_requests(store, [("ip", "1.1.1.1"), (None, "A_B"), (None, "1.1.1.1")]).collect()} == {(1, 1), (2, 1), (3, 1), (3, 2)}


def test_accounts_are_copied_once(spark):
    store = make_store(spark, store_customers=[dict(id=1, user_id=0), dict(id=2, user_id=8)], store_orders=[sale(1), sale(2, customer_id=2), sale(3, customer_id=0), sale(4, customer_id=7)])
    rows = ownership.copy_accounts(store)
    assert {tuple(r) for r in rows.collect()} == {(1, 0, True), (2, 8, True), (3, 10, False), (4, 10, False)}
    again = store.with_tables(store_orders=publish.updated(store.store_orders, rows, "user_id"))
    assert ownership.copy_accounts(again).filter("changed").count() == 0


def test_completed_sales_without_events_stay_uncounted(spark):
    assert maintenance.uncounted_completions(make_store(spark, store_orders=[sale(1)])).count() == 0
