"""Small cases built by the tests: discount splits, tax, shares, rate limits, sessions and odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions.text import clean_amount, explode_list, format_amount, mask_email
from shopledger.operators import pricing, windows
from shopledger.sources import exports
from tests.conftest import make_store


def test_flat_discount_shares_sum_to_amount(spark):
    items = [dict(id=i, parent=0, order_id=1, product_id=5, cart_index=i, subtotal="20", discount="0", tax="0",
                  total="20", quantity=1, rate="1", status="complete", type="download") for i in (1, 2, 3)]
    store = make_store(spark,
                       store_orders=[dict(id=1, type="sale", status="complete", rate="1", total="60")],
                       order_items=items,
                       order_adjustments=[dict(id=9, object_id=1, object_type="order", type="discount", type_id=4,
                                               total="10", rate="1")],
                       discounts=[dict(id=4, code="TEN", scope="global", amount_type="flat", amount="10")],
                       products=[dict(id=5, title="Five", type="default", status="publish")])
    got = sorted((r.item_id, r.allocated) for r in pricing.allocate_discounts(store).collect())
    assert got == [(1, Decimal("3.33")), (2, Decimal("3.33")), (3, Decimal("3.34"))]


def test_discount_is_capped_at_line_subtotal(spark):
    items = [dict(id=1, parent=0, order_id=1, product_id=5, cart_index=0, subtotal="5", discount="0", tax="0",
                  total="5", quantity=1, rate="1", status="complete", type="download")]
    adj = [dict(id=i, object_id=1, object_type="order", type="discount", type_id=i, total="1", rate="1") for i in (1, 2)]
    store = make_store(spark, store_orders=[dict(id=1, type="sale", status="complete", rate="1")],
                       order_items=items, order_adjustments=adj,
                       discounts=[dict(id=1, code="A", scope="global", amount_type="flat", amount="4"),
                                  dict(id=2, code="B", scope="global", amount_type="percent", amount="50")],
                       products=[dict(id=5, title="Five", type="default", status="publish")])
    got = dict((r.discount_id, r.allocated) for r in pricing.allocate_discounts(store).collect())
    assert got == {1: Decimal("4.00"), 2: Decimal("1.00")}  # 4 + 2.50 would exceed 5: the later code is trimmed


def test_tax_exclusive_and_inclusive(spark):
    store = make_store(spark,
                       order_items=[dict(id=1, parent=0, order_id=1, subtotal="120", discount="0")],
                       order_addresses=[dict(id=1, order_id=1, type="billing", country="XX", region=None)],
                       tax_rates=[dict(id=1, country="xx ", state=None, amount="20", scope="country", status="active",
                                       date_created="2020-01-01 00:00:00")])
    row = pricing.apply_tax(store).collect()[0]
    assert (row.exclusive, row.inclusive) == (Decimal("24.00"), Decimal("20.00"))


def test_shares_fold_small_pieces(spark):
    pieces = spark.createDataFrame([("a", 60), ("b", 30), ("c", 5), ("d", 3), ("e", 2)], "g string, v long")
    got = {r.label: r.value for r in windows.shares_with_other(pieces, "g", "v").collect()}
    assert got == {"a": 60, "b": 30, "c": 5, "Other": 5}


def test_shares_keep_eight_when_too_many(spark):
    pieces = spark.createDataFrame([(f"g{i:02d}", 10) for i in range(10)], "g string, v long")
    got = {r.label: r.value for r in windows.shares_with_other(pieces, "g", "v").collect()}
    assert len(got) == 9 and got["Other"] == 20


def test_download_users_with_missing_and_repeated_ids(spark):
    # All names and addresses are made up for the test.
    log = [(1, 1, 1), (1, 1, 1), (2, 2, 2), (3, 0, 2), (4, None, 3), (5, 3, None), (6, 4, 3), (7, None, None), (8, 0, 0), (9, 5, 9)]
    store = make_store(
        spark, file_downloads=[dict(id=i, customer_id=c, order_id=o) for i, c, o in log],
        store_customers=[dict(id=i, name=n, email=e) for i, n, e in [
            (0, "zero", "z@x"), (1, " Ann ", "a@x"), (1, "", "a2@x"), (2, " ", " b@x"), (3, None, None), (4, "", " "), (None, "nobody", "n@x")]],
        store_orders=[dict(id=i, email=e) for i, e in [(0, "zero@o"), (1, "o1@x"), (2, " o2@x "), (2, ""), (3, "o3@x"), (None, "null@o")]])
    got = sorted((r.id, r.user_name or "") for r in exports.export_download_history(store).collect())
    assert got == [(1, "Ann"), (1, "Ann"), (1, "a2@x"), (1, "a2@x"), (2, "b@x"), (2, "b@x"), (3, ""), (3, "o2@x"),
                   (4, "o3@x"), (5, ""), (6, "o3@x"), (7, ""), (8, "zero@o"), (9, "")]


def brute_force_windows(times, limit, span):
    decided, end, used = [], None, 0
    for t in sorted(times):
        if end is None or t >= end:
            end, used = t + span, 0
        used += 1
        decided.append(used <= limit)
    return decided


def test_text_helpers(spark):
    df = spark.createDataFrame([("$1,285.50", "1.285,50 €", "a.b@example.com", "x | y ,z| |w")],
                               "us string, eu string, email string, lst string")
    r = df.select(clean_amount("us").alias("us"), clean_amount("eu", ",").alias("eu"),
                  mask_email("email").alias("m"), format_amount(F.lit(-1285.5), F.lit("eur")).alias("f")).collect()[0]
    assert (r.us, r.eu, r.m, r.f) == (Decimal("1285.50"), Decimal("1285.50"), "a*****@example.com", "-1,285.50 €")
    parts = [(p.position, p.value) for p in explode_list(df.select("lst"), "lst").collect()]
    assert parts == [(1, "x"), (2, "y ,z"), (3, "w")]
    junk = spark.createDataFrame([("abc",), ("",)], "t string").select(clean_amount("t").alias("v")).collect()
    assert [j.v for j in junk] == [Decimal("0.00"), Decimal("0.00")]


def test_gap_free_numbering_ignores_arrival_order(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 7919) % 1000)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, date_created timestamp").repartition(7)
    got = windows.dense_sequence(df, ["date_created", "id"], start=1001, name="n", partitions=5)
    seqs = sorted(r.n for r in got.collect())
    assert seqs == list(range(1001, 1001 + len(rows)))
    first = got.orderBy("date_created", "id").first()
    assert first.n == 1001


def test_generic_filters_and_paging(spark):
    from shopledger.operators import finders
    rows = [dict(id=i, status="complete" if i % 2 else "pending", email=f"u{i}@shop.example", order_number=f"SO{i}",
                 payment_key=f"k{i}", date_created=f"2024-01-{i:02d} 00:00:00",
                 meta=[dict(meta_id=i, meta_key="payment_method_type", meta_value="card" if i < 5 else "sepa")])
            for i in range(1, 10)]
    o = make_store(spark, store_orders=rows).store_orders
    assert finders.find(o, ["id"], status="pending", id__not_in=[2]).count() == 3
    assert finders.filter_compare(o, [("id", ">=", 5), ("email", "LIKE", "u9")]).count() == 1
    assert finders.filter_dates(o, [dict(column="date_created", after="2024-01-03", before="2024-01-05",
                                         inclusive=True)]).count() == 3
    assert finders.filter_meta(o, "meta", [("payment_method_type", "=", "sepa")]).count() == 5
    assert finders.filter_meta(o, "meta", [("tax_rate", "NOT EXISTS", None)]).count() == 9
    assert finders.search_rows(o, "7", ["order_number"]).count() == 1
    p = finders.page(o, number=3, offset=2, with_total=True).collect()
    assert [r.id for r in p] == [7, 6, 5] and {r.total_rows for r in p} == {9}


def test_tax_rate_migration_and_log_retention(spark):
    from shopledger.operators.maintenance import older_than
    from shopledger.operators.pricing import migrate_tax_rates
    legacy = spark.createDataFrame([("us", "ca", "9.5", False), ("US", "", "19", False), ("", "", "3", True),
                                    ("DE", None, "19", False)],
                                   "country string, state string, rate string, global boolean")
    existing = make_store(spark, tax_rates=[dict(id=5, country="DE", state=None, amount="19", scope="country",
                                                 status="active")]).tax_rates
    got = sorted((r.id, r.country, r.state, r.scope, r.amount) for r in migrate_tax_rates(legacy, existing).collect())
    assert sorted((g[1:4] for g in got), key=repr) == sorted([(None, None, "global"), ("US", None, "country"),
                                                  ("US", "CA", "region")], key=repr)
    assert sorted(g[0] for g in got) == [6, 7, 8]
    logs = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 12, 31),)], "t timestamp")
    assert older_than(logs, "t", 30, "2025-01-01").count() == 1 and older_than(logs, "t", 0, "2025-01-01").count() == 0


def test_series_keep_figures_of_a_null_group(spark):
    from shopledger.plans.series import fill_gaps
    agg = spark.sql("SELECT timestamp'2024-01-01' AS bucket, CAST(NULL AS string) AS k, 7L AS n")
    rows = fill_gaps(agg, spark, "2024-01-01", "2024-01-02", "day", by=["k"]).collect()
    assert max(r.n for r in rows) == 7


def test_one_customer_takes_a_new_email(spark):
    from shopledger.operators.maintenance import sync_customer_identity
    # made-up customers whose accounts both moved to one address
    store = make_store(spark, store_customers=[dict(id=k, user_id=k, email=f"c{k}@example.com") for k in (1, 2)])
    accounts = spark.createDataFrame([(1, "new@example.com"), (2, "NEW@example.com")], "user_id long, email string")
    got = {r.id: (r.changed, r.blocked) for r in sync_customer_identity(store, accounts).collect()}
    assert got == {1: (True, False), 2: (False, True)}
