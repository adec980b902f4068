"""Properties over many generated rows at once: each example is one batch of rows in one Spark job."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger.functions.text import clean_amount, format_amount
from shopledger.operators import pricing
from tests.conftest import make_store

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(amounts, min_size=1, max_size=60))
def test_formatted_amounts_clean_back_to_the_same_value(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v decimal(18,2)")
    out = df.select("v", clean_amount(format_amount("v", F.lit("USD"))).alias("usd"),
                    clean_amount(format_amount("v", F.lit("XYZ"))).alias("other")).collect()
    assert all(r.usd == r.v and r.other == r.v for r in out)


orders = st.lists(st.tuples(st.integers(min_value=1, max_value=5000),              # flat amount in cents
                            st.lists(st.integers(min_value=100, max_value=100000),  # line subtotals in cents
                                     min_size=1, max_size=6)),
                  min_size=1, max_size=8)


@SETTINGS
@given(orders)
def test_flat_codes_split_exactly_unless_capped(spark, generated):
    items, adj, discounts, heads = [], [], [], []
    item_id = 0
    for oid, (amount, lines) in enumerate(generated, start=1):
        heads.append(dict(id=oid, type="sale", status="complete", rate="1"))
        adj.append(dict(id=oid, object_id=oid, object_type="order", type="discount", type_id=oid, total="0", rate="1"))
        discounts.append(dict(id=oid, code=f"C{oid}", scope="global", amount_type="flat",
                              amount=str(Decimal(amount) / 100)))
        for k, cents in enumerate(lines):
            item_id += 1
            items.append(dict(id=item_id, parent=0, order_id=oid, product_id=1, cart_index=k,
                              subtotal=str(Decimal(cents) / 100), discount="0", tax="0", total="0", rate="1"))
    store = make_store(spark, store_orders=heads, order_items=items, order_adjustments=adj, discounts=discounts,
                       products=[dict(id=1, title="p", type="default", status="publish")])
    got = pricing.allocate_discounts(store).groupBy("discount_id").agg(F.sum("allocated").alias("s")).collect()
    totals = {r.discount_id: r.s for r in got}
    for oid, (amount, lines) in enumerate(generated, start=1):
        a, capacity = Decimal(amount) / 100, Decimal(sum(lines)) / 100
        if a <= min(Decimal(c) / 100 for c in lines):
            assert totals[oid] == a
        assert totals[oid] <= capacity
