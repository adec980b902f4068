"""Reports about buyers' behaviour: products bought together, returning cohorts, broken discount rules, statuses over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.frames import with_totals
from shopledger.functions.money import cents, to_store
from shopledger.operators.metrics import gross_sales
from shopledger.operators.windows import dense_sequence
from shopledger.sources.store import Store


def bought_together(store: Store) -> DataFrame:
    """For every product the others found in the same sales, ranked by how many sales have both.

    Sales with the same set of products are counted first, so a set that sells
    often is paired once. ``share`` is the part of the product's sales that have
    the other too; ``lift`` compares it with the other's part of all sales.
    """
    baskets = store.order_items.select("order_id", "product_id").join(gross_sales(store.store_orders).select(F.col("id").alias("order_id")), "order_id", "left_semi") \
        .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")) \
        .groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("products").alias("product_id"), "n").groupBy("product_id").agg(F.sum("n").alias("_own"))
    pairs = baskets.filter(F.size("products") > 1).select(F.explode("products").alias("product_id"), "products", "n") \
        .select("product_id", F.explode("products").alias("other_id"), "n").filter("product_id <> other_id") \
        .groupBy("product_id", "other_id").agg(F.sum("n").alias("sales"))
    rows = pairs.join(single, "product_id").join(single.select(F.col("product_id").alias("other_id"), F.col("_own").alias("_other")), "other_id")
    share = F.col("sales") / F.col("_own")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("sales"), "other_id")).cast("int")
    return with_totals(rows, baskets.agg(F.sum("n").alias("_all"))) \
        .select("product_id", "other_id", "sales", share.alias("share"), (share / (F.col("_other") / F.col("_all"))).alias("lift"), rank.alias("position"))


BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN store_orders o ON o.id = i.order_id
           WHERE o.type = 'sale' AND o.status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
n AS (SELECT product_id, count(*) AS n FROM s GROUP BY 1), t AS (SELECT count(DISTINCT order_id) AS n FROM s),
p AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS sales FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, other_id, sales, sales / n.n AS share, (sales / n.n) / (m.n / t.n) AS lift,
  CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY sales DESC, other_id) AS INTEGER) AS position
FROM p JOIN n ON n.product_id = p.product_id JOIN n m ON m.product_id = p.other_id, t
"""


def cohort_retention(store: Store) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month, and what they spend.

    Every cohort has a row for each month up to that of the latest sale of all.
    """
    month = F.trunc(F.to_date("date_created"), "month")
    months = gross_sales(store.store_orders).filter("customer_id <> 0").groupBy("customer_id", month.alias("month")).agg(F.sum(to_store("total")).alias("earnings"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    after = F.months_between("month", "cohort").cast("int")
    bought = months.join(first, "customer_id").groupBy("cohort", after.alias("months_after")) \
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("earnings").alias("earnings"))
    sizes = bought.filter("months_after = 0").select("cohort", F.col("customers").alias("size"))
    last = bought.agg(F.max(F.expr("add_months(cohort, months_after)")).alias("_last"))
    every = with_totals(sizes, last).select("cohort", "size", F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort").cast("int"))).alias("months_after"))
    customers = F.coalesce("customers", F.lit(0))
    return every.join(bought, ["cohort", "months_after"], "left").select(
        "cohort", "months_after", "size", customers.alias("customers"), cents(F.coalesce("earnings", F.lit(0))).alias("earnings"), (customers / F.col("size")).alias("retention"))


COHORT_RETENTION_SQL = """
WITH s AS (SELECT customer_id, date_trunc('month', date_created) AS m, sum(total / rate) AS e FROM store_orders WHERE type = 'sale' AND customer_id <> 0
           AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') GROUP BY ALL),
f AS (SELECT customer_id, min(m) AS cohort FROM s GROUP BY 1), z AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1),
k AS (SELECT z.*, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM s)) + 1)) AS a FROM z),
b AS (SELECT f.cohort, date_diff('month', f.cohort, s.m) AS a, count(*) AS n, sum(e) AS e FROM s JOIN f USING (customer_id) GROUP BY ALL)
SELECT CAST(k.cohort AS DATE) AS cohort, CAST(k.a AS INTEGER) AS months_after, size, coalesce(n, 0) AS customers, CAST(round(coalesce(e, 0), 2) AS DECIMAL(38,2)) AS earnings,
  coalesce(n, 0) / size AS retention FROM k LEFT JOIN b ON b.cohort = k.cohort AND b.a = k.a
"""


def discount_breaches(store: Store) -> DataFrame:
    """Uses of discount codes against the codes' own rules, one row for each broken rule, with what the buyer saved.

    A code's uses follow one another by the sale's date. They are numbered over
    range partitions, so a code used very often is not one task.
    """
    used = store.order_adjustments.filter("type = 'discount' AND object_type = 'order'") \
        .groupBy(F.col("type_id").alias("discount_id"), F.col("object_id").alias("order_id")).agg(F.sum("total").alias("_total"))
    sales = gross_sales(store.store_orders).select(F.col("id").alias("order_id"), "customer_id", "date_created", "subtotal", "rate")
    codes = store.discounts.select(F.col("id").alias("discount_id"), "start_date", "end_date", "min_charge_amount", "max_uses", "once_per_customer")
    uses = dense_sequence(used.join(codes, "discount_id").join(sales, "order_id"), ["discount_id", "date_created", "order_id"], name="_n")
    begins = uses.groupBy("discount_id").agg(F.min("_n").alias("_first"))
    own = uses.filter("customer_id <> 0").groupBy("discount_id", "customer_id").agg(F.min("_n").alias("_own"))
    uses = uses.join(begins, "discount_id").join(own, ["discount_id", "customer_id"], "left")
    rules = {"early": F.col("date_created") < F.col("start_date"), "late": F.col("date_created") > F.col("end_date"), "minimum": F.col("subtotal") < F.col("min_charge_amount"),
             "max_uses": (F.col("max_uses") > 0) & (F.col("_n") - F.col("_first") >= F.col("max_uses")), "once": F.col("once_per_customer") & (F.col("_n") > F.col("_own"))}
    broken = F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))
    return uses.select("discount_id", "order_id", F.explode(broken).alias("rule"), cents(to_store("_total")).alias("saved"))


DISCOUNT_BREACHES_SQL = """
WITH u AS (SELECT d.id AS discount_id, o.id AS order_id, o.customer_id, o.date_created AS t, o.subtotal, o.rate, d.start_date, d.end_date, d.min_charge_amount, d.max_uses,
             d.once_per_customer, sum(a.total) / any_value(o.rate) AS saved
           FROM order_adjustments a JOIN discounts d ON d.id = a.type_id JOIN store_orders o ON o.id = a.object_id
           WHERE a.type = 'discount' AND a.object_type = 'order' AND o.type = 'sale' AND o.status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY discount_id ORDER BY t, order_id) AS k, row_number() OVER (PARTITION BY discount_id, customer_id ORDER BY t, order_id) AS c FROM u)
SELECT discount_id, order_id, r.rule, CAST(round(saved, 2) AS DECIMAL(38,2)) AS saved
FROM n, (VALUES ('early'), ('late'), ('minimum'), ('max_uses'), ('once')) r(rule)
WHERE CASE rule WHEN 'early' THEN t < start_date WHEN 'late' THEN t > end_date WHEN 'minimum' THEN subtotal < min_charge_amount
  WHEN 'max_uses' THEN max_uses > 0 AND k > max_uses ELSE once_per_customer AND customer_id <> 0 AND c > 1 END
"""


def month_end_statuses(store: Store, first: str = "2022-01-01", last: str = "2024-12-01") -> DataFrame:
    """Number and value of sales by the status they had at the close of each month from ``first`` to ``last``.

    A sale enters in the month it was made and moves with each change of status.
    Only these entries and moves are counted, per month and status; their running
    sums are the holdings. So no sale is repeated for the months it lasts.
    """
    def month(time: str) -> Column:
        return F.greatest(F.trunc(F.to_date(time), "month"), F.lit(first).cast("date"))

    sales = store.store_orders.filter(F.col("type") == "sale").select(F.col("id").alias("order_id"), "status", month("date_created").alias("made"), to_store("total").alias("value"))
    changes = store.order_events.filter("source = 'store' AND event_type = 'status_change' AND status_to IS NOT NULL") \
        .select("order_id", "event_id", "event_time", "status_from", "status_to").distinct().join(sales, "order_id")
    order = Window.partitionBy("order_id").orderBy("event_time", "event_id")
    moves = changes.select("order_id", "value", F.greatest(month("event_time"), "made").alias("month"), F.col("status_to").alias("to"),
                           F.coalesce(F.lag("status_to").over(order), "status_from", "status").alias("from"))
    begun = changes.groupBy("order_id").agg(F.min_by("status_from", F.struct("event_time", "event_id")).alias("_from"))
    entries = sales.join(begun, "order_id", "left").select("value", F.col("made").alias("month"), F.coalesce("_from", "status").alias("status"), F.lit(1).alias("n"))
    steps = entries.unionByName(moves.select("value", "month", F.col("to").alias("status"), F.lit(1).alias("n"))) \
        .unionByName(moves.select((-F.col("value")).alias("value"), "month", F.col("from").alias("status"), F.lit(-1).alias("n"))) \
        .groupBy("status", "month").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    closes = steps.select("status").distinct().select("status", F.explode(F.expr(f"sequence(DATE'{first}', DATE'{last}', INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.partitionBy("status").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    held = closes.join(steps, ["status", "month"], "left").select("month", "status", F.sum("n").over(so_far).alias("sales"), F.sum("value").over(so_far).alias("value"))
    return held.filter("sales > 0").select("month", "status", "sales", cents("value").alias("value"))


MONTH_END_STATUSES_SQL = """
WITH c AS (SELECT g AS month, g + INTERVAL 1 MONTH AS close FROM generate_series(TIMESTAMPTZ '2022-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-01 00:00:00+00', INTERVAL 1 MONTH) t(g)),
e AS (SELECT DISTINCT order_id, event_id, event_time, status_from, status_to FROM order_events WHERE source = 'store' AND event_type = 'status_change' AND status_to IS NOT NULL),
f AS (SELECT order_id, arg_min_null(status_from, (event_time, event_id)) AS s FROM e GROUP BY 1),
l AS (SELECT c.month, e.order_id, arg_max_null(e.status_to, (e.event_time, e.event_id)) AS s FROM c JOIN e ON e.event_time < c.close GROUP BY ALL),
x AS (SELECT c.month, coalesce(l.s, f.s, o.status) AS status, o.total / o.rate AS v FROM c JOIN store_orders o ON o.type = 'sale' AND o.date_created < c.close
      LEFT JOIN l ON l.month = c.month AND l.order_id = o.id LEFT JOIN f ON f.order_id = o.id)
SELECT CAST(month AS DATE) AS month, status, count(*) AS sales, CAST(round(sum(v), 2) AS DECIMAL(38,2)) AS value FROM x GROUP BY ALL
"""
