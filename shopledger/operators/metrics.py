"""Store-wide metrics: earnings, counts, refunds, customers, discounts, gateways and tax.

Each metric is one scan of the order table with conditional aggregates where
possible (map-side partial aggregation, a tiny final shuffle). Money is
converted by each row's own rate and rounded half up once per output cell.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.dates import RANGE_NAMES, bucket, in_range, named_range, ts_lit, year_spine
from shopledger.functions.frames import merge_single_rows, with_totals
from shopledger.functions.money import cents, sum0, to_store
from shopledger.plans.report_filter import ReportFilter, scope_orders, tag_sales
from shopledger.plans.series import bucket_series
from shopledger.sources.store import Store

YEARS = (2022, 2024)


def _is(col: str, *values: str):
    return F.col(col).isin(*values)


def gross_sales(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("type") == "sale") & _is("status", *st.GROSS))


def refunds_of(orders: DataFrame, sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Refund rows whose parent is one of ``sales``, with the sale's ``keep`` columns."""
    parents = sales.select(F.col("id").alias("parent"), *[F.col(k).alias(f"sale_{k}") for k in keep])
    return orders.filter(F.col("type") == "refund").join(parents, "parent")


# ---------------------------------------------------------------- earnings


def order_earnings(store: Store) -> DataFrame:
    """Gross and net earnings per sale currency and overall, with and without tax.

    Net is gross plus the refunds of those gross sales, so a fully refunded
    sale nets to zero exactly once. The overall row has currency NULL.
    """
    o = store.store_orders.select("id", "parent", "type", "status", "currency", "total", "tax", "rate")
    sales = gross_sales(o).withColumn("cur", F.upper(F.trim("currency")))
    refunds = refunds_of(o, sales, keep=("cur",)).withColumn("cur", F.col("sale_cur")).drop("sale_cur")
    rows = (sales.select("cur", F.lit(True).alias("is_sale"), "total", "tax", "rate")
            .unionByName(refunds.select("cur", F.lit(False).alias("is_sale"), "total", "tax", "rate"))
            .withColumn("amt", to_store("total"))
            .withColumn("amt_ex", to_store(F.col("total") - F.col("tax"))))
    agg = rows.rollup("cur").agg(
        F.sum(F.when(F.col("is_sale"), F.col("amt"))).alias("gross"),
        F.sum("amt").alias("net"),
        F.sum(F.when(F.col("is_sale"), F.col("amt_ex"))).alias("gross_ex_tax"),
        F.sum("amt_ex").alias("net_ex_tax"))
    return agg.select(F.col("cur").alias("currency"),
                      *[cents(F.coalesce(F.col(c), F.lit(0))).alias(c)
                        for c in ("gross", "net", "gross_ex_tax", "net_ex_tax")])


ORDER_EARNINGS_SQL = """
WITH s AS (SELECT id, upper(trim(currency)) AS cur, total, tax, rate FROM store_orders
           WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
r AS (SELECT s.cur, o.total, o.tax, o.rate FROM store_orders o JOIN s ON o.parent = s.id WHERE o.type = 'refund'),
x AS (SELECT cur, true AS is_sale, total / rate AS amt, (total - tax) / rate AS ex FROM s
      UNION ALL SELECT cur, false, total / rate, (total - tax) / rate FROM r)
SELECT cur AS currency,
  CAST(round(coalesce(sum(amt) FILTER (WHERE is_sale), 0), 2) AS DECIMAL(38,2)) AS gross,
  CAST(round(coalesce(sum(amt), 0), 2) AS DECIMAL(38,2)) AS net,
  CAST(round(coalesce(sum(ex) FILTER (WHERE is_sale), 0), 2) AS DECIMAL(38,2)) AS gross_ex_tax,
  CAST(round(coalesce(sum(ex), 0), 2) AS DECIMAL(38,2)) AS net_ex_tax
FROM x GROUP BY ROLLUP (cur)
"""


def order_count_and_average(store: Store, first: int = YEARS[0], last: int = YEARS[1]) -> DataFrame:
    """Gross and net sale counts and the mean converted gross order value per UTC year."""
    sales = store.store_orders.filter(F.col("type") == "sale").select(
        F.year("date_created").alias("year"), "status", to_store("total").alias("amt"))
    agg = sales.groupBy("year").agg(
        F.count_if(_is("status", *st.GROSS)).alias("gross_sales"),
        F.count_if(_is("status", *st.NET)).alias("net_sales"),
        F.avg(F.when(_is("status", *st.GROSS), F.col("amt")).cast("double")).alias("average"))
    out = year_spine(store.spark, first, last).join(agg, "year", "left")
    return out.select("year", F.coalesce("gross_sales", F.lit(0)).alias("gross_sales"),
                      F.coalesce("net_sales", F.lit(0)).alias("net_sales"), "average")


ORDER_COUNT_AND_AVERAGE_SQL = """
WITH y AS (SELECT range::INTEGER AS year FROM range(2022, 2025)),
a AS (SELECT year(date_created AT TIME ZONE 'UTC') AS year,
        count(*) FILTER (WHERE status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')) AS g,
        count(*) FILTER (WHERE status IN ('complete','publish','partially_refunded','revoked','on_hold')) AS n,
        avg(CAST(total / rate AS DOUBLE)) FILTER (WHERE status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')) AS av
      FROM store_orders WHERE type = 'sale' GROUP BY 1)
SELECT y.year, CAST(coalesce(g, 0) AS BIGINT) AS gross_sales, CAST(coalesce(n, 0) AS BIGINT) AS net_sales, av AS average
FROM y LEFT JOIN a USING (year)
"""


def compare_periods(store: Store, start: str = "2022-01-01", end: str = "2025-01-01") -> DataFrame:
    """Gross earnings of each month against the month before.

    ``change_pct`` is computed on the rounded values; the state is
    ``no_change`` when they are equal, ``not_comparable`` when the previous
    month is 0, else ``up`` or ``down``. The month series has one row per month
    of the range, so the month-to-previous join is tiny.
    """
    f = ReportFilter(start=start, end=end)
    rows = scope_orders(store.store_orders.select("id", "type", "status", "currency", "gateway",
                                                  "total", "tax", "rate", "date_created"), f)
    months = bucket_series(rows, "date_created", start, end, "month", [F.sum("amt").alias("v")]) \
        .select("bucket", cents("v").alias("value"))
    prev = months.select(F.add_months("bucket", 1).alias("bucket"), F.col("value").alias("previous"))
    cur, pv = F.col("value"), F.col("previous")
    return months.join(prev, "bucket").select(
        F.col("bucket").alias("month"), "value", "previous",
        F.when(pv != 0, (cur - pv).cast("double") / pv.cast("double") * 100).alias("change_pct"),
        F.when(cur == pv, "no_change").when(pv == 0, "not_comparable")
         .when(cur > pv, "up").otherwise("down").alias("state"))


COMPARE_PERIODS_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket, sum(total / rate) AS e
      FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')
      GROUP BY 1),
m AS (SELECT b.bucket, CAST(round(coalesce(a.e, 0), 2) AS DECIMAL(38,2)) AS value FROM b LEFT JOIN a USING (bucket)),
j AS (SELECT m.bucket AS month, m.value, p.value AS previous FROM m JOIN m p ON p.bucket = m.bucket - INTERVAL 1 MONTH)
SELECT month, value, previous,
  CASE WHEN previous <> 0 THEN CAST((value - previous) AS DOUBLE) / CAST(previous AS DOUBLE) * 100 END AS change_pct,
  CASE WHEN value = previous THEN 'no_change' WHEN previous = 0 THEN 'not_comparable'
       WHEN value > previous THEN 'up' ELSE 'down' END AS state
FROM j
"""


def half_year_filters(start: str = "2024-01-01", end: str = "2024-07-01") -> dict[str, ReportFilter]:
    """One filter for each field that reports offer, over the same half year."""
    span = ReportFilter(start=start, end=end)
    return {"range": span, "currency": span.with_(currency="EUR"), "variant": span.with_(product_id=7, price_id=1),
            "region": span.with_(country="US", region="CA"), "discount": span.with_(discount_id=1)}


def filtered_metrics(store: Store, filters: Mapping[str, ReportFilter] | None = None) -> DataFrame:
    """Sales, buying customers, gross, tax and mean order value under each of several report filters."""
    filters = filters or half_year_filters()
    rows = tag_sales(store, filters)
    agg = rows.groupBy("filter").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct(F.when(F.col("customer_id") != 0, F.col("customer_id"))).alias("customers"),
        F.sum("amt").alias("_gross"), F.sum("tax").alias("_tax"))
    names = store.spark.createDataFrame([(name,) for name in filters], "filter string")
    return names.join(agg, "filter", "left").select(
        "filter", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sales", "customers")],
        *[cents(F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("gross", "tax")], (F.col("_gross").cast("double") / F.col("sales")).alias("average"))


FILTERED_METRICS_SQL = """
WITH s AS (SELECT * FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')
           AND date_created >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
r AS (SELECT 'range' AS filter, customer_id, total / rate AS g, tax / rate AS t FROM s
      UNION ALL SELECT 'currency', customer_id, total, tax FROM s WHERE upper(trim(currency)) = 'EUR'
      UNION ALL SELECT 'variant', customer_id, total / rate, tax / rate FROM s WHERE id IN (SELECT order_id FROM order_items WHERE product_id = 7 AND price_id = 1)
      UNION ALL SELECT 'region', customer_id, total / rate, tax / rate FROM s
        WHERE id IN (SELECT order_id FROM order_addresses WHERE upper(trim(country)) = 'US' AND upper(trim(region)) = 'CA')
      UNION ALL SELECT 'discount', customer_id, total / rate, tax / rate FROM s
        WHERE id IN (SELECT object_id FROM order_adjustments WHERE type = 'discount' AND object_type = 'order' AND type_id = 1))
SELECT n.filter, count(r.filter) AS sales, count(DISTINCT nullif(r.customer_id, 0)) AS customers,
  CAST(round(coalesce(sum(g), 0), 2) AS DECIMAL(38,2)) AS gross, CAST(round(coalesce(sum(t), 0), 2) AS DECIMAL(38,2)) AS tax, avg(g) AS average
FROM (VALUES ('range'), ('currency'), ('variant'), ('region'), ('discount')) n(filter) LEFT JOIN r ON r.filter = n.filter GROUP BY 1
"""


def dashboard_summary(store: Store, as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    """Net earnings and net sale counts for today, this month, last month and all time.

    Earnings are gross sales plus refund rows, each by its own date; one scan
    tags every row with the periods it falls in, then one grouped aggregate.
    """
    a = dt.datetime.fromisoformat(as_of)
    today0 = a.replace(hour=0, minute=0, second=0, microsecond=0)
    month0 = today0.replace(day=1)
    last0 = (month0 - dt.timedelta(days=1)).replace(day=1)
    periods = [("today", today0, a, True), ("this_month", month0, a, True),
               ("last_month", last0, month0, False), ("all_time", None, a, True)]
    o = store.store_orders.filter(((F.col("type") == "sale") & _is("status", *st.GROSS))
                                  | (F.col("type") == "refund"))
    tags = F.array(*[F.when(((F.col("date_created") >= ts_lit(s)) if s else F.lit(True))
                            & ((F.col("date_created") <= ts_lit(e)) if inclusive else (F.col("date_created") < ts_lit(e))),
                            F.lit(name)) for name, s, e, inclusive in periods])
    rows = o.select(F.explode(F.array_compact(tags)).alias("period"), "type", "status",
                    to_store("total").alias("amt"))
    agg = rows.groupBy("period").agg(
        F.sum("amt").alias("earnings"),
        F.count_if((F.col("type") == "sale") & _is("status", *st.NET)).alias("sales"))
    names = store.spark.createDataFrame([(p[0],) for p in periods], "period string")
    return names.join(agg, "period", "left").select(
        "period", cents(F.coalesce("earnings", F.lit(0))).alias("earnings"),
        F.coalesce("sales", F.lit(0)).alias("sales"))


DASHBOARD_SUMMARY_SQL = """
WITH o AS (SELECT * FROM store_orders WHERE (type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')) OR type = 'refund'),
p(period, s, e, incl) AS (VALUES ('today', TIMESTAMPTZ '2024-12-31 00:00:00+00', TIMESTAMPTZ '2024-12-31 12:00:00+00', true),
      ('this_month', TIMESTAMPTZ '2024-12-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 12:00:00+00', true),
      ('last_month', TIMESTAMPTZ '2024-11-01 00:00:00+00', TIMESTAMPTZ '2024-12-01 00:00:00+00', false),
      ('all_time', TIMESTAMPTZ '1900-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 12:00:00+00', true))
SELECT p.period, CAST(round(coalesce(sum(o.total / o.rate), 0), 2) AS DECIMAL(38,2)) AS earnings,
  CAST(count(o.id) FILTER (WHERE o.type = 'sale' AND o.status IN ('complete','publish','partially_refunded','revoked','on_hold')) AS BIGINT) AS sales
FROM p LEFT JOIN o ON o.date_created >= p.s AND (o.date_created < p.e OR (p.incl AND o.date_created = p.e))
GROUP BY p.period
"""


def filter_named_range(store: Store, as_of: str = "2024-02-14 10:00:00", week_start: int = 0) -> DataFrame:
    """Resolve each named range against ``as_of`` and count sales created in it."""
    a = dt.datetime.fromisoformat(as_of)
    bounds = [(n, *named_range(n, a, week_start)) for n in RANGE_NAMES]
    ranges = store.spark.createDataFrame(bounds, "range_name string, range_start timestamp, range_end timestamp")
    tags = F.array(*[F.when(in_range("date_created", s.isoformat(" "), e.isoformat(" ")), F.lit(n))
                     for n, s, e in bounds])
    rows = store.store_orders.filter(F.col("type") == "sale").select(
        F.explode(F.array_compact(tags)).alias("range_name"))
    agg = rows.groupBy("range_name").agg(F.count(F.lit(1)).alias("sales"))
    return ranges.join(agg, "range_name", "left").select(
        "range_name", "range_start", "range_end", F.coalesce("sales", F.lit(0)).alias("sales"))


FILTER_NAMED_RANGE_SQL = """
WITH p(range_name, range_start, range_end) AS (VALUES
  ('today', TIMESTAMP '2024-02-14 00:00:00', TIMESTAMP '2024-02-14 10:00:00'),
  ('yesterday', TIMESTAMP '2024-02-13 00:00:00', TIMESTAMP '2024-02-14 00:00:00'),
  ('this_week', TIMESTAMP '2024-02-12 00:00:00', TIMESTAMP '2024-02-14 10:00:00'),
  ('last_week', TIMESTAMP '2024-02-05 00:00:00', TIMESTAMP '2024-02-12 00:00:00'),
  ('this_month', TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-02-14 10:00:00'),
  ('last_month', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-02-01 00:00:00'),
  ('this_quarter', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-02-14 10:00:00'),
  ('last_quarter', TIMESTAMP '2023-10-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00'),
  ('this_year', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-02-14 10:00:00'),
  ('last_year', TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00'))
SELECT p.range_name, p.range_start, p.range_end, CAST(count(o.id) AS BIGINT) AS sales
FROM p LEFT JOIN (SELECT id, date_created AT TIME ZONE 'UTC' AS d FROM store_orders WHERE type = 'sale') o
  ON o.d >= p.range_start AND o.d < p.range_end
GROUP BY ALL
"""


def range_totals(store: Store, start: str = "2024-12-01", end: str = "2025-01-01",
                 exclude_taxes: bool = False) -> DataFrame:
    """Older statistics: distinct net order count and unconverted totals per UTC day.

    Days without orders are absent. Both the total and the total without tax
    are returned; ``exclude_taxes`` only picks which one a caller reads first.
    """
    rows = store.store_orders.filter(in_range("date_created", start, end)
                                     & (F.col("type") == "sale") & _is("status", *st.NET))
    agg = rows.groupBy(bucket("date_created", "day").alias("day")).agg(
        F.count_distinct("id").alias("orders"), F.sum("total").alias("total"),
        F.sum(F.col("total") - F.col("tax")).alias("total_ex_tax"))
    return agg.select("day", "orders", cents("total").alias("total"), cents("total_ex_tax").alias("total_ex_tax"))


RANGE_TOTALS_SQL = """
SELECT CAST(date_created AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(DISTINCT id) AS BIGINT) AS orders,
  CAST(round(sum(total), 2) AS DECIMAL(38,2)) AS total, CAST(round(sum(total - tax), 2) AS DECIMAL(38,2)) AS total_ex_tax
FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','partially_refunded','revoked','on_hold')
  AND date_created >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1
"""


def older_totals(store: Store) -> DataFrame:
    """Unconverted totals of all net order rows, refunds included, by UTC hour, by UTC month and by product, with and without tax.

    Hours and months count orders, products count lines. Orders are summed by
    hour first, and the months from the hours.
    """
    orders = store.store_orders.filter(_is("status", *st.NET))
    sums = [F.sum(c).alias(c) for c in ("entries", "total", "total_ex_tax")]
    counted = [F.count(F.lit(1)).alias("entries"), F.sum("total").alias("total"), F.sum(F.col("total") - F.col("tax")).alias("total_ex_tax")]
    hours = orders.groupBy(F.date_trunc("hour", "date_created").alias("bucket")).agg(*counted)
    months = hours.groupBy(F.date_trunc("month", "bucket").alias("bucket")).agg(*sums)
    lines = store.order_items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").groupBy("product_id").agg(*counted)
    both = hours.withColumn("grain", F.lit("hour")).unionByName(months.withColumn("grain", F.lit("month"))) \
        .unionByName(lines.withColumn("grain", F.lit("product")), allowMissingColumns=True)
    return both.select("grain", "bucket", "product_id", "entries", cents("total").alias("total"), cents("total_ex_tax").alias("total_ex_tax"))


OLDER_TOTALS_SQL = """
WITH o AS (SELECT * FROM store_orders WHERE status IN ('complete','publish','partially_refunded','revoked','on_hold')),
x AS (SELECT 'hour' AS grain, date_trunc('hour', date_created) AS bucket, NULL AS product_id, total, tax FROM o
      UNION ALL SELECT 'month', date_trunc('month', date_created), NULL, total, tax FROM o
      UNION ALL SELECT 'product', NULL, product_id, total, tax FROM order_items WHERE order_id IN (SELECT id FROM o))
SELECT grain, bucket, product_id, count(*) AS entries, CAST(round(sum(total), 2) AS DECIMAL(38,2)) AS total,
  CAST(round(sum(total - tax), 2) AS DECIMAL(38,2)) AS total_ex_tax FROM x GROUP BY ALL
"""


def recount_store(store: Store) -> DataFrame:
    """Store lifetime earnings: unconverted gross sales plus their refunds, clamped at 0 once."""
    o = store.store_orders.select("id", "parent", "type", "status", "total")
    sales = gross_sales(o)
    refunds = refunds_of(o, sales)
    total = sales.select("total").unionByName(refunds.select("total")).agg(sum0("total").alias("t"))
    return total.select(cents(F.greatest(F.col("t"), F.lit(0))).alias("earnings"))


RECOUNT_STORE_SQL = """
WITH s AS (SELECT id, total FROM store_orders WHERE type = 'sale'
           AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
r AS (SELECT o.total FROM store_orders o JOIN s ON o.parent = s.id WHERE o.type = 'refund')
SELECT CAST(round(greatest(coalesce((SELECT sum(total) FROM s), 0) + coalesce((SELECT sum(total) FROM r), 0), 0), 2) AS DECIMAL(38,2)) AS earnings
"""


# ---------------------------------------------------------------- refunds


def refund_counts_amounts(store: Store) -> DataFrame:
    """Refund orders, fully refunded sales and items, and the refunded amount and mean."""
    o = store.store_orders
    orders_part = o.agg(
        F.count_if((F.col("type") == "refund") & (F.col("status") == "complete")).alias("refunds"),
        F.count_if((F.col("type") == "sale") & (F.col("status") == "refunded")).alias("refunded_sales"),
        F.sum(F.when((F.col("type") == "refund") & (F.col("status") == "complete"),
                     F.abs(to_store("total")))).alias("refunded_amount"),
        F.avg(F.when((F.col("type") == "refund") & (F.col("status") == "complete"),
                     F.abs(to_store("total")).cast("double"))).alias("average_refund"))
    sale_ids = o.filter(F.col("type") == "sale").select(F.col("id").alias("order_id"))
    items_part = store.order_items.filter(F.col("status") == "refunded") \
        .join(sale_ids, "order_id", "left_semi").agg(F.count(F.lit(1)).alias("refunded_items"))
    merged = merge_single_rows(orders_part, items_part)
    return merged.select("refunds", "refunded_sales", "refunded_items",
                         cents(F.coalesce("refunded_amount", F.lit(0))).alias("refunded_amount"),
                         "average_refund")


REFUND_COUNTS_AMOUNTS_SQL = """
SELECT
  CAST((SELECT count(*) FROM store_orders WHERE type = 'refund' AND status = 'complete') AS BIGINT) AS refunds,
  CAST((SELECT count(*) FROM store_orders WHERE type = 'sale' AND status = 'refunded') AS BIGINT) AS refunded_sales,
  CAST((SELECT count(*) FROM order_items WHERE status = 'refunded' AND order_id IN (SELECT id FROM store_orders WHERE type = 'sale')) AS BIGINT) AS refunded_items,
  CAST(round(coalesce((SELECT sum(abs(total / rate)) FROM store_orders WHERE type = 'refund' AND status = 'complete'), 0), 2) AS DECIMAL(38,2)) AS refunded_amount,
  (SELECT avg(abs(total / rate)) FROM store_orders WHERE type = 'refund' AND status = 'complete') AS average_refund
"""


def refund_rate(store: Store, first: int = YEARS[0], last: int = YEARS[1]) -> DataFrame:
    """Percent of gross sales that have at least one refund, per UTC year of the sale."""
    o = store.store_orders
    parents = o.filter((F.col("type") == "refund") & (F.col("parent") != 0)) \
        .select(F.col("parent").alias("id")).distinct().withColumn("has_refund", F.lit(True))
    sales = gross_sales(o).select("id", F.year("date_created").alias("year")) \
        .join(parents, "id", "left")
    agg = sales.groupBy("year").agg(F.count(F.lit(1)).alias("sales"),
                                    F.count_if(F.col("has_refund")).alias("refunded"))
    out = year_spine(store.spark, first, last).join(agg, "year", "left") \
        .select("year", F.coalesce("sales", F.lit(0)).alias("sales"),
                F.coalesce("refunded", F.lit(0)).alias("refunded"))
    return out.withColumn("rate_pct", F.when(F.col("sales") > 0,
                                             F.col("refunded") / F.col("sales") * 100))


REFUND_RATE_SQL = """
WITH y AS (SELECT range::INTEGER AS year FROM range(2022, 2025)),
p AS (SELECT DISTINCT parent FROM store_orders WHERE type = 'refund'),
a AS (SELECT year(s.date_created AT TIME ZONE 'UTC') AS year, count(*) AS n, count(p.parent) AS r
      FROM store_orders s LEFT JOIN p ON p.parent = s.id
      WHERE s.type = 'sale' AND s.status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') GROUP BY 1)
SELECT y.year, CAST(coalesce(n, 0) AS BIGINT) AS sales, CAST(coalesce(r, 0) AS BIGINT) AS refunded,
  CASE WHEN coalesce(n, 0) > 0 THEN r * 100.0 / n END AS rate_pct
FROM y LEFT JOIN a USING (year)
"""


def average_refund_time(store: Store) -> DataFrame:
    """Mean seconds from a sale's completion (else creation) to each of its refunds."""
    o = store.store_orders
    sales = o.select(F.col("id").alias("parent"),
                     F.coalesce("date_completed", "date_created").alias("sold_at"))
    pairs = o.filter(F.col("type") == "refund").select("parent", "date_created").join(sales, "parent")
    secs = (F.unix_micros("date_created") - F.unix_micros("sold_at")) / F.lit(1e6)
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), F.avg(secs).alias("mean_seconds"))


AVERAGE_REFUND_TIME_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pairs,
  avg(epoch(r.date_created) - epoch(coalesce(s.date_completed, s.date_created))) AS mean_seconds
FROM store_orders r JOIN store_orders s ON r.parent = s.id WHERE r.type = 'refund'
"""


# ---------------------------------------------------------------- customers


def customer_value_metrics(store: Store) -> DataFrame:
    """Mean lifetime value and mean number of sales per buying customer."""
    sales = gross_sales(store.store_orders).filter(F.col("customer_id") != 0)
    per = sales.groupBy("customer_id").agg(F.sum(to_store("total")).alias("value"),
                                           F.count(F.lit(1)).alias("n"))
    return per.agg(F.count(F.lit(1)).alias("customers"),
                   F.avg(F.col("value").cast("double")).alias("mean_value"),
                   (F.sum("n") / F.count(F.lit(1))).alias("mean_orders"))


CUSTOMER_VALUE_METRICS_SQL = """
WITH per AS (SELECT customer_id, sum(total / rate) AS v, count(*) AS n FROM store_orders
             WHERE type = 'sale' AND customer_id <> 0
               AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS customers, avg(v) AS mean_value, sum(n) * 1.0 / count(*) AS mean_orders FROM per
"""


def new_customers(store: Store, first: int = YEARS[0], last: int = YEARS[1]) -> DataFrame:
    """Customers created per UTC year whose cached purchase count is above 0."""
    agg = store.store_customers.filter(F.col("purchase_count") > 0) \
        .groupBy(F.year("date_created").alias("year")).agg(F.count(F.lit(1)).alias("new_customers"))
    return year_spine(store.spark, first, last).join(agg, "year", "left") \
        .select("year", F.coalesce("new_customers", F.lit(0)).alias("new_customers"))


NEW_CUSTOMERS_SQL = """
WITH y AS (SELECT range::INTEGER AS year FROM range(2022, 2025)),
a AS (SELECT year(date_created AT TIME ZONE 'UTC') AS year, count(*) AS n FROM store_customers WHERE purchase_count > 0 GROUP BY 1)
SELECT y.year, CAST(coalesce(n, 0) AS BIGINT) AS new_customers FROM y LEFT JOIN a USING (year)
"""


# ---------------------------------------------------------------- discounts


def discount_metrics(store: Store) -> DataFrame:
    """Uses, savings and mean saving per discount code, with the discounted share of gross sales.

    The code is the trimmed, upper-cased adjustment description. The share is
    one global aggregate attached to every row.
    """
    sales = gross_sales(store.store_orders)
    uses = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("object_type") == "order")) \
        .join(sales.select(F.col("id").alias("object_id")), "object_id", "left_semi") \
        .select(F.upper(F.trim("description")).alias("code"), to_store("total").alias("amt"))
    per_code = uses.groupBy("code").agg(F.count(F.lit(1)).alias("uses"), F.sum("amt").alias("s"),
                                        F.avg(F.col("amt").cast("double")).alias("average"))
    share = sales.agg((F.count_if(F.col("discount") > 0) / F.count(F.lit(1)) * 100).alias("discounted_share"))
    return with_totals(per_code, share).select("code", "uses", cents("s").alias("savings"), "average",
                                                "discounted_share")


DISCOUNT_METRICS_SQL = """
WITH s AS (SELECT * FROM store_orders WHERE type = 'sale'
           AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
u AS (SELECT upper(trim(a.description)) AS code, a.total / a.rate AS amt FROM order_adjustments a
      WHERE a.type = 'discount' AND a.object_type = 'order' AND a.object_id IN (SELECT id FROM s))
SELECT code, CAST(count(*) AS BIGINT) AS uses, CAST(round(sum(amt), 2) AS DECIMAL(38,2)) AS savings, avg(amt) AS average,
  (SELECT count(*) FILTER (WHERE discount > 0) * 100.0 / count(*) FROM s) AS discounted_share
FROM u GROUP BY code
"""


# ---------------------------------------------------------------- gateways


def gateway_metrics(store: Store) -> DataFrame:
    """Per gateway: gross sales, their converted earnings, refunded amount and mean order."""
    o = store.store_orders
    is_sale = (F.col("type") == "sale") & _is("status", *st.GROSS)
    amt = to_store("total")
    agg = o.groupBy("gateway").agg(
        F.count_if(is_sale).alias("sales"),
        sum0(F.when(is_sale, amt)).alias("e"),
        sum0(F.when(F.col("type") == "refund", amt)).alias("r"))
    return agg.select("gateway", "sales", cents("e").alias("earnings"), cents(F.abs("r")).alias("refunds"),
                      F.when(F.col("sales") > 0, F.col("e").cast("double") / F.col("sales")).alias("average"))


GATEWAY_METRICS_SQL = """
SELECT gateway,
  CAST(count(*) FILTER (WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')) AS BIGINT) AS sales,
  CAST(round(coalesce(sum(total / rate) FILTER (WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')), 0), 2) AS DECIMAL(38,2)) AS earnings,
  CAST(round(abs(coalesce(sum(total / rate) FILTER (WHERE type = 'refund'), 0)), 2) AS DECIMAL(38,2)) AS refunds,
  sum(total / rate) FILTER (WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold'))
    / nullif(count(*) FILTER (WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')), 0) AS average
FROM store_orders GROUP BY gateway
"""


def _status_matrix(df: DataFrame, key: str) -> DataFrame:
    sale = F.col("type") == "sale"
    return df.groupBy(key).agg(
        F.count_if(sale & _is("status", *st.GROSS)).alias("complete_sales"),
        F.count_if(sale & _is("status", *st.INCOMPLETE)).alias("incomplete_sales"),
        F.count_if((F.col("type") == "refund") & (F.col("status") == "complete")).alias("refunds"),
        F.count_if(sale).alias("all_sales"))


def gateway_status_matrix(store: Store) -> DataFrame:
    """Per gateway: gross sales, incomplete sales, complete refunds and all sales; all-zero rows dropped."""
    m = _status_matrix(store.store_orders, "gateway")
    return m.filter((F.col("complete_sales") + F.col("incomplete_sales") + F.col("refunds")
                     + F.col("all_sales")) > 0)


GATEWAY_STATUS_MATRIX_SQL = """
SELECT * FROM (SELECT gateway,
  CAST(count(*) FILTER (WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')) AS BIGINT) AS complete_sales,
  CAST(count(*) FILTER (WHERE type = 'sale' AND status IN ('pending','abandoned','processing','failed','cancelled')) AS BIGINT) AS incomplete_sales,
  CAST(count(*) FILTER (WHERE type = 'refund' AND status = 'complete') AS BIGINT) AS refunds,
  CAST(count(*) FILTER (WHERE type = 'sale') AS BIGINT) AS all_sales
FROM store_orders GROUP BY gateway) WHERE complete_sales + incomplete_sales + refunds + all_sales > 0
"""


def payment_method(meta_col: str = "meta", key: str = "payment_method_type", default: str = "card"):
    """Last meta value under ``key`` in array order, trimmed and lower-cased; ``default`` when absent."""
    hits = F.filter(F.col(meta_col), lambda m: m["meta_key"] == key)
    last = F.element_at(hits, -1)["meta_value"]
    return F.coalesce(F.lower(F.trim(F.when(F.size(hits) > 0, last))), F.lit(default))


def payment_method_matrix(store: Store, gateway: str = "stripe") -> DataFrame:
    """The gateway status matrix split by payment method within one gateway."""
    o = store.store_orders.filter(F.col("gateway") == gateway).withColumn("method", payment_method())
    return _status_matrix(o, "method").filter(F.col("complete_sales") > 0)


PAYMENT_METHOD_MATRIX_SQL = """
WITH o AS (SELECT *, coalesce(lower(trim(
            (list_filter(meta, lambda m: m.meta_key = 'payment_method_type'))[-1].meta_value)), 'card') AS method
           FROM store_orders WHERE gateway = 'stripe')
SELECT * FROM (SELECT method,
  CAST(count(*) FILTER (WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')) AS BIGINT) AS complete_sales,
  CAST(count(*) FILTER (WHERE type = 'sale' AND status IN ('pending','abandoned','processing','failed','cancelled')) AS BIGINT) AS incomplete_sales,
  CAST(count(*) FILTER (WHERE type = 'refund' AND status = 'complete') AS BIGINT) AS refunds,
  CAST(count(*) FILTER (WHERE type = 'sale') AS BIGINT) AS all_sales
FROM o GROUP BY method) WHERE complete_sales > 0
"""


def gateway_currency_totals(store: Store, as_of: str = "2025-01-01") -> DataFrame:
    """Gross sale count and raw total per gateway and currency, per gateway, per currency and overall.

    Each sale is tagged with the periods it belongs to (lifetime, and 30 or 7
    days by completion date) and exploded, so all periods and all four
    grouping sets come from a single scan and a single grouped aggregate.
    """
    a = dt.datetime.fromisoformat(as_of)
    s = gross_sales(store.store_orders)

    def blank(c: str):
        return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("unknown"))

    done = F.col("date_completed")
    tags = F.array(F.lit("lifetime"),
                   F.when(in_range(done, (a - dt.timedelta(days=30)).isoformat(" "), a.isoformat(" ")), F.lit("30d")),
                   F.when(in_range(done, (a - dt.timedelta(days=7)).isoformat(" "), a.isoformat(" ")), F.lit("7d")))
    rows = s.select(blank("gateway").otherwise(F.col("gateway")).alias("gateway"),
                    blank("currency").otherwise(F.upper(F.trim("currency"))).alias("currency"),
                    "total", F.explode(F.array_compact(tags)).alias("period"))
    agg = rows.groupingSets([["period", "gateway", "currency"], ["period", "gateway"],
                             ["period", "currency"], ["period"]], "period", "gateway", "currency") \
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("total"))
    return agg.select("period", "gateway", "currency", "sales", cents("total").alias("total"))


GATEWAY_CURRENCY_TOTALS_SQL = """
WITH s AS (SELECT CASE WHEN gateway IS NULL OR trim(gateway) = '' THEN 'unknown' ELSE gateway END AS gateway,
                  CASE WHEN currency IS NULL OR trim(currency) = '' THEN 'unknown' ELSE upper(trim(currency)) END AS currency,
                  total, date_completed
           FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
x AS (SELECT 'lifetime' AS period, gateway, currency, total FROM s
      UNION ALL SELECT '30d', gateway, currency, total FROM s WHERE date_completed >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND date_completed < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      UNION ALL SELECT '7d', gateway, currency, total FROM s WHERE date_completed >= TIMESTAMPTZ '2024-12-25 00:00:00+00' AND date_completed < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT period, gateway, currency, CAST(count(*) AS BIGINT) AS sales, CAST(round(sum(total), 2) AS DECIMAL(38,2)) AS total
FROM x GROUP BY GROUPING SETS ((period, gateway, currency), (period, gateway), (period, currency), (period))
"""


# ---------------------------------------------------------------- tax


def tax_by_year(store: Store) -> DataFrame:
    """Unconverted tax of settled rows (any type) per UTC year with rows."""
    return store.store_orders.filter(_is("status", *st.SETTLED)) \
        .groupBy(F.year("date_created").alias("year")).agg(cents(F.sum("tax")).alias("tax"))


TAX_BY_YEAR_SQL = """
SELECT CAST(year(date_created AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(round(sum(tax), 2) AS DECIMAL(38,2)) AS tax
FROM store_orders WHERE status IN ('complete','publish','revoked') GROUP BY 1
"""


def tax_collected(store: Store, country: str = "US", first: int = YEARS[0], last: int = YEARS[1]) -> DataFrame:
    """Converted tax per UTC year, store-wide and for orders with an address in one country.

    A refund takes its parent sale's addresses. The country set is a distinct
    list of order ids, so an order with several matching addresses counts once.
    """
    o = store.store_orders.filter(F.col("type").isin("sale", "refund") & _is("status", *st.GROSS))
    in_country = store.order_addresses.filter(F.upper(F.trim("country")) == country.upper()) \
        .select(F.col("order_id").alias("addr_order")).distinct().withColumn("hit", F.lit(True))
    rows = o.select(F.year("date_created").alias("year"), to_store("tax").alias("t"),
                    F.when(F.col("type") == "refund", F.col("parent")).otherwise(F.col("id")).alias("addr_order")) \
        .join(in_country, "addr_order", "left")
    agg = rows.groupBy("year").agg(F.sum("t").alias("tax"), F.sum(F.when(F.col("hit"), F.col("t"))).alias("tax_c"))
    return year_spine(store.spark, first, last).join(agg, "year", "left").select(
        "year", cents(F.coalesce("tax", F.lit(0))).alias("tax"),
        cents(F.coalesce("tax_c", F.lit(0))).alias(f"tax_{country.lower()}"))


TAX_COLLECTED_SQL = """
WITH y AS (SELECT range::INTEGER AS year FROM range(2022, 2025)),
us AS (SELECT DISTINCT order_id FROM order_addresses WHERE upper(trim(country)) = 'US'),
o AS (SELECT year(date_created AT TIME ZONE 'UTC') AS year, tax / rate AS t,
             CASE WHEN type = 'refund' THEN parent ELSE id END AS k
      FROM store_orders WHERE type IN ('sale','refund') AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
a AS (SELECT year, sum(t) AS tax, sum(t) FILTER (WHERE k IN (SELECT order_id FROM us)) AS tu FROM o GROUP BY 1)
SELECT y.year, CAST(round(coalesce(tax, 0), 2) AS DECIMAL(38,2)) AS tax, CAST(round(coalesce(tu, 0), 2) AS DECIMAL(38,2)) AS tax_us
FROM y LEFT JOIN a USING (year)
"""
