"""Report time series: one row per bucket of the range, gaps filled with zero.

Each series filters on the stored UTC column (pushed to the scan), aggregates
per bucket with a map-side partial aggregate, and joins the at most
``buckets`` result rows onto a spine built from the range alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.dates import choose_grain
from shopledger.functions.money import cents, to_store
from shopledger.plans.report_filter import ReportFilter, scope_orders
from shopledger.plans.series import bucket_series
from shopledger.sources.store import Store

FULL_RANGE = ("2022-01-01", "2025-01-01")
LAST_QUARTER = ("2024-10-01", "2025-01-01")


def earnings_series(store: Store, start: str = FULL_RANGE[0], end: str = FULL_RANGE[1],
                    grain: str | None = None, tz: str = "UTC") -> DataFrame:
    """Store earnings after refunds per bucket, in store currency, taxes included.

    Sales and refund rows in the gross statuses count by their own creation
    date, so a refund lowers the bucket it was issued in.
    """
    f = ReportFilter(start=start, end=end, types=("sale", "refund"), tz=tz)
    rows = scope_orders(store.store_orders.select(
        "id", "type", "status", "currency", "gateway", "total", "tax", "rate", "date_created"), f)
    s = bucket_series(rows, "date_created", start, end, grain or choose_grain(start, end),
                      [F.sum("amt").alias("earnings")], tz=tz)
    return s.select(F.col("bucket"), cents("earnings").alias("earnings"))


EARNINGS_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket, sum(total / rate) AS e
      FROM store_orders WHERE type IN ('sale', 'refund')
        AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')
        AND date_created >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      GROUP BY 1)
SELECT b.bucket, CAST(round(coalesce(a.e, 0), 2) AS DECIMAL(38,2)) AS earnings FROM b LEFT JOIN a USING (bucket)
"""


def sales_series(store: Store, start: str = FULL_RANGE[0], end: str = FULL_RANGE[1],
                 grain: str = "month") -> DataFrame:
    """Count of net sales (gross statuses without fully refunded) per bucket."""
    rows = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.NET))
    return bucket_series(rows, "date_created", start, end, grain, [F.count(F.lit(1)).alias("sales")])


SALES_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket, count(*) AS n
      FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','partially_refunded','revoked','on_hold')
      GROUP BY 1)
SELECT b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS sales FROM b LEFT JOIN a USING (bucket)
"""


def refund_series(store: Store, start: str = FULL_RANGE[0], end: str = FULL_RANGE[1],
                  grain: str = "month") -> DataFrame:
    """Refund count and refunded amount (store currency) per bucket of the refund's date."""
    rows = store.store_orders.filter((F.col("type") == "refund")
                                     & F.col("status").isin("complete", "partially_refunded"))
    s = bucket_series(rows, "date_created", start, end, grain,
                      [F.count(F.lit(1)).alias("refunds"), F.sum(to_store("total")).alias("amount")])
    return s.select("bucket", "refunds", cents(F.abs("amount")).alias("amount"))


REFUND_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket, count(*) AS n, sum(total / rate) AS amt
      FROM store_orders WHERE type = 'refund' AND status IN ('complete', 'partially_refunded')
        AND date_created >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      GROUP BY 1)
SELECT b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS refunds,
       CAST(round(abs(coalesce(a.amt, 0)), 2) AS DECIMAL(38,2)) AS amount FROM b LEFT JOIN a USING (bucket)
"""


def product_line_amounts(store: Store, product_id: int | None = None) -> DataFrame:
    """Converted money of a product's lines plus their non-discount item adjustments.

    Lines count on sale or refund orders in the gross statuses; item
    adjustments (fees) count when the order is in the net statuses. Both
    parts are kept row by row (a union all), so equal amounts never merge.
    """
    items = store.order_items
    if product_id is not None:
        items = items.filter(F.col("product_id") == product_id)
    orders = store.store_orders.filter(F.col("type").isin("sale", "refund")
                                       & F.col("status").isin(*st.GROSS)) \
        .select(F.col("id").alias("order_id"), F.col("status").alias("order_status"))
    lines = items.select(F.col("id").alias("item_id"), "order_id", "date_created",
                         to_store("total").alias("amt")).join(orders, "order_id")
    adj = store.order_adjustments.filter((F.col("object_type") == "order_item")
                                         & (F.col("type") != "discount")) \
        .select(F.col("object_id").alias("item_id"), to_store("total").alias("adj_amt"))
    fees = lines.filter(F.col("order_status").isin(*st.NET)) \
        .select("item_id", "date_created").join(adj, "item_id") \
        .select("date_created", F.col("adj_amt").alias("amt"))
    return lines.select("date_created", "amt").unionByName(fees)


def product_earnings_series(store: Store, product_id: int = 7, start: str = "2024-04-01",
                            end: str = "2024-07-01", grain: str = "day") -> DataFrame:
    """Converted earnings of one product per bucket of the line's date (daily by default)."""
    rows = product_line_amounts(store, product_id)
    s = bucket_series(rows, "date_created", start, end, grain or choose_grain(start, end),
                      [F.sum("amt").alias("earnings")])
    return s.select("bucket", cents("earnings").alias("earnings"))


PRODUCT_EARNINGS_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) t(g)),
o AS (SELECT id, status FROM store_orders WHERE type IN ('sale','refund')
      AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
l AS (SELECT i.id, i.date_created, i.total / i.rate AS amt, o.status FROM order_items i JOIN o ON i.order_id = o.id WHERE i.product_id = 7),
x AS (SELECT date_created, amt FROM l
      UNION ALL
      SELECT l.date_created, a.total / a.rate FROM order_adjustments a JOIN l ON a.object_id = l.id
      WHERE a.object_type = 'order_item' AND a.type <> 'discount'
        AND l.status IN ('complete','publish','partially_refunded','revoked','on_hold')),
a AS (SELECT CAST(date_created AT TIME ZONE 'UTC' AS DATE) AS bucket, sum(amt) AS e FROM x
      WHERE date_created >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY 1)
SELECT b.bucket, CAST(round(coalesce(a.e, 0), 2) AS DECIMAL(38,2)) AS earnings FROM b LEFT JOIN a USING (bucket)
"""


def product_sales_series(store: Store, product_id: int = 7, start: str = LAST_QUARTER[0],
                         end: str = LAST_QUARTER[1], grain: str = "day") -> DataFrame:
    """Daily count of a product's sale lines (not units); order and line both net."""
    orders = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.NET)) \
        .select(F.col("id").alias("order_id"))
    lines = store.order_items.filter((F.col("product_id") == product_id)
                                     & F.col("status").isin("complete", "partially_refunded",
                                                            "revoked", "on_hold")) \
        .join(orders, "order_id", "left_semi")
    return bucket_series(lines, "date_created", start, end, grain or choose_grain(start, end),
                         [F.count(F.lit(1)).alias("sales")])


PRODUCT_SALES_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g)),
a AS (SELECT CAST(i.date_created AT TIME ZONE 'UTC' AS DATE) AS bucket, count(*) AS n FROM order_items i
      WHERE i.product_id = 7 AND i.status IN ('complete','partially_refunded','revoked','on_hold')
        AND i.order_id IN (SELECT id FROM store_orders WHERE type = 'sale'
                           AND status IN ('complete','publish','partially_refunded','revoked','on_hold'))
      GROUP BY 1)
SELECT b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS sales FROM b LEFT JOIN a USING (bucket)
"""


def gateway_series(store: Store, start: str = FULL_RANGE[0], end: str = FULL_RANGE[1],
                   grain: str = "month") -> DataFrame:
    """Settled rows per gateway and bucket: row count and converted sum.

    No type filter, so refund rows (status complete) count and lower earnings.
    Every gateway that occurs gets every bucket.
    """
    rows = store.store_orders.filter(F.col("status").isin(*st.SETTLED)) \
        .select("gateway", "date_created", to_store("total").alias("amt"))
    s = bucket_series(rows, "date_created", start, end, grain,
                      [F.count(F.lit(1)).alias("orders"), F.sum("amt").alias("earnings")], by=["gateway"])
    return s.select("gateway", "bucket", "orders", cents("earnings").alias("earnings"))


GATEWAY_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
r AS (SELECT * FROM store_orders WHERE status IN ('complete','publish','revoked')
      AND date_created >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
g AS (SELECT DISTINCT gateway FROM r),
a AS (SELECT gateway, CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket,
             count(*) AS n, sum(total / rate) AS e FROM r GROUP BY 1, 2)
SELECT g.gateway, b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS orders,
       CAST(round(coalesce(a.e, 0), 2) AS DECIMAL(38,2)) AS earnings
FROM g CROSS JOIN b LEFT JOIN a ON a.gateway = g.gateway AND a.bucket = b.bucket
"""


def customer_series(store: Store, start: str = FULL_RANGE[0], end: str = FULL_RANGE[1],
                    grain: str = "month") -> DataFrame:
    """New customers with a purchase per bucket of their creation date (cached count)."""
    rows = store.store_customers.filter(F.col("purchase_count") > 0)
    return bucket_series(rows, "date_created", start, end, grain, [F.count(F.lit(1)).alias("customers")])


CUSTOMER_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket, count(*) AS n
      FROM store_customers WHERE purchase_count > 0 GROUP BY 1)
SELECT b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS customers FROM b LEFT JOIN a USING (bucket)
"""


def discount_series(store: Store, code: str | None = None, start: str = FULL_RANGE[0],
                    end: str = FULL_RANGE[1], grain: str = "month") -> DataFrame:
    """Discount adjustments per bucket, optionally one code; no order status test."""
    rows = store.order_adjustments.filter(F.col("type") == "discount")
    if code is not None:
        rows = rows.filter(F.upper(F.trim("description")) == code.strip().upper())
    return bucket_series(rows, "date_created", start, end, grain, [F.count(F.lit(1)).alias("uses")])


DISCOUNT_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
a AS (SELECT CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS bucket, count(*) AS n
      FROM order_adjustments WHERE type = 'discount' GROUP BY 1)
SELECT b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS uses FROM b LEFT JOIN a USING (bucket)
"""


def file_download_series(store: Store, hot_product: int = 7, start: str = LAST_QUARTER[0],
                         end: str = LAST_QUARTER[1], grain: str = "day") -> DataFrame:
    """File downloads per bucket, overall and for one product."""
    rows = store.file_downloads.select("product_id", "date_created")
    return bucket_series(rows, "date_created", start, end, grain or choose_grain(start, end),
                         [F.count(F.lit(1)).alias("downloads"),
                          F.count_if(F.col("product_id") == hot_product).alias("hot_product")])


FILE_DOWNLOAD_SERIES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS bucket FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g)),
a AS (SELECT CAST(date_created AT TIME ZONE 'UTC' AS DATE) AS bucket, count(*) AS n,
             count(*) FILTER (WHERE product_id = 7) AS h
      FROM file_downloads GROUP BY 1)
SELECT b.bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS downloads, CAST(coalesce(a.h, 0) AS BIGINT) AS hot_product
FROM b LEFT JOIN a USING (bucket)
"""
