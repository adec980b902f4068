"""Per-key ordering: numbering, first and latest records, status histories, bundles and shares.

Windows are always partitioned by an entity key (order, parent sale,
customer), so each window partition is one entity's few rows. The only global
order, gap-free numbering, is split into balanced range partitions whose
counts are combined through a tiny offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.money import cents, to_store
from shopledger.session import work_dir
from shopledger.sources.store import Store


def dense_sequence(df: DataFrame, order: Sequence[str], start: int = 1, name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..n (plus ``start - 1``) in the order of ``order``, a unique key.

    Rows are range-partitioned on the key (Spark samples the key to balance the
    partitions, so a burst of rows on one day is split like any other) and
    checkpointed, which fixes each row's partition. Each partition numbers its
    own rows; a running sum over the per-partition counts, one row per
    partition, gives every partition its offset.
    """
    spark = df.sparkSession
    work_dir(spark, "sequence")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranged.join(F.broadcast(offsets), "_part") \
        .withColumn(name, F.col("_offset") + local + (start - 1)).drop("_part", "_offset")


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str = "running",
                  partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in the order of ``order`` (ties in any fixed order), over all rows.

    Same scheme as :func:`dense_sequence`: balanced range partitions fixed by a
    checkpoint, a running sum inside each partition, and per-partition offsets
    from a table with one row per partition.
    """
    spark = df.sparkSession
    work_dir(spark, "running")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()) \
        .withColumn("_tie", F.monotonically_increasing_id()).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select("_part", (F.sum("_t").over(Window.orderBy("_part")) - F.col("_t")).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy("_part").orderBy(*order, "_tie")
                              .rowsBetween(Window.unboundedPreceding, 0))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + local) \
        .drop("_part", "_offset", "_tie")


def carry_forward(df: DataFrame, order: Sequence[str], value: str, name: str = "latest",
                  partitions: int | None = None) -> DataFrame:
    """The last ``value`` that is not null at or before each row in the order of ``order``, a unique key, over all rows.

    With a key first in ``order`` this finds the latest earlier record of each
    key (compare the key, which ``value`` should hold). Keys are split over range
    partitions like everything else: each partition passes its last value on
    through a table with one row per partition.
    """
    spark = df.sparkSession
    work_dir(spark, "carried")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    passed = ranged.groupBy("_part").agg(last.alias("_last")) \
        .select("_part", F.last("_last", ignorenulls=True).over(before).alias("_passed"))
    local = F.last(value, ignorenulls=True).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.join(F.broadcast(passed), "_part").withColumn(name, F.coalesce(local, "_passed")).drop("_part", "_passed")


def number_orders(store: Store, start: int = 1001, prefix: str = "INV-", postfix: str = "") -> DataFrame:
    """Consecutive order numbers for sales in creation order, continuing from ``start``."""
    sales = store.store_orders.filter((F.col("type") == "sale") & (F.col("status") != "trash")) \
        .select("id", "date_created")
    out = dense_sequence(sales, ["date_created", "id"], start=start, name="sequential")
    return out.select("id", "sequential",
                      F.concat(F.lit(prefix), F.col("sequential").cast("string"), F.lit(postfix)).alias("order_number"))


NUMBER_ORDERS_SQL = """
SELECT id, CAST(1000 + row_number() OVER (ORDER BY date_created, id) AS BIGINT) AS sequential,
  'INV-' || CAST(1000 + row_number() OVER (ORDER BY date_created, id) AS VARCHAR) AS order_number
FROM store_orders WHERE type = 'sale' AND status <> 'trash'
"""


def number_refunds(store: Store) -> DataFrame:
    """Refund numbers: the sale id, ``-R-`` and the refund's position among that sale's refunds."""
    r = store.store_orders.filter((F.col("type") == "refund") & (F.col("parent") != 0))
    k = F.row_number().over(Window.partitionBy("parent").orderBy("date_created", "id"))
    return r.select("id", "parent", F.concat(F.col("parent").cast("string"), F.lit("-R-"), k.cast("string"))
                    .alias("refund_number"))


NUMBER_REFUNDS_SQL = """
SELECT id, parent, CAST(parent AS VARCHAR) || '-R-' || CAST(row_number() OVER (PARTITION BY parent ORDER BY date_created, id) AS VARCHAR) AS refund_number
FROM store_orders WHERE type = 'refund' AND parent <> 0
"""


def primary_order_records(store: Store) -> DataFrame:
    """Each order's earliest transaction (ties: lowest id) and its billing address with the highest id."""
    tx = store.order_transactions.filter(F.col("object_type") == "order").groupBy(F.col("object_id").alias("order_id")) \
        .agg(F.min_by(F.struct("transaction_id", "gateway"), F.struct("date_created", "id")).alias("t"))
    addr = store.order_addresses.filter(F.col("type") == "billing").groupBy("order_id") \
        .agg(F.max_by(F.struct("country", "region"), "id").alias("a"))
    return store.store_orders.select(F.col("id").alias("order_id")) \
        .join(tx, "order_id", "left").join(addr, "order_id", "left") \
        .select("order_id", F.col("t.transaction_id").alias("transaction_id"), F.col("t.gateway").alias("gateway"),
                F.upper(F.trim("a.country")).alias("country"), F.col("a.region").alias("region"))


PRIMARY_ORDER_RECORDS_SQL = """
WITH t AS (SELECT object_id AS order_id, arg_min_null(transaction_id, (date_created, id)) AS transaction_id,
                  arg_min_null(gateway, (date_created, id)) AS gateway
           FROM order_transactions WHERE object_type = 'order' GROUP BY 1),
a AS (SELECT order_id, arg_max_null(country, id) AS country, arg_max_null(region, id) AS region FROM order_addresses WHERE type = 'billing' GROUP BY 1)
SELECT o.id AS order_id, t.transaction_id, t.gateway, upper(trim(a.country)) AS country, a.region
FROM store_orders o LEFT JOIN t ON t.order_id = o.id LEFT JOIN a ON a.order_id = o.id
"""


def enforce_single_current(store: Store, table: str = "customer_emails", key: str = "customer_id",
                           flag: str = "type", current: str = "primary", demoted: str = "secondary") -> DataFrame:
    """Keep one current row per key: the newest (then highest id) current row wins, the rest are demoted."""
    df = store.table(table)
    winners = df.filter(F.col(flag) == current).groupBy(key) \
        .agg(F.max_by("id", F.struct("date_created", "id")).alias("_win"))
    out = df.join(winners, key, "left")
    return out.select("id", key, F.when((F.col(flag) == current) & (F.col("id") != F.col("_win")), F.lit(demoted))
                      .otherwise(F.col(flag)).alias(flag))


ENFORCE_SINGLE_CURRENT_SQL = """
WITH w AS (SELECT customer_id, arg_max_null(id, (date_created, id)) AS win FROM customer_emails WHERE type = 'primary' GROUP BY 1)
SELECT e.id, e.customer_id, CASE WHEN e.type = 'primary' AND e.id <> w.win THEN 'secondary' ELSE e.type END AS type
FROM customer_emails e LEFT JOIN w ON w.customer_id = e.customer_id
"""


def status_changes(events: DataFrame) -> DataFrame:
    """The store's status-change events with an order, exact repeated rows once."""
    return events.filter((F.col("source") == "store") & (F.col("event_type") == "status_change")
                         & F.col("order_id").isNotNull()).distinct()


def status_history(store: Store) -> DataFrame:
    """One from-to record per status change of each order, numbered in event order."""
    w = Window.partitionBy("order_id").orderBy("event_time", "event_id")
    return status_changes(store.order_events).select(
        "order_id", F.row_number().over(w).cast("int").alias("seq"), "event_time", "status_from", "status_to",
        F.lag("status_to").over(w).alias("previous_to"))


STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE source = 'store' AND event_type = 'status_change' AND order_id IS NOT NULL)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS seq, event_time, status_from, status_to, lag(status_to) OVER w AS previous_to
FROM e WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)
"""


def shares_with_other(pieces: DataFrame, key: str, value: str, min_share: float = 5.0,
                      max_slices: int = 9, keep: int = 8, other: str = "Other") -> DataFrame:
    """Pie slices: pieces under ``min_share`` percent fold into ``other``; if more than
    ``max_slices`` remain counting ``other``, only the ``keep`` largest stay.

    ``pieces`` is already aggregated, one row per slice key, so the windows
    here run over a handful of rows.
    """
    all_w = Window.partitionBy(F.lit(0))
    p = pieces.select(F.col(key).alias("label"), F.col(value).alias("v")) \
        .withColumn("_total", F.sum("v").over(all_w)) \
        .withColumn("_small", F.col("v") * 100 < F.col("_total") * min_share)
    p = p.withColumn("_big_n", F.sum(F.when(~F.col("_small"), 1).otherwise(0)).over(all_w)) \
        .withColumn("_any_small", F.max(F.col("_small").cast("int")).over(all_w) == 1) \
        .withColumn("_rank", F.row_number().over(Window.partitionBy(F.col("_small"))
                                                  .orderBy(F.desc("v"), F.asc("label"))))
    too_many = (F.col("_big_n") + F.when(F.col("_any_small"), 1).otherwise(0)) > max_slices
    folded = F.col("_small") | (too_many & (F.col("_rank") > keep))
    p = p.withColumn("label", F.when(folded, F.lit(other)).otherwise(F.col("label")))
    return p.groupBy("label").agg(F.sum("v").alias("v"), F.first("_total").alias("_total")) \
        .select("label", cents("v").alias("value"), (F.col("v").cast("double") / F.col("_total") * 100).alias("share"))


def earnings_shares(store: Store) -> DataFrame:
    """Gateway shares of gross earnings (store currency) as pie slices with an Other slice."""
    pieces = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.GROSS)) \
        .groupBy("gateway").agg(F.sum(to_store("total")).alias("v"))
    return shares_with_other(pieces, "gateway", "v")


EARNINGS_SHARES_SQL = """
WITH p AS (SELECT gateway AS label, sum(total / rate) AS v FROM store_orders WHERE type = 'sale'
           AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') GROUP BY 1),
t AS (SELECT sum(v) AS total FROM p),
q AS (SELECT p.*, t.total, v * 100 < t.total * 5 AS small FROM p, t),
r AS (SELECT q.*, sum(CASE WHEN NOT small THEN 1 ELSE 0 END) OVER () AS big_n, max(CAST(small AS INTEGER)) OVER () AS any_small,
        row_number() OVER (PARTITION BY small ORDER BY v DESC, label) AS rk FROM q),
s AS (SELECT CASE WHEN small OR (big_n + any_small > 9 AND rk > 8) THEN 'Other' ELSE label END AS label, v, total FROM r)
SELECT label, CAST(round(sum(v), 2) AS DECIMAL(38,2)) AS value, sum(v) / any_value(total) * 100 AS share FROM s GROUP BY label
"""


def expand_bundles(store: Store) -> DataFrame:
    """Lines with bundle products replaced by their members (one level), keeping status and quantity."""
    products = store.products.select(F.col("id").alias("product_id"), F.col("type").alias("p_type"), "bundle")
    lines = store.order_items.select(F.col("id").alias("item_id"), "product_id", "price_id", "status", "quantity") \
        .join(products, "product_id", "left")
    is_bundle = (F.col("p_type") == "bundle") & (F.coalesce(F.size("bundle"), F.lit(0)) > 0)
    members = lines.filter(is_bundle).select("item_id", F.posexplode("bundle").alias("pos", "m"), "status", "quantity") \
        .select("item_id", (F.col("pos") + 1).cast("int").alias("member_position"),
                F.col("m.product_id").alias("product_id"), F.col("m.price_id").alias("price_id"), "status", "quantity")
    plain = lines.filter(~is_bundle | F.col("p_type").isNull()).select(
        "item_id", F.lit(0).alias("member_position"), "product_id", "price_id", "status", "quantity")
    return members.unionByName(plain)


EXPAND_BUNDLES_SQL = """
WITH l AS (SELECT i.id AS item_id, i.product_id, i.price_id, i.status, i.quantity, p.type AS p_type, p.bundle
           FROM order_items i LEFT JOIN products p ON p.id = i.product_id)
SELECT item_id, CAST(g.pos AS INTEGER) AS member_position, g.m.product_id AS product_id, g.m.price_id AS price_id, status, quantity
FROM (SELECT l.*, unnest(generate_series(1, len(bundle))) AS pos, unnest(bundle) AS m FROM l WHERE p_type = 'bundle' AND len(bundle) > 0) g
UNION ALL
SELECT item_id, 0, product_id, price_id, status, quantity FROM l WHERE p_type IS NULL OR NOT (p_type = 'bundle' AND coalesce(len(bundle), 0) > 0)
"""


def customer_entitlements(store: Store) -> DataFrame:
    """Distinct (customer, product, variant) owned through delivered lines of completed sales."""
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.COMPLETE)
                                      & (F.col("customer_id") != 0)) \
        .select(F.col("id").alias("order_id"), "customer_id")
    owned = store.order_items.filter((F.col("type") == "download") & F.col("status").isin(*st.DELIVERABLE)) \
        .select(F.col("id").alias("item_id"), "order_id").join(sales, "order_id")
    expanded = expand_bundles(store).select("item_id", "product_id", "price_id")
    return owned.join(expanded, "item_id").select("customer_id", "product_id", "price_id").distinct()


CUSTOMER_ENTITLEMENTS_SQL = """
WITH o AS (SELECT id, customer_id FROM store_orders WHERE type = 'sale' AND customer_id <> 0
           AND status IN ('complete','publish','partially_refunded','revoked','refunded')),
l AS (SELECT i.id, i.product_id, i.price_id, o.customer_id, p.type AS p_type, p.bundle FROM order_items i
      JOIN o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
      WHERE i.type = 'download' AND i.status IN ('complete','partially_refunded'))
SELECT DISTINCT customer_id, m.product_id AS product_id, m.price_id AS price_id
FROM (SELECT customer_id, unnest(bundle) AS m FROM l WHERE p_type = 'bundle' AND len(bundle) > 0)
UNION
SELECT DISTINCT customer_id, product_id, price_id FROM l WHERE p_type IS NULL OR NOT (p_type = 'bundle' AND len(bundle) > 0)
"""
