"""Typed load of the store tables: defaults, zero-as-none keys, legacy statuses and a quarantine.

Raw tables are read with their declared schemas. Foreign keys written as 0
become NULL, ``publish`` becomes ``complete``, statuses and types are
trimmed and lower-cased, currencies trimmed and upper-cased, emails trimmed.
Orders that fail validation go to a quarantine table with the reason instead
of the clean table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.sources.schemas import SCHEMAS, ZERO_AS_NONE
from shopledger.sources.store import Store

ORDER_TYPES = ("sale", "refund", "invoice")
LOWERED = ("status", "type", "object_type", "scope", "amount_type", "mode")


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Apply the load rules of one table to its rows."""
    cols = []
    for f in df.schema.fields:
        c: Column = F.col(f.name)
        if f.name in ZERO_AS_NONE.get(name, ()):
            c = F.when(c != 0, c)
        elif f.name in LOWERED:
            c = F.lower(F.trim(c))
            if f.name == "status":
                c = F.when(c == "publish", F.lit("complete")).otherwise(c)
        elif f.name == "currency":
            c = F.upper(F.trim(c))
        elif f.name == "email":
            c = F.trim(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def order_problems(orders: DataFrame) -> Column:
    """Why an order row is rejected, or NULL when it is valid."""
    return (F.when(F.col("id").isNull(), "missing id")
            .when(~F.col("type").isin(*ORDER_TYPES) | F.col("type").isNull(), "unknown type")
            .when(F.col("rate").isNull() | (F.col("rate") <= 0), "rate not above 0")
            .when(F.col("date_created").isNull(), "missing creation date"))


def load_orders(store: Store) -> tuple[DataFrame, DataFrame]:
    """Clean orders and quarantined orders (with a ``reason`` column)."""
    o = normalise("store_orders", store.store_orders)
    o = o.withColumn("reason", order_problems(o))
    return o.filter(F.col("reason").isNull()).drop("reason"), o.filter(F.col("reason").isNotNull())


def load_store(store: Store) -> DataFrame:
    """The clean order rows, in the columns an order report needs."""
    clean, _ = load_orders(store)
    return clean.select("id", "parent", "status", "type", "customer_id", "user_id", "tax_rate_id", "currency",
                        "email", "total", "rate", "date_created")


LOAD_STORE_SQL = """
SELECT id, CASE WHEN parent <> 0 THEN parent END AS parent,
  CASE WHEN lower(trim(status)) = 'publish' THEN 'complete' ELSE lower(trim(status)) END AS status,
  lower(trim(type)) AS type, CASE WHEN customer_id <> 0 THEN customer_id END AS customer_id,
  CASE WHEN user_id <> 0 THEN user_id END AS user_id, CASE WHEN tax_rate_id <> 0 THEN tax_rate_id END AS tax_rate_id,
  upper(trim(currency)) AS currency, trim(email) AS email, total, rate, date_created
FROM store_orders
WHERE id IS NOT NULL AND lower(trim(type)) IN ('sale', 'refund', 'invoice') AND rate IS NOT NULL AND rate > 0
  AND date_created IS NOT NULL
"""


def write_typed_store(store: Store, out: str, mode: str = "errorifexists") -> None:
    """Write every table, normalised, under ``out`` as ``<table>.parquet``: dated tables partitioned
    by month of creation, the clean orders, and the rejected orders as ``store_orders_quarantine``.

    The folder can be opened again with :func:`shopledger.sources.store.open_store`; reports
    filtering on a date range then also skip whole month folders. Rows are gathered
    by month before, so each month gets a few files of good size, not one from every task.
    """
    clean, rejected = load_orders(store)
    month = F.date_format("date_created", "yyyy-MM")
    for name in SCHEMAS:
        if name == "order_events":
            df = store.order_events.withColumn("month", F.date_format("event_time", "yyyy-MM"))
        elif name == "store_orders":
            df = clean.withColumn("month", month)
        else:
            df = normalise(name, store.table(name))
            if "date_created" in df.columns:
                df = df.withColumn("month", month)
        if "month" in df.columns:
            writer = df.hint("rebalance", F.col("month")).write.mode(mode).partitionBy("month")
        else:
            writer = df.write.mode(mode)
        writer.parquet(os.path.join(out, f"{name}.parquet"))
    rejected.write.mode(mode).parquet(os.path.join(out, "store_orders_quarantine.parquet"))
