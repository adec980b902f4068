"""Erasure requests: what is anonymised and what is deleted of customers who ask to be forgotten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.sources.store import Store

#: What happens to an order by its status; others stay, since they are still open or in dispute.
ACTIONS = {"complete": "anonymize", "publish": "anonymize", "refunded": "anonymize", "revoked": "anonymize", "failed": "delete", "abandoned": "delete"}
#: Columns that tell who someone is, by table. Texts are emptied.
PERSONAL = {"store_customers": ("email", "name"), "customer_emails": ("email",), "store_orders": ("email", "ip"), "file_downloads": ("ip", "user_agent"),
            "order_addresses": ("name", "address", "address2", "city", "region", "postal_code", "country"), "email_log": ("email", "subject", "payload")}


def erase_customers(store: Store, requests: DataFrame | None = None) -> DataFrame:
    """Every record that erasing some customers touches: source (its table), id, action.

    ``requests`` has their ids as ``customer_id``; by default all disabled
    customers are erased. An order's action also covers its addresses, downloads
    and mail. A deleted order takes along its lines, payments and adjustments, an
    anonymised one keeps them, since they hold amounts only.
    """
    if requests is None:
        requests = store.store_customers.filter("status = 'disabled'").select(F.col("id").alias("customer_id"))
    action = F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])[F.col("status")]
    orders = store.store_orders.join(requests, "customer_id", "left_semi").select("id", action.alias("action")).filter("action IS NOT NULL")
    deleted = orders.filter("action = 'delete'")

    def of(name: str, key: str, owners: DataFrame, only: str = "true") -> DataFrame:
        return store.table(name).filter(only).select(F.col("id").alias("_id"), F.col(key).alias("id")).join(owners, "id") \
            .select(F.lit(name).alias("source"), F.col("_id").alias("id"), "action")

    people = requests.select(F.col("customer_id").alias("id"), F.lit("anonymize").alias("action")).distinct()
    lines = of("order_items", "order_id", deleted)
    parts = [of("store_customers", "id", people), of("customer_emails", "customer_id", people), orders.select(F.lit("store_orders").alias("source"), "id", "action"),
             of("order_addresses", "order_id", orders), of("file_downloads", "order_id", orders), of("email_log", "object_id", orders, "type = 'sent'"), lines,
             of("order_transactions", "object_id", deleted, "object_type = 'order'"), of("order_adjustments", "object_id", deleted, "object_type = 'order'"),
             of("order_adjustments", "object_id", lines.select("id", "action"), "object_type = 'order_item'")]
    return reduce(DataFrame.union, parts)


def erased(store: Store, name: str, records: DataFrame) -> DataFrame:
    """A table after erasure: without deleted records, and with the personal texts of anonymised ones emptied."""
    table = store.table(name)
    touched = records.filter(F.col("source") == name).select("id", "action")
    hidden = F.col("action") == "anonymize"
    return table.join(touched, "id", "left").filter("action IS NULL OR action <> 'delete'") \
        .select(*[F.when(hidden & F.col(c).isNotNull(), "").otherwise(F.col(c)).alias(c) if c in PERSONAL.get(name, ()) else c for c in table.columns])


ERASE_CUSTOMERS_SQL = """
WITH c AS (SELECT id FROM store_customers WHERE status = 'disabled'),
o AS (SELECT id, CASE WHEN status IN ('failed', 'abandoned') THEN 'delete' ELSE 'anonymize' END AS action FROM store_orders
      WHERE customer_id IN (SELECT id FROM c) AND status IN ('complete', 'publish', 'refunded', 'revoked', 'failed', 'abandoned')),
d AS (SELECT id FROM o WHERE action = 'delete'), i AS (SELECT id FROM order_items WHERE order_id IN (SELECT id FROM d))
SELECT 'store_customers' AS source, id, 'anonymize' AS action FROM c UNION ALL SELECT 'customer_emails', id, 'anonymize' FROM customer_emails WHERE customer_id IN (SELECT id FROM c)
UNION ALL SELECT 'store_orders', id, action FROM o
UNION ALL SELECT 'order_addresses', a.id, action FROM order_addresses a JOIN o ON o.id = a.order_id
UNION ALL SELECT 'file_downloads', a.id, action FROM file_downloads a JOIN o ON o.id = a.order_id
UNION ALL SELECT 'email_log', a.id, action FROM email_log a JOIN o ON o.id = a.object_id WHERE a.type = 'sent'
UNION ALL SELECT 'order_items', id, 'delete' FROM i
UNION ALL SELECT 'order_transactions', id, 'delete' FROM order_transactions WHERE object_type = 'order' AND object_id IN (SELECT id FROM d)
UNION ALL SELECT 'order_adjustments', id, 'delete' FROM order_adjustments
  WHERE (object_type = 'order' AND object_id IN (SELECT id FROM d)) OR (object_type = 'order_item' AND object_id IN (SELECT id FROM i))
"""
