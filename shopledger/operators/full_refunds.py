"""Refunding sales in full: all that is left of their lines, fees and credits, as new refund records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import ts_lit
from shopledger.functions.frames import with_totals
from shopledger.functions.money import cents
from shopledger.operators.pricing import REFUND_ELIGIBILITY_SQL, refund_eligibility, refundable_amounts
from shopledger.operators.refunds import orders_scope
from shopledger.operators.windows import dense_sequence
from shopledger.sources.store import Store


def sale_parts(scope: Store, sales: DataFrame) -> DataFrame:
    """What can be refunded of ``sales`` (order_id): lines that are not refunded yet, fees on a sale or its lines, credits on a sale."""
    lines = scope.order_items.filter("parent = 0").join(sales, "order_id", "left_semi")
    charges = scope.order_adjustments.filter("parent = 0 AND type IN ('fee', 'credit')")
    on_sales = charges.filter("object_type = 'order'").join(sales.withColumnRenamed("order_id", "object_id"), "object_id", "left_semi") \
        .select("id", F.col("object_id").alias("order_id"), "type")
    on_lines = charges.filter("object_type = 'order_item' AND type = 'fee'").join(lines.select(F.col("id").alias("object_id"), "order_id"), "object_id") \
        .select("id", "order_id", "type")
    open_lines = lines.filter("status IS DISTINCT FROM 'refunded'").select("id", "order_id", F.lit("item").alias("type"), F.lit("item").alias("kind"))
    left = refundable_amounts(scope, ("fee", "credit"))
    return open_lines.unionByName(on_sales.unionByName(on_lines).withColumn("kind", F.lit("adjustment"))).join(left, ["kind", "id"]) \
        .select("kind", F.col("id").alias("source_id"), "order_id", "type", F.col("quantity_left").alias("quantity"),
                *[cents(f"{c}_left").alias(c) for c in ("subtotal", "tax", "total")])


def refund_in_full(store: Store, as_of: str = "2024-12-01") -> tuple[DataFrame, DataFrame]:
    """Refund rows of every sale that may be refunded at ``as_of``, and the sales that are refused with the reason.

    There is a row for each part and one of kind ``order`` for the refund, whose
    subtotal covers the lines only. Credits lower its tax and total. A refund is
    refused as a whole if one of its parts has nothing left.
    """
    sales = refund_eligibility(store, as_of).filter("eligible").select(F.col("id").alias("order_id"))
    scope = orders_scope(store, sales)
    parts = sale_parts(scope, sales).checkpoint(eager=True)
    signed = {c: F.when(F.col("type") == "credit", -F.col(c)).otherwise(F.col(c)) for c in ("tax", "total")}
    sums = parts.groupBy("order_id").agg(
        F.bool_or(F.expr("subtotal <= 0 AND tax <= 0")).alias("_spent"),
        F.coalesce(F.sum(F.when(F.col("kind") == "item", F.col("subtotal"))), F.lit(0)).alias("subtotal"), *[F.sum(c).alias(k) for k, c in signed.items()])
    orders = scope.store_orders
    balances = orders.filter("type IN ('sale', 'refund')").groupBy(F.when(F.col("type") == "refund", F.col("parent")).otherwise(F.col("id")).alias("order_id")) \
        .agg(F.sum("total").alias("_balance"))
    reason = F.when(F.col("_spent").isNull(), "nothing to refund").when(F.col("_spent"), "a part has nothing left") \
        .when(F.col("total") <= 0, "total is not above 0").when(F.col("total") > F.col("_balance"), "total exceeds what was paid")
    judged = sales.join(sums, "order_id", "left").join(balances, "order_id", "left").withColumn("reason", reason).checkpoint(eager=True)
    heads = judged.filter("reason IS NULL").select(F.lit("order").alias("kind"), F.col("order_id").alias("source_id"), "order_id",
                                                   F.lit(None).cast("long").alias("quantity"), "subtotal", "tax", "total")
    rows = heads.unionByName(parts.join(heads, "order_id", "left_semi").select(*heads.columns))
    return rows.select("kind", "source_id", "order_id", (-F.col("quantity")).alias("quantity"), *[cents(-F.col(c)).alias(c) for c in ("subtotal", "tax", "total")]), \
        judged.filter("reason IS NOT NULL").select("order_id", "reason")


def refund_records(store: Store, rows: DataFrame, as_of: str = "2024-12-01") -> dict[str, DataFrame]:
    """New rows of the order, line and adjustment tables for :func:`refund_in_full`, copied from what they refund.

    Ids continue after the largest of each table, in the order of what is refunded.
    """
    amounts = ("subtotal", "tax", "total")
    heads = None
    new = {}
    for name, kind, link in (("store_orders", "order", "parent"), ("order_items", "item", "order_id"), ("order_adjustments", "adjustment", "object_id")):
        table = store.table(name)
        top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
        back = with_totals(dense_sequence(rows.filter(F.col("kind") == kind), ["source_id"], name="_k"), top) \
            .select((F.col("_max") + F.col("_k")).alias("_id"), "source_id", F.col("order_id").alias("_sale"), F.col("quantity").alias("_quantity"),
                    *[F.col(c).alias(f"_{c}") for c in amounts])
        back = back.join(table.withColumnRenamed("id", "source_id"), "source_id")
        values = {"id": F.col("_id"), "parent": F.col("source_id"), "status": F.lit("complete"), "date_created": ts_lit(as_of), "date_modified": ts_lit(as_of),
                  "discount": F.lit(0), **{c: F.col(f"_{c}") for c in amounts}}
        if kind == "order":
            heads = back.select(F.col("_sale"), F.col("_id").alias("_refund"))
            values |= {"type": F.lit("refund"), "order_number": F.concat("source_id", F.lit("-R-"), "_id"), "date_refundable": F.lit(None), "date_actions_run": F.lit(None)}
        else:
            back = back.join(heads, "_sale")
            values |= {link: F.col("_refund"), "quantity": F.col("_quantity"), "object_type": F.lit("order")}
        new[name] = back.select(*[values.get(f.name, F.col(f.name) if f.name in back.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])
    return new


REFUND_SALES_IN_FULL_SQL = "WITH q AS (" + REFUND_ELIGIBILITY_SQL + """),
e AS (SELECT o.id, o.total + coalesce((SELECT sum(r.total) FROM store_orders r WHERE r.type = 'refund' AND r.parent = o.id), 0) AS balance
      FROM store_orders o WHERE o.id IN (SELECT id FROM q WHERE eligible)),
p AS (SELECT 'item' AS kind, 'item' AS type, i.id, i.order_id, i.quantity + coalesce((SELECT sum(b.quantity) FROM order_items b WHERE b.parent = i.id AND abs(b.quantity) < i.quantity), 0) AS q,
        i.subtotal - i.discount + coalesce((SELECT sum(b.subtotal - b.discount) FROM order_items b WHERE b.parent = i.id), 0) AS s,
        i.tax + coalesce((SELECT sum(b.tax) FROM order_items b WHERE b.parent = i.id), 0) AS x, i.total + coalesce((SELECT sum(b.total) FROM order_items b WHERE b.parent = i.id), 0) AS t
      FROM order_items i WHERE i.parent = 0 AND i.status <> 'refunded'
      UNION ALL
      SELECT 'adjustment', a.type, a.id, coalesce(l.order_id, a.object_id), NULL, a.subtotal + coalesce((SELECT sum(b.subtotal) FROM order_adjustments b WHERE b.parent = a.id), 0),
        a.tax + coalesce((SELECT sum(b.tax) FROM order_adjustments b WHERE b.parent = a.id), 0), a.total + coalesce((SELECT sum(b.total) FROM order_adjustments b WHERE b.parent = a.id), 0)
      FROM order_adjustments a LEFT JOIN order_items l ON a.object_type = 'order_item' AND l.id = a.object_id AND l.parent = 0
      WHERE a.parent = 0 AND ((a.object_type = 'order' AND a.type IN ('fee', 'credit')) OR (a.type = 'fee' AND l.id IS NOT NULL))),
r AS (SELECT kind, type, p.id, p.order_id, e.balance, CAST(q AS BIGINT) AS q, CAST(round(s, 2) AS DECIMAL(38,2)) AS s, CAST(round(x, 2) AS DECIMAL(38,2)) AS x,
        CAST(round(t, 2) AS DECIMAL(38,2)) AS t FROM p JOIN e ON e.id = p.order_id),
h AS (SELECT order_id, sum(CASE WHEN kind = 'item' THEN s ELSE 0 END) AS s, sum(CASE WHEN type = 'credit' THEN -x ELSE x END) AS x, sum(CASE WHEN type = 'credit' THEN -t ELSE t END) AS t
      FROM r GROUP BY 1 HAVING NOT bool_or(s <= 0 AND x <= 0) AND sum(CASE WHEN type = 'credit' THEN -t ELSE t END) > 0
        AND sum(CASE WHEN type = 'credit' THEN -t ELSE t END) <= any_value(balance))
SELECT 'order' AS kind, order_id AS source_id, order_id, CAST(NULL AS BIGINT) AS quantity, -s AS subtotal, -x AS tax, -t AS total FROM h
UNION ALL SELECT kind, id, order_id, -q, -s, -x, -t FROM r WHERE order_id IN (SELECT order_id FROM h)
"""
