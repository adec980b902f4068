"""Who owns an order: handing customers' orders over, and keeping account ids on orders current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.frames import with_totals
from shopledger.operators.windows import carry_forward
from shopledger.sources.exports import recount_customers
from shopledger.sources.store import Store


def successors(customers: DataFrame, leaving: str = "disabled", staying: str = "active") -> DataFrame:
    """For each ``leaving`` customer (customer_id) the next ``staying`` one by id (new_customer_id), after the last the first.

    The customers are read from the highest id down, and the latest staying one is carried along.
    """
    stays = customers.filter(F.col("status") == staying)
    rows = customers.select((-F.col("id")).alias("_down"), "status", F.when(F.col("status") == staying, F.col("id")).alias("_stays"))
    following = carry_forward(rows, ["_down"], "_stays", "_next").filter(F.col("status") == leaving)
    return with_totals(following, stays.agg(F.min("id").alias("_first"))) \
        .select((-F.col("_down")).alias("customer_id"), F.coalesce("_next", "_first").alias("new_customer_id")).filter("new_customer_id IS NOT NULL")


def hand_over(store: Store, moves: DataFrame) -> DataFrame:
    """The orders after ``moves`` (customer_id, new_customer_id): moved ones take the new customer's account id and email."""
    heirs = store.store_customers.select(F.col("id").alias("new_customer_id"), F.struct(F.col("id").alias("customer_id"), "user_id", "email").alias("_new"))
    orders = store.store_orders.join(moves.join(heirs, "new_customer_id").select("customer_id", "_new"), "customer_id", "left")
    return orders.select(*[F.coalesce(f"_new.{c}", c).alias(c) if c in ("customer_id", "user_id", "email") else c for c in store.store_orders.columns])


def moved_figures(store: Store, after: DataFrame, moves: DataFrame) -> DataFrame:
    """Per customer that lost or gained orders: how many, and the purchase figures after all moves."""
    sizes = store.store_orders.join(moves, "customer_id").groupBy("customer_id", "new_customer_id").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    changed = sizes.select(F.col("customer_id").alias("id"), F.col("n").alias("lost"), none.alias("gained")) \
        .union(sizes.select("new_customer_id", none, "n")) \
        .groupBy("id").agg(F.sum("lost").alias("lost"), F.sum("gained").alias("gained"))
    affected = store.with_tables(store_orders=after, store_customers=store.store_customers.join(changed, "id", "left_semi"))
    return changed.join(recount_customers(affected), "id") \
        .select(F.col("id").alias("customer_id"), "lost", "gained", "purchase_count", "purchase_value")


REASSIGN_AND_RECOUNT_SQL = """
WITH m AS (SELECT d.id AS old, coalesce((SELECT min(a.id) FROM store_customers a WHERE a.status = 'active' AND a.id > d.id),
                                        (SELECT min(a.id) FROM store_customers a WHERE a.status = 'active')) AS new
           FROM store_customers d WHERE d.status = 'disabled'),
o AS (SELECT o.id, o.parent, o.type, o.status, o.total, o.rate, o.customer_id AS old, coalesce(m.new, o.customer_id) AS customer_id, m.new
      FROM store_orders o LEFT JOIN m ON m.old = o.customer_id),
c AS (SELECT old AS id, count(*) AS lost, 0 AS gained FROM o WHERE new IS NOT NULL GROUP BY 1
      UNION ALL SELECT new, 0, count(*) FROM o WHERE new IS NOT NULL GROUP BY 1),
s AS (SELECT * FROM o WHERE type = 'sale' AND customer_id <> 0 AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
v AS (SELECT customer_id, status <> 'refunded' AS counts, total / rate AS amt FROM s
      UNION ALL SELECT s.customer_id, false, r.total / r.rate FROM o r JOIN s ON r.parent = s.id WHERE r.type = 'refund'),
f AS (SELECT customer_id, count(*) FILTER (WHERE counts) AS n, sum(amt) AS amt FROM v GROUP BY 1)
SELECT c.id AS customer_id, CAST(sum(lost) AS BIGINT) AS lost, CAST(sum(gained) AS BIGINT) AS gained, coalesce(any_value(f.n), 0) AS purchase_count,
  CAST(round(coalesce(any_value(f.amt), 0), 2) AS DECIMAL(38,2)) AS purchase_value
FROM c LEFT JOIN f ON f.customer_id = c.id GROUP BY c.id
"""


def copy_accounts(store: Store) -> DataFrame:
    """Every order with its customer's current account id; ``changed`` tells whether that is a new one.

    Orders without a customer, or of one that no longer exists, keep the id they have.
    """
    accounts = store.store_customers.select(F.col("id").alias("customer_id"), F.col("user_id").alias("_account")).filter("customer_id <> 0")
    account = F.coalesce("_account", "user_id")
    return store.store_orders.select("id", "customer_id", "user_id").join(accounts, "customer_id", "left") \
        .select("id", account.alias("user_id"), (~account.eqNullSafe(F.col("user_id"))).alias("changed"))


COPY_ACCOUNTS_TO_ORDERS_SQL = """
SELECT o.id, coalesce(c.user_id, o.user_id) AS user_id, coalesce(c.user_id, o.user_id) IS DISTINCT FROM o.user_id AS changed
FROM store_orders o LEFT JOIN store_customers c ON c.id = o.customer_id AND c.id <> 0
"""
