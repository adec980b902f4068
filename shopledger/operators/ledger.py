"""Changes to the ledger: what they do to customers' and products' totals, and writing only the months they touch.

A batch of changes has full rows of orders and lines, new or changed, and the
ids of deleted ones. Totals are corrected by the difference that the touched
sales make, so the cost depends on the batch and not on the ledger's history.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopledger.functions import statuses as st
from shopledger.functions.money import cents, to_store
from shopledger.session import work_dir
from shopledger.sources.store import Store


@dataclass(frozen=True)
class Batch:
    """New and changed ``orders`` and ``items`` as full rows, and ids (column ``id``) of deleted orders and lines."""

    orders: DataFrame
    items: DataFrame
    deleted_orders: DataFrame
    deleted_items: DataFrame

    def rows(self, table: str) -> tuple[DataFrame, DataFrame]:
        return (self.orders, self.deleted_orders) if table == "store_orders" else (self.items, self.deleted_items)


def replaced(table: DataFrame, rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """The table with ``rows`` put in place of those with the same id, and without the ``deleted`` ids."""
    gone = rows.select("id").union(deleted.select("id"))
    return table.join(gone, "id", "left_anti").unionByName(rows.select(*table.columns)).select(*table.columns)


def apply_batch(store: Store, batch: Batch) -> Store:
    """The store after the batch."""
    return store.with_tables(**{name: replaced(store.table(name), *batch.rows(name)) for name in ("store_orders", "order_items")})


# ---------------------------------------------------------------- totals


def touched_part(store: Store, batch: Batch) -> Store:
    """The part of the ledger that bears on a batch: the sales it names or whose lines or refunds it names, with all that belongs to them.

    It is checkpointed, so each table is read once and what follows costs as much as the batch is large.
    """
    work_dir(store.spark, "touched")
    lines = batch.items.select("id").union(batch.deleted_items.select("id"))
    owners = store.order_items.select("id", "order_id").join(lines, "id", "left_semi").select("order_id")
    named = batch.orders.select("id").union(batch.deleted_orders.select("id")).union(batch.items.select("order_id")).union(owners).distinct()
    family = F.when(F.col("type") == "refund", F.col("parent")).otherwise(F.col("id"))
    both = store.store_orders.select("id", family.alias("sale")).union(batch.orders.select("id", family))
    sales = both.join(named, "id", "left_semi").select("sale").distinct().checkpoint(eager=True)
    orders = store.store_orders.withColumn("sale", family).join(sales, "sale", "left_semi").drop("sale").checkpoint(eager=True)
    items = store.order_items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select(*store.order_items.columns).checkpoint(eager=True)
    objects = items.select(F.col("id").alias("object_id")).union(batch.items.select("id")).distinct()
    fees = store.order_adjustments.filter(F.col("object_type") == "order_item").join(objects, "object_id", "left_semi").checkpoint(eager=True)
    return store.with_tables(store_orders=orders, order_items=items, order_adjustments=fees)


def customer_parts(store: Store) -> DataFrame:
    """What each sale and refund adds to its customer's purchase count and value, unrounded."""
    own = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.GROSS) & (F.col("customer_id") != 0)) \
        .select("id", "customer_id", F.col("status").isin(*st.NET).cast("long").alias("count"), to_store("total").alias("value"))
    refunds = store.store_orders.filter(F.col("type") == "refund").select(F.col("parent").alias("id"), to_store("total").alias("value")) \
        .join(own.select("id", "customer_id"), "id")
    rows = own.unionByName(refunds.withColumn("count", F.lit(0).cast("long")))
    return rows.select(F.lit("customer").alias("owner"), F.col("customer_id").alias("id"), "count", "value")


def product_parts(store: Store) -> DataFrame:
    """What each line and fee adds to its product's gross units and earnings, unrounded."""
    heads = store.store_orders.select(
        F.col("id").alias("order_id"), ((F.col("type") == "sale") & F.col("status").isin(*st.GROSS)).alias("_gross"))
    lines = store.order_items.join(heads, "order_id").select("id", "product_id", "_gross", "quantity", to_store("subtotal").alias("value"))
    sold = lines.filter("_gross").select("product_id", F.col("quantity").cast("long").alias("count"), "value")
    fees = store.order_adjustments.filter((F.col("object_type") == "order_item") & (F.col("type") != "discount") & (F.col("total") > 0)) \
        .select(F.col("object_id").alias("id"), to_store("subtotal").alias("value")).join(lines.select("id", "product_id"), "id") \
        .select("product_id", F.lit(0).cast("long").alias("count"), "value")
    return sold.unionByName(fees).select(F.lit("product").alias("owner"), F.col("product_id").alias("id"), "count", "value")


def total_changes(store: Store, batch: Batch) -> DataFrame:
    """Customers and products whose totals a batch changes, with the change in count and value.

    The parts of the touched sales before count negative, those after positive.
    Added to the totals before, the changes give what a full recount would.
    """
    part = touched_part(store, batch)
    signed = [parts(s).select("owner", "id", (F.col("count") * sign).alias("count"), (F.col("value") * sign).alias("value"))
              for s, sign in ((part, -1), (apply_batch(part, batch), 1)) for parts in (customer_parts, product_parts)]
    known = store.store_customers.select(F.lit("customer").alias("owner"), "id").union(store.products.select(F.lit("product"), "id"))
    return reduce(DataFrame.unionByName, signed).groupBy("owner", "id") \
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count_change"), cents(F.coalesce(F.sum("value"), F.lit(0))).alias("value_change")) \
        .filter("count_change <> 0 OR value_change <> 0").join(known, ["owner", "id"], "left_semi")


# ---------------------------------------------------------------- files


MONTH = "date_format(date_created, 'yyyy-MM') AS month"


def write_by_month(store: Store, folder: str) -> None:
    """Write orders and lines with a folder for each month in which orders were created; lines without an order have one of their own."""
    months = store.store_orders.selectExpr("id AS order_id", MONTH)
    lines = store.order_items.join(months, "order_id", "left").select(*store.order_items.columns, F.coalesce("month", F.lit("none")).alias("month"))
    for name, rows in (("store_orders", store.store_orders.selectExpr("*", MONTH)), ("order_items", lines)):
        rows.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(f"{folder}/{name}.parquet")


def read_by_month(store: Store, folder: str) -> Store:
    """The store with the orders and lines that :func:`write_by_month` wrote, with their ``month``."""
    def read(name: str) -> DataFrame:
        schema = StructType([*store.table(name).schema.fields, StructField("month", StringType())])
        return store.spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    return store.with_tables(store_orders=read("store_orders"), order_items=read("order_items"))


def dated_rows(ledger: Store, batch: Batch) -> dict[str, DataFrame]:
    """The batch's rows with their months. Lines of its orders are among them, since they follow an order that changes its date."""
    orders = batch.orders.selectExpr("*", MONTH)
    fresh = orders.select(F.col("id").alias("order_id"), F.col("month").alias("_new"))
    columns = batch.items.columns
    followers = ledger.order_items.join(fresh, "order_id", "left_semi").join(batch.items.select("id"), "id", "left_anti") \
        .join(batch.deleted_items, "id", "left_anti").select(*columns)
    lines = batch.items.unionByName(followers).join(fresh, "order_id", "left") \
        .join(ledger.store_orders.select(F.col("id").alias("order_id"), "month"), "order_id", "left")
    return {"store_orders": orders, "order_items": lines.select(*columns, F.coalesce("_new", "month", F.lit("none")).alias("month"))}


def rewrite_months(store: Store, folder: str, batch: Batch) -> list[tuple[str, str]]:
    """Apply a batch to the ledger in ``folder`` and name the tables and months that were written anew.

    Only months with a row that differs afterwards are read in full and written,
    so a second run of the same batch writes nothing. Their new rows are
    checkpointed first: what is read is never what is being replaced. A month
    cannot lose all of its rows, since its files would stay; the job then raises
    an error and writes nothing.
    """
    work_dir(store.spark, "months")
    ledger, work = read_by_month(store, folder), []
    for name, new in dated_rows(ledger, batch).items():
        table, deleted = ledger.table(name), batch.rows(name)[1]
        new = new.select(*table.columns).checkpoint(eager=True)
        ids = new.select("id").union(deleted.select("id")).distinct().checkpoint(eager=True)
        both = table.join(ids, "id", "left_semi").select(*table.columns, F.lit(-1).alias("_sign")).union(new.withColumn("_sign", F.lit(1)))
        differing = both.groupBy(*table.columns).agg(F.sum("_sign").alias("_sign")).filter("_sign <> 0")
        months = [r.month for r in differing.select("month").distinct().collect()]
        if months:
            touched = F.col("month").isin(months)
            rows = table.filter(touched).join(ids, "id", "left_anti").select(*table.columns).union(new.filter(touched)).checkpoint(eager=True)
            if rows.select("month").distinct().count() < len(months):
                raise ValueError(f"the batch would leave a month of {name} without rows")
            work.append((name, months, rows))
    for name, _, rows in work:
        rows.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("month").parquet(f"{folder}/{name}.parquet")
    return [(name, month) for name, months, _ in work for month in sorted(months)]


def change_ledger(store: Store, folder: str, batch: Batch) -> DataFrame:
    """Apply a batch to the ledger in ``folder`` and return the changes of totals, taken before anything is replaced."""
    before = read_by_month(store, folder)
    whole = before.with_tables(store_orders=before.store_orders.drop("month"), order_items=before.order_items.drop("month"))
    changes = total_changes(whole, batch).checkpoint(eager=True)
    rewrite_months(store, folder, batch)
    return changes
