"""Catalogue listings: products chosen by a condition and ranked without gaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.products import RECOUNT_PRODUCTS_SQL, recount_products
from shopledger.operators.windows import dense_sequence
from shopledger.sources.store import Store


def rank_listings(rows: DataFrame, listings: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Several listings of ``rows`` (column ``id``) at once: listing, position, id.

    A listing has a condition and a number to sort by, highest first; ties go to
    the lower id, rows without a number come last. All listings are ordered and
    numbered together over range partitions, then each starts again at 1.
    """
    chosen = [F.when(fits, F.struct(F.lit(name).alias("listing"), (-by.cast("decimal(38,9)")).alias("_down"))) for name, (fits, by) in listings.items()]
    entries = rows.select("id", F.inline(F.array_compact(F.array(*chosen)))).withColumn("_none", F.col("_down").isNull())
    numbered = dense_sequence(entries, ["listing", "_none", "_down", "id"], name="_n")
    starts = numbered.groupBy("listing").agg(F.min("_n").alias("_first"))
    return numbered.join(starts, "listing").select("listing", (F.col("_n") - F.col("_first") + 1).cast("int").alias("position"), "id")


def catalog_listings(store: Store, authors: tuple[int, ...] = (1, 3), ids: tuple[int, ...] = (7, 11, 42)) -> DataFrame:
    """Published products by sales, by earnings and by date, and the newest that are featured, by some authors or among some ids."""
    every, newest = F.lit(True), F.unix_micros("date_created")
    rows = store.products.filter(F.col("status") == "publish").select("id", "featured", "author_id", "date_created") \
        .join(recount_products(store).withColumnRenamed("product_id", "id"), "id")
    return rank_listings(rows, {
        "sales": (every, F.col("net_sales")), "earnings": (every, F.col("net_earnings")), "date": (every, newest),
        "featured": (F.col("featured"), newest), "author": (F.col("author_id").isin(*authors), newest), "ids": (F.col("id").isin(*ids), newest)})


CATALOG_LISTINGS_SQL = "WITH f AS (" + RECOUNT_PRODUCTS_SQL + """),
p AS (SELECT p.id, p.featured, p.author_id, p.date_created, f.net_sales, f.net_earnings FROM products p JOIN f ON f.product_id = p.id WHERE p.status = 'publish'),
l AS (SELECT 'sales' AS listing, id, CAST(net_sales AS DECIMAL(38,2)) AS v FROM p UNION ALL SELECT 'earnings', id, net_earnings FROM p
      UNION ALL SELECT k, id, epoch_us(date_created) FROM p, (VALUES ('date'), ('featured'), ('author'), ('ids')) n(k)
      WHERE k = 'date' OR (k = 'featured' AND featured) OR (k = 'author' AND author_id IN (1, 3)) OR (k = 'ids' AND id IN (7, 11, 42)))
SELECT listing, CAST(row_number() OVER (PARTITION BY listing ORDER BY v DESC, id) AS INTEGER) AS position, id FROM l
"""
