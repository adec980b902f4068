"""Small DataFrame combinators used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_single_rows(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates over different tables into one row.

    Each part is a global aggregate (exactly one row) with its own columns.
    They are stacked with missing columns as NULL and collapsed by taking the
    one non-null value per column, so no join is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols.extend(c for c in p.columns if c not in cols)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of an at-most-one-row table to every row of ``df``.

    ``totals`` is a global aggregate or a single chosen row, so broadcasting it
    is bounded whatever the input size. Rows of ``df`` are kept when it is empty.
    """
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(totals.withColumn(key, F.lit(1))), key, "left").drop(key)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order``; a per-key window, so it scales with the keys."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based rank.

    Spark plans ``orderBy().limit()`` as a top-k (each partition keeps its own
    best ``n`` before one final merge), so no full sort happens; the rank is
    then numbered over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank, F.row_number().over(w))


def zero_null(c: str, dtype: str | None = None) -> Column:
    col = F.coalesce(F.col(c), F.lit(0))
    return col.cast(dtype) if dtype else col
