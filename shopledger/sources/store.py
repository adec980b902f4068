"""Access to the store tables.

A :class:`Store` is a set of named DataFrames. It is opened from a folder that
holds one Parquet dataset per table (``<root>/<name>.parquet``, a file or a
directory), or built from DataFrames a caller already has. Reads always use the
declared schema, so a column that drifts in type fails loudly instead of being
silently re-inferred.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.schemas import SCHEMAS


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored times are UTC instants and every calendar bucket of the reports is a
    UTC day, month or year, so date functions must not follow the host zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class Store:
    """Named store tables, loaded lazily from a folder or given as DataFrames."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})
        ensure_utc(spark)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not given and the store has no folder")
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Store":
        """A copy of this store with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return Store(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS or name in self._tables:
            return self.table(name)
        raise AttributeError(name)


def open_store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)
