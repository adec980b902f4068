"""Bucketed time series with every bucket of the range present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import bucket, bucket_sequence, in_range, spine


def bucket_series(df: DataFrame, ts: str, start: str, end: str, grain: str,
                  measures: Sequence[Column], by: Sequence[str] = (), tz: str = "UTC",
                  defaults: dict | None = None) -> DataFrame:
    """Aggregate ``measures`` per bucket of ``ts`` (and ``by``), then fill every bucket.

    The range filter runs on the stored UTC column before any zone shift so it
    is pushed to the scan. The aggregate has at most ``buckets x groups`` rows,
    so the gap-filling join against the spine is small whatever the input size.
    """
    agg = (df.filter(in_range(ts, start, end))
           .groupBy(bucket(ts, grain, tz).alias("bucket"), *by)
           .agg(*measures))
    return fill_gaps(agg, df.sparkSession, start, end, grain, by=by, defaults=defaults)


def fill_gaps(agg: DataFrame, spark, start: str, end: str, grain: str,
              by: Sequence[str] = (), defaults: dict | None = None) -> DataFrame:
    """Left-join an aggregate onto the bucket spine; missing measures become 0."""
    if by:
        # every group gets every bucket: explode the range per distinct group
        frame = agg.select(*by).distinct().select(
            *by, F.explode(bucket_sequence(start, end, grain)).alias("bucket"))
    else:
        frame = spine(spark, start, end, grain)
    keys = ["bucket", *by]
    measures = [c for c in agg.columns if c not in keys]
    same = [F.col(f"f.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    out = frame.alias("f").join(agg.alias("a"), same, "left").select(*[F.col(f"f.{k}") for k in keys], *[F.col(f"a.{m}") for m in measures])
    defaults = defaults or {}
    return out.select(*keys, *[F.coalesce(F.col(m), F.lit(defaults.get(m, 0))).cast(
        agg.schema[m].dataType).alias(m) for m in measures])
