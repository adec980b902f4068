"""Contiguous shards of nearly equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import partitions, read_table, saved

#: Bytes that each record takes beside its text.
OVERHEAD = 8


def cut_by_bytes(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in it (gapless from 0), to ``rows``.

    Rows are sorted into ranges of ``order``. Every range adds up its own sizes,
    and the ranges' totals, one row each, give all rows their global prefix sum.
    The sum is cut at equal targets; a row belongs where its middle byte falls.
    Rows that agree in ``order`` must be interchangeable.
    """
    n = partitions(rows.sparkSession)
    ranged = saved(rows.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_part").agg(F.sum(size).alias("_bytes"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("_part", (F.sum("_bytes").over(Window.orderBy("_part")) - F.col("_bytes")).alias("_offset"),
                            F.sum("_bytes").over(every).alias("_total"))
    own = F.sum(size).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    middle = 2 * (F.col("_offset") + F.col("_own")) - F.col(size)
    cut = saved(ranged.withColumn("_own", own).join(offsets, "_part")
                .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * F.col("_total")))).cast("int"))
                .drop("_own", "_offset", "_total"), "cut")
    counts = cut.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = counts.select("shard", "_part", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_part", "shard").orderBy(*order))
    return cut.withColumn("_nth", nth).join(before, ["_part", "shard"]) \
        .withColumn("slot", F.col("_nth") + F.col("_before") - 1).drop("_part", "_nth", "_before")


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, in the order of ``doc_id`` (nulls first).

    A null text counts as no bytes beside the record's own. Repeated rows are
    placed one after the other. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    cut = cut_by_bytes(saved(rows, "sizes"), ["doc_id", "size", "text_crc32"], "size", shards)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                      F.lit(None).cast("int").alias("grown_shard"))
