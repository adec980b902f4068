"""What the corpus operators share: word rule, intermediate tables, small reads."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.session import work_dir

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Has Spark remove the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and return the written table.

    Later steps read the files instead of repeating the work, whichever
    executors are lost meanwhile. Spark removes the folder when the session ends,
    and what it shuffled for this table as soon as the table is written.
    """
    spark = df.sparkSession
    folder = work_dir(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(f"{folder}/rows")
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def bucketed(df: DataFrame, key: str, name: str = "buckets") -> DataFrame:
    """Like :func:`saved`, but in buckets by ``key``: joins and groups by it read the table without shuffling it again.

    Spark knows the buckets of catalog tables only, so the table is listed in the catalog until it has been opened.
    """
    spark, n = df.sparkSession, partitions(df.sparkSession)
    folder, table = work_dir(spark, name), f"{name}_{uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.repartition(n, key).write.bucketBy(n, key).saveAsTable(table, format="parquet", path=f"{folder}/rows")
    finally:
        spark.conf.set(CLEANUP, before)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def raw(text: str = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")
