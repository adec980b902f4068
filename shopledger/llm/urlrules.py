"""Allow and block rules for web addresses, matched by hashed expressions.

An address is expanded into expressions, each a suffix of its host followed by
a prefix of its path. They meet the rules in an equi-join on a short hash
prefix; the full digest then confirms the match and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict)
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def hashed(df: DataFrame, expression: str) -> DataFrame:
    """Add the full digest of an expression and the short prefix to join on."""
    return df.withColumn("digest", F.sha2(F.col(expression), 256)).withColumn("short", F.substring("digest", 1, 8))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each distinct ``url`` that a rule (host, path, verdict) fits.

    A rule fits its host and all subdomains if the address's path starts with
    the rule's. The longest rule wins, then the one with the longer host. Only
    as many host labels and such path lengths are tried as rules have, so very
    long addresses stay cheap.
    """
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    if not shape["lengths"]:
        return urls.select("url", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).limit(0)
    host, path = host_and_path(F.col("url"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"]))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    lengths = F.filter(F.array(*map(F.lit, sorted(shape["lengths"]))), lambda n: n <= F.length("path"))
    tried = urls.where("url IS NOT NULL").select("url").distinct().select("url", host.alias("host"), path.alias("path")) \
        .withColumn("suffix", F.explode(F.array_distinct(suffixes))).withColumn("n", F.explode(lengths)) \
        .select("url", F.concat("suffix", F.substring("path", F.lit(1), F.col("n"))).alias("tried"))
    known = hashed(rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("own")), "rule")
    hits = hashed(tried, "tried").join(known.withColumnRenamed("digest", "full"), "short").where("digest = full")
    best = F.max(F.struct(F.length("rule"), "own", "rule", "verdict")).alias("best")
    return hits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages`` (page_id, url).

    Addresses that no rule fits, null ones included, get the verdict ``otherwise``.
    """
    host, path = host_and_path(F.col("url"))
    return pages.select("page_id", "url").join(match_rules(pages, rules), "url", "left") \
        .select("page_id", host.alias("host"), path.alias("path"), "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def filter_pages(spark: SparkSession, sf_dir: str, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on every page's address; see :func:`judge_urls`."""
    return judge_urls(read_table(spark, sf_dir, "pages"), spark.createDataFrame(list(rules), "host string, path string, verdict string"))
