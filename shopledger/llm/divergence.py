"""Source divergence audit: which sources of a language differ, and by which words.

Terms are counted once per language and source. A term's contribution depends
only on two counts, so it is evaluated once for every pair of counts that
occurs (a cell), not for every term: cells are ranked by value, and only those
that reach the report are expanded into their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import partitions, raw, read_table, saved

#: Shares are counted in billionths.
WHOLE = 1_000_000_000
#: Bytes of terms, A-Z lower-cased: ASCII letters and whatever is not ASCII. All others become spaces.
TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c > 127 else 32 for c in range(256))
#: Different terms that a task adds up before it hands them on.
HELD = 500_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Per language and term: occurrences ``n``, documents ``docs`` and ``counts`` by source.

    One row per language has a null term; its ``counts`` name all sources, with
    0 occurrences. Null texts, languages and sources count as ''.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))
        for b in batches:
            for lang, source, text in zip(b["lang"].to_pylist(), b["source"].to_pylist(), b["text"], strict=True):
                words = text.as_py().translate(TERM_BYTES).split()
                occurrences, documents = found[lang, source]
                occurrences.update(words)
                documents.update(set(words))
            if sum(len(n) for n, _ in found.values()) > HELD:
                yield from told(found)
                found.clear()
        yield from told(found)

    def told(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            terms = [None, *occurrences]
            columns = [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()),
                       pa.array([0, *occurrences.values()], pa.int64()), pa.array([0, *map(documents.get, occurrences)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), raw().alias("text"))
    counted = texts.mapInArrow(rows, "lang string, source string, term binary, n long, docs long") \
        .withColumn("term", F.col("term").cast("string")).repartition(partitions(docs.sparkSession), "lang", "term")
    return counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                     F.collect_list(F.struct("source", "n")).alias("counts"))


def share(n: str, total: str) -> Column:
    """A smoothed share in billionths, rounded down, plus 1; exact, since it is computed on decimals."""
    return F.expr(f"1 + ({WHOLE}BD * ({n} + 1)) div {total}")


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same by long division in steps of a thousand, exact for totals up to 9 * 10 ** 15."""
    found, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + whole
    return 1 + found


def compare_sources(terms: DataFrame) -> DataFrame:
    """Sum of the contributions of all terms for each pair of sources of a language.

    ``terms`` has lang, counts, ``used`` (whether the term counts) and, equal in
    a language, ``sources`` and their ``totals``. A task keeps one number for each
    pair of sources, as many as the result has rows.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, names = {}, {}
        for b in batches:
            for lang in pc.unique(b["lang"]).to_pylist():
                part = b.filter(pc.equal(b["lang"], lang))
                names[lang], totals = part["sources"][0].values, part["totals"][0].values.to_numpy()
                size = len(totals)
                sums.setdefault(lang, np.zeros((size, size), np.int64))
                for start in range(0, len(part), step := max(1, 2_000_000 // size)):
                    some = part.slice(start, step)
                    counts = np.zeros((len(some), size), np.int64)
                    entries = some["counts"].flatten()
                    at = pc.index_in(entries.field("source"), names[lang]).to_numpy()
                    counts[pc.list_parent_indices(some["counts"]).to_numpy(), at] = entries.field("n").to_numpy()
                    p, used = shares(counts, totals), some["used"].to_numpy(zero_copy_only=False)
                    p = p[used]
                    for k in range(size):
                        sums[lang][k] += ((p[:, k:k + 1] - p) ** 2 // p).sum(0)
        for lang, table in sums.items():
            source, item = np.nonzero(~np.eye(len(table), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(source), pa.string()), names[lang].take(pa.array(source)),
                                              names[lang].take(pa.array(item)), pa.array(table[source, item])],
                                             ["lang", "source", "item", "value"])

    return terms.select("lang", "counts", "used", "sources", "totals").mapInArrow(rows, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that a source uses more than its language does, by contribution, then alphabetically."""
    cell = ["lang", "source", "n", "lang_n"]
    rows = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("terms")).join(groups, ["lang", "source"]) \
        .withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")}).where("p > q") \
        .withColumn("value", F.expr("(p - q) * (p - q) div q"))
    down = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    levels = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms")) \
        .withColumn("level", F.row_number().over(down)).where(F.col("level") <= top) \
        .withColumn("above", F.coalesce(F.sum("terms").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .where(F.col("above") < top).select("lang", "source", "value")
    chosen = cells.join(levels, ["lang", "source", "value"]).select(*cell, "value")
    return rows.join(chosen, cell).withColumn("rank", F.row_number().over(down.orderBy(F.desc("value"), "term"))) \
        .where(F.col("rank") <= top).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Rank for each source of a language the other sources (part ``pair``) and its telling terms (part ``term``).

    Only terms in at least ``min_docs`` documents of a language count. With
    p and q the smoothed shares of a term, its contribution is (p - q)² / q.
    Nulls count as '', so they form a language or source of their own. A text
    without terms still makes its source appear. Repeated rows count as further
    documents, and further columns are left out.
    """
    counted = saved(count_terms(docs), "terms")
    terms = counted.where((F.col("docs") >= min_docs) & F.col("term").isNotNull())
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("lang_n"))
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = counted.where("term IS NULL").select("lang", F.explode("counts.source").alias("source")) \
        .join(sizes, ["lang", "source"], "left").join(langs, "lang", "left") \
        .select("lang", "source", F.expr("greatest(coalesce(size, 0) + coalesce(v, 0), 1)").alias("total"),
                F.expr("greatest(coalesce(lang_n, 0) + coalesce(v, 0), 1)").alias("lang_total"))
    groups = saved(groups, "sources")
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all")) \
        .select("lang", F.col("all.source").alias("sources"), F.col("all.total").alias("totals"))
    used = (F.col("docs") >= min_docs) & F.col("term").isNotNull()
    pairs = compare_sources(counted.withColumn("used", used).where(used | F.col("term").isNull()).join(listed, "lang"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    return pairs.unionByName(telling_terms(terms, groups, top).withColumn("part", F.lit("term"))) \
        .select("lang", "source", "part", "item", "value", "rank")


def audit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
