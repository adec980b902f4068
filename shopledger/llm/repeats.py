"""Remove passages that occurred earlier in the corpus, byte by byte.

A passage counts as repeated when a window of 100 bytes also starts earlier.
Windows that are equal have the same smallest hash of 20 bytes, so runs of
windows that share it meet by that value alone: one row stands for about 40
windows. Equal runs are settled at once. Many runs share the value but differ,
mostly because short phrases are frequent. They meet again by their smallest
hash of 80 bytes, and only what still differs then, mostly the ends of
repeated passages, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import bucketed, raw, read_table, saved
from shopledger.llm.shingles import CODES, POWERS, mixed

WINDOW = 100
#: Bytes in the grams by which runs meet, first all runs and then those that are left.
GRAMS = 20, 80


def prefix_sums(text: np.ndarray) -> np.ndarray:
    up, _ = POWERS.upto(len(text) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[text] * up[:len(text)], dtype=np.uint64)])


def hashes(sums: np.ndarray, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from each ``first`` up to its ``last``."""
    return mixed((sums[last] - sums[first]) * POWERS.down[:len(sums)][first])


def sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` neighbouring values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x, have = best(x[:-step], x[step:]), have + step
    return x


def runs(text: bytes, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one smallest gram: its hash, the run's own hash, start, length, and
    whether the gram occurs more than once in the text, so that the run may hold equal windows itself."""
    t = np.frombuffer(text, np.uint8)
    sums = prefix_sums(t)
    grams = hashes(sums, slice(0, len(t) - gram + 1), slice(gram, None))
    width = WINDOW - gram + 1
    least = sliding(grams, width, np.minimum)
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    length = np.diff(np.append(start, len(least)))
    around = np.pad(least, width - 1)
    chosen, times = np.unique(grams[grams == sliding(around, width, np.maximum)], return_counts=True)
    again = times[np.searchsorted(chosen, least[start])] > 1
    return least[start].view(np.int64), hashes(sums, start, start + length + WINDOW - 1).view(np.int64), start, length, again


def spans_of(parts: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of an array of (start, n)."""
    rows = parts.values
    return rows.field("start").to_numpy().astype(np.int64), rows.field("n").to_numpy().astype(np.int64)


def covered(parts: pa.ListScalar, size: int, more: int = 0) -> np.ndarray:
    """Which of ``size`` places lie in the ``parts``, each made longer by ``more``."""
    start, n = spans_of(parts)
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(start + n + more, minlength=size + 1))[:size] > 0


def runs_in(text: bytes, gram: int, parts: pa.ListScalar) -> list[np.ndarray]:
    """The :func:`runs` of a text that touch its ``parts``; bytes before the first part and after the last one are not read."""
    first, n = spans_of(parts)
    low, high = int(first.min()), int((first + n).max())
    wanted = np.append(0, np.cumsum(covered(parts, high)))[low:]
    least, run, start, n, again = runs(text[low:high + WINDOW - 1], gram)
    touched = wanted[start + n] > wanted[start]
    return [c[touched] for c in (least, run, start + low, n, again)]


def all_runs(docs: DataFrame, gram: int) -> DataFrame:
    """(gram, run, doc_id, start, n, again) for the runs of all texts, or for those that touch the ``parts`` of a text."""
    partly = "parts" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "run", "start", "n", "again", "doc_id"]
        for b in batches:
            for k in range(0, b.num_rows, 256):
                found = []
                for i in range(k, min(k + 256, b.num_rows)):
                    text = b["text"][i].as_py()
                    if len(text) >= WINDOW:
                        columns = runs_in(text, gram, b["parts"][i]) if partly else runs(text, gram)
                        found.append((*columns, np.full(len(columns[0]), b["doc_id"][i].as_py())))
                if found:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), kinds, strict=True)], names)

    return docs.mapInArrow(find, "gram long, run long, start int, n int, again boolean, doc_id long")


def windows(texts: DataFrame) -> DataFrame:
    """(window, doc_id, start, later) for each window in the ``parts`` (start, n) of the texts.

    ``later`` marks windows that already occurred further up in the same text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, parts in zip(b["doc_id"], b["text"], b["parts"], strict=True):
                start, n = spans_of(parts)
                at = np.sort(np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                found = hashes(prefix_sums(np.frombuffer(text.as_py(), np.uint8)), at, at + WINDOW).view(np.int64)
                later = np.ones(len(at), bool)
                later[np.unique(found, return_index=True)[1]] = False
                columns = [found, np.full(len(at), doc.as_py()), at.astype(np.int32), later]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["window", "doc_id", "start", "later"])

    return texts.mapInArrow(find, "window long, doc_id long, start int, later boolean")


def settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that equal an earlier one, as (doc_id, start, n), and the ``parts`` of each document that must be compared further.

    Minima are aggregated before the joins, so a passage that very many
    documents share is spread over many tasks.
    """
    several = found.groupBy("gram").agg(F.count("*").alias("k"), F.max("again").alias("same")).where("k > 1 OR same").select("gram")
    candidates = saved(found.join(several, "gram"), "candidates")
    firsts = saved(candidates.groupBy("gram", "run").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"), F.max("again").alias("again")), "firsts")
    whole = saved(candidates.join(firsts.select("gram", "run", "first"), ["gram", "run"])
                  .where(F.struct("doc_id", "start") != F.struct("first.doc_id", "first.start")).select("doc_id", "start", "n"), "whole")
    unlike = firsts.groupBy("gram").agg(F.count("*").alias("k"), F.max("again").alias("same")).where("k > 1 OR same").select("gram")
    return whole, firsts.join(unlike, "gram", "left_semi").select("first.*").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("parts"))


def repeated_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, parts): the windows of each document that also start earlier, as an array of (start, n).

    The texts are joined once per round, so ``docs`` should be in buckets by ``doc_id``. The result is.
    """
    repeated, texts = [], docs
    for gram in GRAMS:
        found = all_runs(texts, gram).persist(StorageLevel.DISK_ONLY)
        found.count()  # finds the runs once, before two stages read them at the same time
        whole, parts = settle(found)
        found.unpersist()
        repeated.append(whole)
        texts = docs.join(parts, "doc_id")
    single = saved(windows(texts), "windows")
    earliest = single.where("NOT later").groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    later = single.where("NOT later").join(earliest, "window").where("doc_id > least").select(single.columns).union(single.where("later"))
    found = reduce(DataFrame.union, repeated, later.select("doc_id", "start", F.lit(1).alias("n")))
    return bucketed(found, "doc_id", "repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("parts"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with the remaining bytes of each row of ``docs`` (doc_id, text).

    Bytes in a window that also starts earlier are removed: in a document with a smaller id, or
    further up in the same one. Null texts are empty, texts below 100 bytes stay whole. Rows without an
    id are neither compared nor cut. ``doc_id`` names one text; rows that repeat it get the same result.
    """
    texts = bucketed(docs.select("doc_id", raw().alias("text")), "doc_id", "texts")
    parts = repeated_parts(texts.where("doc_id IS NOT NULL"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, parts in zip(b["text"], b["parts"], strict=True):
                t = np.frombuffer(text.as_py(), np.uint8)
                gone = covered(parts, len(t), WINDOW - 1) if parts.is_valid else np.zeros(len(t), bool)
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                rows.append((len(t), int(gone.sum()), spans, t[~gone].tobytes()))
            columns = [pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.binary()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([b["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(parts, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def report_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What :func:`remove_repeats` removes of every document, and a digest of what stays."""
    return remove_repeats(read_table(spark, sf_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
