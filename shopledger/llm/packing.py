"""Pack tokenized documents into sequences of a fixed length with little waste.

Only the histogram of lengths is needed to plan: patterns of a few documents
that fill a sequence exactly are fitted to it by non-negative least squares,
their repeat counts are rounded, and what they leave is packed best-fit. The
plan says where the n-th piece of each length goes, so the pieces themselves
are only numbered within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import partitions, raw, read_table, saved
from shopledger.llm.tokens import WordTokenizer, default_tokenizer

LIMIT = 4096
#: Ids that a task gathers before it passes them on, so that its memory does not grow with the texts of a batch.
HELD = 1_000_000
END = np.array([1], "<u4").tobytes()


def patterns(counts: np.ndarray, per_length: int = 8, most: int = 5, seed: int = 1) -> np.ndarray:
    """Rows of up to ``most`` lengths that add up to the limit, padded with 0.

    For every length that occurs, partners are drawn as often as they occur;
    the last one is whatever fills the sequence, if it occurs too.
    """
    limit, rng, have = len(counts) - 1, np.random.default_rng(seed), np.flatnonzero(counts)
    if not len(have):
        return np.zeros((0, most), np.int64)
    found = [np.array([[limit] + [0] * (most - 1)])] if counts[limit] else []
    for n in range(2, most + 1):
        first = np.repeat(have, 1 if n == 2 else per_length * (n - 1))
        some = rng.choice(have, (len(first), n - 2), p=counts[have] / counts.sum())
        rest = limit - first - some.sum(axis=1)
        fits = (rest > 0) & (counts[np.maximum(rest, 0)] > 0)
        rows = np.sort(np.column_stack([first, some, rest])[fits], axis=1)[:, ::-1]
        found.append(np.pad(rows, ((0, 0), (0, most - n))))
    return np.unique(np.concatenate(found), axis=0)


def fit(rows: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Repeat counts of the patterns: non-negative least squares by multiplicative updates."""
    used, x = rows > 0, np.ones(len(rows))
    gather = lambda values: np.where(used, values[rows], 0).sum(axis=1)
    goal = gather(counts.astype(float))
    for _ in range(steps):
        made = np.bincount(rows.ravel(), np.broadcast_to(x[:, None], rows.shape).ravel() * used.ravel(), len(counts))
        x *= goal / np.maximum(gather(made), 1e-12)
    return x


def best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack the remaining lengths, longest first, each into the fullest sequences that still have room."""
    limit, room, spaces, done = len(left) - 1, {}, [], []
    for length in range(limit, 0, -1):
        todo = int(left[length])
        while todo:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                pattern, n = room[space].pop()
                if not room[space]:
                    del room[space], spaces[at]
                fit_in = min(n, todo)
                if n > fit_in:
                    if space not in room:
                        insort(spaces, space)
                    room.setdefault(space, []).append((pattern, n - fit_in))
            else:
                each = limit // length
                space, pattern, fit_in = limit, (), todo
                if each > 1 and todo >= each:
                    pattern, space, fit_in = (length,) * (each - 1), limit - length * (each - 1), todo // each
                    todo -= fit_in * (each - 1)
            todo -= fit_in
            pattern, space = (*pattern, length), space - length
            if space:
                if space not in room:
                    insort(spaces, space)
                room.setdefault(space, []).append((pattern, fit_in))
            else:
                done.append((pattern, fit_in))
    return done + [x for group in room.values() for x in group]


class Plan(NamedTuple):
    """Where pieces go. The pieces of a ``length`` from number ``first`` on fill the sequences from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_packing(counts: np.ndarray) -> Plan:
    """Plan all pieces, of which ``counts[n]`` have length ``n``."""
    left, chosen = counts.copy(), []
    rows = patterns(counts)
    if len(rows):
        repeats = np.rint(fit(rows, counts)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if not repeats[k]:
                break
            lengths, each = np.unique(rows[k][rows[k] > 0], return_counts=True)
            n = min(int(repeats[k]), int((left[lengths] // each).min()))
            if n:
                left[lengths] -= n * each
                chosen.append((tuple(rows[k][rows[k] > 0].tolist()), n))
    used, entries, sequence = np.zeros(len(counts), np.int64), [], 0
    for pattern, n in chosen + best_fit(left):
        offset = 0
        for length in pattern:
            entries.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(entries), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequence)


def pieces(batches: Iterable[pa.RecordBatch], model: WordTokenizer, limit: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of the texts, given out whenever ``HELD`` ids have come together."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    for b in batches:
        rows, held = [], 0
        for doc, found in zip(b["doc_id"], model.ids(text.as_py() for text in b["text"]), strict=True):
            ids = found + END
            for k, at in enumerate(range(0, len(ids), 4 * limit)):
                part = ids[at:at + 4 * limit]
                rows.append((doc.as_py(), k, at // 4, len(part) // 4, crc32(part), *[np.frombuffer(part, "<i4")] * with_ids))
                held += len(part) // 4
                if held >= HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)


def tokenized(docs: DataFrame, tokenizer: str, limit: int, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): the token ids of each row and an end id, cut at the limit."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", raw().alias("text")) \
        .mapInArrow(lambda batches: pieces(batches, WordTokenizer.load(tokenizer), limit, with_ids), schema)


def pack(docs: DataFrame, tokenizer: str, limit: int = LIMIT, with_ids: bool = False) -> DataFrame:
    """Every piece of every row of ``docs`` (doc_id, text) with its ``sequence_id`` and ``offset``.

    A null or empty text is one piece that holds the end id. Repeated rows are
    packed as often as they occur. Only the histogram of lengths, at most
    ``limit`` rows, reaches Spark's driver. Pieces of one length are numbered in
    many buckets, so a frequent length is not one task's work.
    """
    rows = saved(tokenized(docs, tokenizer, limit, with_ids), "pieces")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():
        counts[length] = n
    plan = plan_packing(counts)
    deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(4 * partitions(docs.sparkSession)))
    rows = rows.withColumn("bucket", deal)
    sizes = rows.groupBy("length", "bucket").count()
    before = sizes.select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("bucket", "length").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = rows.withColumn("nth", own).join(before, ["bucket", "length"]).withColumn("nth", F.col("nth") + F.col("before") - 1)
    span = int(counts.max()) + 1
    keys = plan.length * span + plan.first

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        size, n = length.to_numpy(), nth.to_numpy()
        at = np.searchsorted(keys, size * span + n, "right") - 1
        return pa.StructArray.from_arrays([pa.array(plan.sequence[at] + n - plan.first[at]), pa.array(plan.offset[at])], ["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return numbered.withColumn("at", place("length", "nth")).select(*columns, "at.sequence_id", "at.offset")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document; see :func:`pack`."""
    return pack(read_table(spark, sf_dir, "documents"), default_tokenizer())


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packed training data: :func:`pack_documents` of ``docs`` with the token ids of each piece."""
    return pack(docs, default_tokenizer(), with_ids=True)
