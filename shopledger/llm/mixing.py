"""Mix sources to target weights, block by block.

The words of each source are packed into blocks of a fixed length. Output
shards draw how many blocks they take of each source, and the n-th block drawn
from a source is found through a pseudorandom permutation of its block numbers,
so no block comes twice before all others came once. Blocks and draws are then
joined by block number; no text is moved to decide what is taken.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import WORD, partitions, read_table, saved
from shopledger.llm.shingles import mixed

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
SHARDS = 64


def fill_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MOST_REPEATS) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size is shared again among the others."""
    target, limit, free = np.zeros(len(sizes)), most * sizes, np.ones(len(sizes), bool)
    while free.any():
        share = (total - target[~free].sum()) * weights / weights[free].sum()
        full = free & (share >= limit)
        if not full.any():
            target[free] = share[free]
            break
        target[full], free = limit[full], free & ~full
    return target


def draw_shards(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks per (shard, source): multinomial draws from what each source has left, so its total is met exactly."""
    rng, left, out = np.random.default_rng(seed), slots.copy(), np.zeros((shards, len(slots)), np.int64)
    for k in range(shards - 1):
        want = int(left.sum()) // (shards - k)
        while (lack := want - int(out[k].sum())) > 0:
            room = left - out[k]
            out[k] += np.minimum(rng.multinomial(lack, room / room.sum()), room)
        left -= out[k]
    out[-1] = left
    return out


def permuted(i: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 sends each ``i``: four mixing rounds, repeated until below ``n``."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask, x, open_ = (np.uint64(1) << half) - np.uint64(1), i.astype(np.uint64), np.ones(len(i), bool)
    while open_.any():
        high, low = x[open_] >> half, x[open_] & mask
        for k in range(4):
            high, low = low, high ^ (mixed(low + np.uint64((seed * 4 + k + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) & mask)
        x[open_] = high << half | low
        open_ = x >= np.uint64(n)
    return x.astype(np.int64)


def plan_sources(sizes: DataFrame, weights: Sequence[float], share: float, block: int) -> pd.DataFrame:
    """One row per source in code point order, null last: its size, target, blocks and how many blocks to draw."""
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    s = s.assign(none=s["source"].isna()).sort_values(["none", "source"]).drop(columns="none").reset_index(drop=True)
    size = s["source_size"].to_numpy(np.int64)
    s["ix"] = np.arange(len(s))
    s["target"] = fill_targets(size.astype(float), np.resize(np.array(weights, float), len(s)), share * size.sum())
    s["blocks"] = -(-size // block)
    s["slots"] = np.rint(s["target"] * s["blocks"] / np.maximum(size, 1)).astype(np.int64)
    return s


def draws(spark: SparkSession, sources: pd.DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, slot, ix, block, pass): which block of which source fills each slot of the output."""
    cells = draw_shards(sources["slots"].to_numpy(np.int64), shards, seed)
    ends, before = np.cumsum(cells), (np.cumsum(cells, axis=0) - cells).ravel()
    blocks, starts = sources["blocks"].to_numpy(np.int64), np.concatenate([[0], np.cumsum(cells.sum(axis=1))])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            slot = b["id"].to_numpy()
            cell = np.searchsorted(ends, slot, "right")
            shard, ix = np.divmod(cell, len(blocks))
            nth = before[cell] + slot - ends[cell] + cells.ravel()[cell]
            turn, block = np.divmod(nth, blocks[ix])
            for s, t in {*zip(ix.tolist(), turn.tolist(), strict=True)}:
                own = (ix == s) & (turn == t)
                block[own] = permuted(block[own], int(blocks[s]), seed + 1000 * s + int(t))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (shard, slot - starts[shard], ix, block, turn))],
                                             ["shard", "slot", "ix", "block", "pass"])

    return spark.range(int(ends[-1]) if len(ends) else 0).mapInArrow(fill, "shard long, slot long, ix long, block long, pass long")


def place(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``ix``, ``source_size``, ``target`` and ``start``, the words of the source that come before the row.

    Rows of a source are dealt over many buckets, each with its own running sum, so a source
    that holds a large part of all rows is not one task's work.
    """
    deal = F.pmod(F.xxhash64("doc_id", "size"), F.lit(4 * partitions(docs.sparkSession)))
    rows = docs.join(sources, docs["source"].eqNullSafe(sources["of"])).drop("of").withColumn("bucket", deal)
    totals = rows.groupBy("ix", "bucket").agg(F.sum("size").alias("n"))
    offsets = totals.select("ix", "bucket", (F.sum("n").over(Window.partitionBy("ix").orderBy("bucket")) - F.col("n")).alias("offset"))
    running = F.sum("size").over(Window.partitionBy("ix", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("start", running - F.col("size")).join(offsets, ["ix", "bucket"]) \
        .withColumn("start", F.col("start") + F.col("offset")).drop("bucket", "offset")


def pieces(placed: DataFrame, block: int) -> DataFrame:
    """(ix, start, block, first, words): the part of each block that a row fills; ``first`` counts the row's words."""
    end = F.col("start") + F.col("size")
    b = F.col("block")
    return placed.where("size > 0").select("ix", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block")) \
        .select("ix", "start", "block", (F.greatest("start", b * block) - F.col("start")).alias("first"),
                (F.least(end, (b + 1) * block) - F.greatest("start", b * block)).alias("words"))


def mixture(docs: DataFrame, weights: Sequence[float], share: float, block: int, shards: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with size and place, and the pieces taken of them with their ``pass``."""
    spark = docs.sparkSession
    sources = plan_sources(docs, weights, share, block)
    known = spark.createDataFrame([(x.source if isinstance(x.source, str) else None, x.ix, x.source_size, x.target)
                                   for x in sources.itertuples()], "of string, ix long, source_size long, target double")
    placed = place(docs, known)
    taken = draws(spark, sources, shards, seed).select("ix", "block", "pass")
    return placed, pieces(placed, block).join(taken, ["ix", "block"])


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mixture takes, beside its source's size and target.

    Texts without words take part with size 0. A null source is a source of its
    own. Repeated rows count as often as they occur. Reruns give the same mixture.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = saved(read_table(spark, sf_dir, "documents").select("doc_id", "source", size.alias("size")), "sizes")
    placed, taken = mixture(docs, WEIGHTS, SHARE, BLOCK_WORDS, SHARDS, 3)
    taken = taken.groupBy("ix", "start").agg(F.sum("words").alias("taken"))
    columns = ["doc_id", "size", "source_size", "target"]
    return placed.where("size > 0").join(taken, ["ix", "start"], "left").select(*columns, F.coalesce("taken", F.lit(0)).alias("taken")) \
        .union(placed.where("size = 0").select(*columns, F.lit(0).cast("long")))


def mix_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture itself, with the columns of ``docs``: a row per document and pass that holds the blocks taken.

    A document taken whole keeps its text unchanged; else the text is cut between words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.struct(*docs.columns)
    rows = docs.select("doc_id", "source", row.alias("row"), size.alias("size"))
    placed, taken = mixture(rows, WEIGHTS, SHARE, BLOCK_WORDS, SHARDS, 3)
    taken = taken.groupBy("ix", "start", "pass").agg(F.sum("words").alias("n"), F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"))
    words = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice("words", p["first"] + 1, p["words"]))), "")
    done = placed.join(taken, ["ix", "start"]).where("size > 0") \
        .withColumn("words", F.when(F.col("n") < F.col("size"), words)) \
        .withColumn("text", F.when(F.col("n") < F.col("size"), cut).otherwise(F.col("row.text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
