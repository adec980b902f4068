"""Near-duplicate documents by MinHash with tensored bands.

A table of the index needs a key that near-duplicates share and others do not.
Instead of new minhashes for each table, two small collections of keys are
taken from the signature, and every table combines one key of either: 9 + 9
keys make 81 tables. Candidates are compared on their full shingle sets.

Many versions of one text share nearly all keys. They are told apart by what
few of them have: two of them can only be similar enough if they share one of
their rarest shingles and enough of those after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import raw, read_table, saved
from shopledger.llm.components import components
from shopledger.llm.shingles import mixed, normal, shingle_set

#: Minhashes of a signature, two bytes each.
WIDTH = 144
#: Share of the pairs just similar enough that the keys may miss.
MISSED = 1 / 2600
#: Groups up to this size are compared pair by pair; documents of larger ones by their rarest shingles.
SMALL = 50
SEEDS = np.random.default_rng(11).integers(0, 2 ** 63, (2, WIDTH, 1), np.uint64)


class Search(NamedTuple):
    """What finds the documents that share ``percent`` of all their shingles or more.

    ``wide`` and ``crowded`` hold the keys in each of the two collections and the
    minhashes in a key, for the whole corpus and for crowded groups. Documents
    with ``alike`` equal minhashes or more are compared in full.
    """

    percent: int
    wide: tuple[int, int]
    crowded: tuple[int, int]
    alike: int


def search(percent: int) -> Search:
    """The fewest keys that miss at most ``MISSED`` of the pairs at ``percent``; ``alike`` is 4.3 deviations below their mean."""
    share = percent / 100

    def shape(rows: int) -> tuple[int, int]:
        for n in range(1, WIDTH // (2 * rows) + 1):
            if 1 - (1 - (1 - share ** rows) ** n) ** 2 <= MISSED:
                return n, rows
        raise ValueError(f"{WIDTH} minhashes are too few to find documents that share {percent} percent")

    equal = share + (1 - share) / 2 ** 16
    return Search(percent, shape(3), shape(4), int(WIDTH * equal - 4.3 * (WIDTH * equal * (1 - equal)) ** 0.5))


def signature(shingles: np.ndarray) -> bytes:
    """The low two bytes of each minhash."""
    least = np.full(WIDTH, 2 ** 64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[i:i + 1024] ^ SEEDS[0]) * (SEEDS[1] | np.uint64(1))).min(axis=1))
    return mixed(least).astype("<u2").tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, same, n_shingles, sig) of every row; ``same`` is a digest of the words, null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            same, sizes, sigs = [], [], []
            for x in b["text"]:
                words = normal(x.as_py())
                s = shingle_set(words)
                same.append(blake2b(b" ".join(words), digest_size=16).digest() if words else None)
                sizes.append(len(s))
                sigs.append(signature(s) if words else None)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(same, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.array(sigs, pa.binary())], ["doc_id", "same", "n_shingles", "sig"])

    return docs.select("doc_id", raw().alias("text")).mapInArrow(sign, "doc_id long, same binary, n_shingles long, sig binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): the full shingle set of every row."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shingle_set(normal(x.as_py())).view(np.int64) for x in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", raw().alias("text")).mapInArrow(sets, "doc_id long, shingles array<long>")


def groups(nodes: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """(key, node, n, least) for the table keys that several nodes share.

    Each pair of a key of the first and one of the second collection makes a
    table key. Two nodes that share it share both of its parts, so only parts
    that some other node has too are combined; most documents have none.
    """
    n, rows = shape
    parts = F.array(*[F.xxhash64(F.lit(i), F.substring("sig", 2 * i * rows + 1, 2 * rows)) for i in range(2 * n)])
    single = nodes.select("node", F.posexplode(parts).alias("i", "part"))
    often = single.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    first, second = (F.collect_list(F.when(half, F.col("part"))).alias(name) for half, name in ((F.col("i") < n, "x"), (F.col("i") >= n, "y")))
    combined = F.flatten(F.transform("x", lambda x: F.transform("y", lambda y: F.xxhash64(x, y))))
    keys = saved(single.join(often, "part", "left_semi").groupBy("node").agg(first, second).select("node", F.explode(combined).alias("key")), "keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("least")).where("n > 1")
    return saved(keys.join(shared, "key"), "groups")


def pairs_within(members: DataFrame, nodes: DataFrame, how: Search, closest: bool) -> DataFrame:
    """Pairs (a, b) from each small group whose signatures and sizes allow a link.

    Only nodes of different components are paired, and no two ``crowded`` ones;
    with ``closest`` every node only with the most similar one after it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for group in batch["members"]:
                rows = group.values
                ids, size, part, crowded = (rows.field(k).to_numpy(zero_copy_only=False) for k in ("node", "n_shingles", "component", "crowded"))
                sigs = np.frombuffer(b"".join(rows.field("sig").to_pylist()), "<u2").reshape(len(rows), -1)
                for i in range(len(rows) - 1):
                    same = (sigs[i + 1:] == sigs[i]).sum(axis=1)
                    near = (same >= how.alike) & (part[i + 1:] != part[i]) & ~(crowded[i + 1:] & crowded[i])
                    near &= 100 * np.minimum(size[i + 1:], size[i]) >= how.percent * np.maximum(size[i + 1:], size[i])
                    if closest and near.any():
                        near = np.arange(len(near)) == np.argmax(same * near)
                    found |= {(min(x, ids[i]), max(x, ids[i])) for x in ids[i + 1:][near]}
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    mixed_groups = members.where(F.col("n") <= SMALL).join(nodes, "node").groupBy("key") \
        .agg(F.collect_list(F.struct("node", "n_shingles", "sig", "component", "crowded")).alias("members"),
             F.min("component").alias("x"), F.max("component").alias("y"), F.every("crowded").alias("all")).where("x <> y AND NOT all")
    return mixed_groups.select("members").mapInArrow(compare, "a long, b long").distinct()


def rarest(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(key, node, size, left): the rarest shingles of ``nodes`` that others of them have too.

    ``left`` counts the shared shingles of the node from this one on, rarest
    first. All nodes have the same order, so two nodes share no more than what
    is left of either at the first shingle they share. Shingles with less left
    than any link needs are left out.
    """
    own = sets.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates() \
        .select(F.col("doc_id").alias("node"), F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    often = own.groupBy("key").agg(F.count("*").alias("often")).where("often > 1")
    last = Window.partitionBy("node", "size").orderBy(F.desc("often"), F.desc("key"))
    return own.join(often, "key").withColumn("left", F.row_number().over(last)).where(100 * F.col("left") >= percent * F.col("size")) \
        .select("key", "node", "size", "left")


def enough(left: Column, sizes: Column, percent: int) -> Column:
    """Whether nodes that share up to ``left`` shingles, of ``sizes`` in all, can be linked."""
    return (100 + percent) * left >= percent * sizes


def pairs_with_fullest(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of every node and, for each of its rarest shingles, the node that has the largest share left there."""
    top = rare.groupBy("key").agg(F.max(F.struct((F.col("left") / F.col("size")).alias("share"), "node", "size", "left")).alias("top"))
    return rare.join(top, "key").where(enough(F.least("left", "top.left"), F.col("size") + F.col("top.size"), percent)) \
        .select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b"))


def pairs_across(rare: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components whose rarest shingles allow a link.

    In each group the nodes outside its largest component are compared with all others.
    """
    rare = rare.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = rare.groupBy("key", "component").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    split = parts.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.min("least").alias("least"), F.count("*").alias("parts")).where("parts > 1")
    apart = saved(rare.join(split, "key"), "apart")
    others = apart.where(F.col("component") != F.col("main")).where(enough(F.col("left"), F.col("size") + F.col("least"), percent)) \
        .select("key", F.col("node").alias("b"), F.col("component").alias("other"), F.col("size").alias("n"), F.col("left").alias("rest"))
    return apart.join(others, "key").where("component <> other").where(enough(F.least("left", "rest"), F.col("size") + F.col("n"), percent)) \
        .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("x", "y"))
    return pairs.where("a <> b").distinct().join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b") \
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a") \
        .withColumn("both", both).where(100 * F.col("both") >= percent * (F.size("x") + F.size("y") - F.col("both"))) \
        .select("a", "b")


def find_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id, text).

    Documents are linked if they share ``percent`` of all their shingles or more.
    Equal texts are one node of the graph, so copies are never compared. At
    first each node meets only its closest partner in every small group, and
    versions of large groups the fullest one that shares a rare shingle. This
    joins most versions of a text. Afterwards all remaining pairs of different
    components that can be similar enough are compared. So a link between two
    components is missed only if the keys miss it or, outside large groups, if
    its signatures differ more than ``alike`` allows, about 1 in 100,000.

    Texts without words are linked with nothing. Rows without ``doc_id`` are
    linked with nothing either and kept. Repeated rows get the same result.
    """
    how = search(percent)
    docs = docs.select("doc_id", "text")
    rows = saved(signatures(docs), "signatures")
    nodes = saved(rows.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same")
                  .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sig").alias("sig")), "nodes")
    members = groups(nodes.select("node", "sig"), how.wide)
    crowd = members.where(F.col("n") > SMALL).select("node").distinct()
    crowded = saved(groups(nodes.select("node", "sig").join(crowd, "node", "left_semi"), how.crowded).select("node").distinct(), "crowded")
    sets = saved(shingle_sets(docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")), "sets")
    rare = saved(rarest(sets, crowded, percent), "rarest")

    kinds = nodes.select("node", "n_shingles", "sig").join(crowded.withColumn("crowded", F.lit(True)), "node", "left") \
        .withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    pairs = pairs_within(members, kinds.withColumn("component", F.col("node")), how, True).union(pairs_with_fullest(rare, percent))
    links = saved(confirmed(pairs, sets, percent), "links")
    found = saved(components(links), "components")

    kinds = kinds.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = saved(confirmed(pairs_within(members, kinds, how, False).union(pairs_across(rare, found, percent)), sets, percent), "links")
    if not more.isEmpty():
        found = saved(components(links.union(more)), "components")

    names = nodes.select("same", "node").join(found, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    linked = rows.where("same IS NOT NULL AND doc_id IS NOT NULL").join(names, "same")
    alone = rows.where("same IS NULL OR doc_id IS NULL").withColumn("component", F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", "component").union(alone.select("doc_id", "n_shingles", "component")) \
        .select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of every document; see :func:`find_components`."""
    return find_components(read_table(spark, sf_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component that shares 80 percent of its shingles, with all its columns; repeated rows count once."""
    chosen = find_components(docs, 80).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    once = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.select(docs.columns).union(docs.where("doc_id IS NULL"))
