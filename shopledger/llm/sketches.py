"""Document fingerprints that can tell how much of one text another one contains.

Every shingle hash below a fixed fraction of the hash range is kept, whatever
the length of the text. Sketches of parts merge by union, and the share of a
small text's hashes found in a large one estimates containment, which sketches
of a fixed size cannot do. Texts with few different shingles keep all their
hashes, as do those that would keep none, so only texts without words have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import partitions, read_table

#: One in so many hashes is kept of texts with more different shingles than ``SHORT``.
SCALE = 8
SHORT = 64
SPAN = 5
RANGE = 2 ** 48


def add_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name`` of sorted distinct shingle hashes of column ``text``.

    A text with fewer than five words is one shingle, one without words has none.
    """
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    h = F.col("_h")
    at = F.sequence(F.lit(0), F.size(h) - SPAN)
    below = lambda x: F.shiftrightunsigned(x, 16)
    every = F.transform(at, lambda i: below(F.xxhash64(*[F.get(h, i + k) for k in range(SPAN)])))
    shingles = F.when(F.size(h) >= SPAN, every).when(F.size(h) > 0, F.array(below(F.xxhash64(h)))).otherwise(F.array().cast("array<long>"))
    s, low = F.col("_s"), F.col("_low")
    scaled = F.size(low) > 0
    return df.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w))).withColumn("_s", F.array_distinct(shingles)) \
        .withColumn("_low", F.when(F.size(s) > SHORT, F.filter(s, lambda x: x < RANGE // SCALE)).otherwise(F.array().cast("array<long>"))) \
        .withColumn(name, F.struct(scaled.alias("scaled"), F.array_sort(F.when(scaled, low).otherwise(s)).alias("hashes"))).drop("_h", "_s", "_low")


def as_text(sketch: Column) -> Column:
    """The scale and the hashes, 12 hex digits each."""
    digits = F.transform(sketch["hashes"], lambda x: F.lower(F.lpad(F.hex(x), 12, "0")))
    return F.concat(F.when(sketch["scaled"], F.lit(f"{SCALE}:")).otherwise("1:"), F.array_join(digits, ""))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller text's hashes that the other one has, both read at the coarser scale; 1 for equal sketches."""
    coarse = a["scaled"] | b["scaled"]
    at_scale = lambda x: F.when(coarse, F.filter(x["hashes"], lambda h: h < RANGE // SCALE)).otherwise(x["hashes"])
    x, y = at_scale(a), at_scale(b)
    least = F.least(F.size(x), F.size(y))
    return F.when(a["hashes"] == b["hashes"], 1.0).when(least == 0, 0.0).otherwise(F.size(F.array_intersect(x, y)) / least)


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, the ``columns`` of the following row in descending ``doc_id``; the last row is followed by the first.

    Ids are cut into ranges at their quantiles. The first row of each range is
    also sent to the range before it, so every row meets its successor after a
    single shuffle. Nulls come last. Rows with equal ids are ordered by ``tie``.
    """
    spark = rows.sparkSession
    n = 4 * partitions(spark)
    lowest = F.coalesce("doc_id", F.lit(-2 ** 63))
    ids = rows.select(lowest.alias("id"))
    cuts = ids.agg(F.percentile_approx("id", [k / n for k in range(1, n)], 10 * n)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>"), lambda c: c < F.col("id")))
    heads = sorted((r["part"], r["first"]) for r in ids.withColumn("part", part).groupBy("part").agg(F.max("id").alias("first")).collect())
    # One row per range, so its size is bounded by the number of ranges.
    guests = spark.createDataFrame([(first, heads[(k + 1) % len(heads)][0]) for k, (_, first) in enumerate(heads)], "id long, guest int")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("again")),
                                     F.when(F.col("guest").isNotNull(), F.struct(F.col("guest").alias("part"), F.lit(True).alias("again")))))
    dealt = rows.withColumn("id", lowest).join(F.broadcast(guests), "id", "left").withColumn("place", F.explode(places))
    order = Window.partitionBy("place.part").orderBy("place.again", F.desc("id"), "tie")
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT place.again").drop("id", "guest", "place")


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version ends in the first words of the next document in place of
    the own last third. A null text counts as empty; texts without words have
    equal fingerprints. Repeated rows follow each other.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(add_sketch(docs, "text", "own").withColumn("tie", F.xxhash64("text")), ["text", "own"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next.text", F.lit(1), third))
    rows = add_sketch(rows.withColumn("edited", edited), "edited", "new")
    own, new = F.col("own"), F.col("new")
    return rows.select("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(own).alias("fingerprint"), as_text(new).alias("edited_fingerprint"),
                       containment(own, new).alias("near_edited"), containment(own, F.col("next.own")).alias("near_next"))
