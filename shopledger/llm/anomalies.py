"""Quality rules: an isolation forest over rule statistics of each document.

Every document is measured by simple rules (words, symbols, repeated lines and
phrases). Fixed base rules reject very short and very repetitive texts. The
other documents pass through an isolation forest: random splits of the
statistics isolate unusual documents after few steps, so a short mean path
marks an anomaly. Labelled documents set the path length that separates the
two kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import raw, read_table

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
MARKS = b"!?;:=_~^@+-/()[]{}\"'"
CONTINUATION = bytes(range(0x80, 0xC0))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
            "n_marks")

#: Documents with fewer words, or with more than this percentage of their words in repeated phrases, are rejected.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list[bytes], span: int = 3) -> int:
    """Words lying in a window of ``span`` words that occurs at least twice in the text."""
    n = len(words)
    if n <= span:
        return 0
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(ids) == n:
        return 0
    codes = np.fromiter(map(ids.__getitem__, words), np.int64, n)
    key = codes[:n - span + 1]
    for k in range(1, span):
        key = key * len(ids) + codes[k:n - span + 1 + k]
        if len(ids) ** (k + 2) >= 2 ** 63:
            key = np.unique(key, return_inverse=True)[1]
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    covered = np.zeros(n, bool)
    for k in range(span):
        covered[k:n - span + 1 + k] |= again
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The statistics named in ``MEASURES`` of one text."""
    words = text.split()
    count = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(b"".join(words).translate(None, CONTINUATION)), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), count(UPPER), count(LOWER), count(MARKS))


def features(measures: np.ndarray) -> np.ndarray:
    """How far each rate exceeds what ordinary prose shows, from rows of ``MEASURES``.

    Within the allowances all documents look alike, so the random splits are
    spent on real departures and not on the spread of normal writing.
    """
    m = dict(zip(MEASURES, measures.T.astype(float), strict=True))
    words, lines, letters = (np.maximum(x, 1) for x in (m["n_words"], m["n_lines"], m["n_upper"] + m["n_lower"]))
    length = m["word_chars"] / words
    over = lambda rate, allowed: np.clip(rate - allowed, 0, 2)
    return np.stack([over(length, 8) + over(3 - length, 0), over(m["n_symbols"] / words, 0.1),
                     over(m["n_dup_lines"] / lines, 0.3), over(m["n_repeat_words"] / words, 0.2),
                     over(m["n_upper"] / letters, 0.2), over(m["n_marks"] / words, 0.1)], axis=1)


class Forest(NamedTuple):
    """Trees as arrays of shape (trees, nodes); a leaf leads to itself. ``cutoff`` is the highest score kept."""

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    path: np.ndarray
    norm: float
    cutoff: float


def mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n <= 1, 0, np.where(n <= 2, 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n))


def grow(rows: np.ndarray, trees: int = 100, per_tree: int = 256, seed: int = 7) -> Forest:
    """Fit an isolation forest; a document it has no cutoff for is kept."""
    rng = np.random.default_rng(seed)
    size, depth = min(per_tree, len(rows)), int(np.ceil(np.log2(max(2, min(per_tree, len(rows))))))
    nodes = 2 ** (depth + 1) - 1
    feature, path = np.zeros((trees, nodes), np.int8), np.zeros((trees, nodes))
    split, low = np.full((trees, nodes), np.inf), np.tile(np.arange(nodes), (trees, 1))
    high = low.copy()
    for t in range(trees):
        waiting = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
        while waiting:
            node, level, part = waiting.pop()
            least, most = part.min(0), part.max(0)
            usable = np.flatnonzero(most > least)
            if level == depth or len(part) < 2 or not len(usable):
                path[t, node] = level + mean_path(len(part))
                continue
            f = rng.choice(usable)
            at = rng.uniform(least[f], most[f])
            feature[t, node], split[t, node], low[t, node], high[t, node] = f, at, 2 * node + 1, 2 * node + 2
            left = part[:, f] <= at
            waiting += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
    return Forest(feature, split, low, high, path, float(mean_path(size)) or 1.0, np.inf)


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; isolated documents have short paths and high scores."""
    total, each = np.zeros(len(rows)), np.arange(len(rows))
    steps = int(np.log2(forest.path.shape[1] + 1)) - 1
    for feature, split, low, high, path in zip(forest.feature, forest.split, forest.low, forest.high, forest.path, strict=True):
        at = np.zeros(len(rows), np.int64)
        for _ in range(steps):
            at = np.where(rows[each, feature[at]] <= split[at], low[at], high[at])
        total += path[at]
    return 2 ** (-total / len(forest.path) / forest.norm)


def calibrated(forest: Forest, scores: np.ndarray, good: np.ndarray) -> Forest:
    """Put the cutoff where it best separates good from bad scores, midway to the next score."""
    if good.all() or not good.any():
        return forest
    order = np.argsort(scores)
    s, g = scores[order], good[order]
    gain = np.cumsum(g) / g.sum() - np.cumsum(~g) / (~g).sum()
    gain[:-1][s[1:] == s[:-1]] = -1
    best = int(np.flatnonzero(gain >= gain.max() - 1e-12)[-1])
    return forest._replace(cutoff=float((s[best] + s[min(best + 1, len(s) - 1)]) / 2))


def base_failed(measures: np.ndarray) -> np.ndarray:
    words, repeats = measures[:, MEASURES.index("n_words")], measures[:, MEASURES.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def measured(texts: Iterator[bytes]) -> np.ndarray:
    return np.array([measure(x) for x in texts], np.int64).reshape(-1, len(MEASURES))


def fit_forest(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Forest | None:
    """Fit forest and cutoff on labelled documents: the ``sample`` rows whose ids hash lowest.

    The sample bounds what reaches Spark's driver, whatever the number of labels.
    Without a labelled document that passes the base rules there is no forest.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    schema = "doc_id long, quality int, " + ", ".join(f"{k} long" for k in MEASURES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            m = measured(x.as_py() for x in b["text"])
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["quality"], *map(pa.array, m.T)], ["doc_id", "quality", *MEASURES])

    found = docs.select("doc_id", raw().alias("text")).join(chosen, "doc_id") \
        .select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(rows, schema).toPandas()
    found = found.sort_values(list(found.columns))
    m = found[list(MEASURES)].to_numpy(np.int64)
    usable = ~base_failed(m)
    if not usable.any():
        return None
    x, good = features(m[usable]), found["quality"].to_numpy()[usable] > 0
    forest = grow(x)
    return calibrated(forest, anomaly(forest, x), good)


def quality(text: str, forest: Forest | None):
    """A struct column: the statistics of ``text``, ``base_failed``, the anomaly ``score`` and ``kept``."""
    kinds = ", ".join(f"{k}: bigint" for k in MEASURES)

    @F.arrow_udf(f"struct<{kinds}, base_failed: boolean, score: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        m = measured(x.as_py() for x in texts)
        failed = base_failed(m)
        score = anomaly(forest, features(m)) if forest else np.zeros(len(m))
        kept = ~failed & (score <= forest.cutoff if forest else True)
        return pa.StructArray.from_arrays([*map(pa.array, m.T), pa.array(failed), pa.array(score), pa.array(kept)],
                                          [*MEASURES, "base_failed", "score", "kept"])

    return judge(raw(text))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, one row each.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged alike. Without usable labels only the base rules decide.
    """
    docs = read_table(spark, sf_dir, "documents")
    forest = fit_forest(docs, read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", quality("text", forest).alias("q")).select("doc_id", "q.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    forest = fit_forest(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality("text", forest)["kept"])
