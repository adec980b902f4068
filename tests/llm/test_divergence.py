"""The audit of sources against a plain count of every term in every group."""
import random
import re
from collections import Counter, defaultdict

import numpy as np

from shopledger.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, term string, rank int"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def audit(docs, min_docs, top):
    """Every term of every group, one by one."""
    count, seen, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source, terms = lang or "", source or "", TERM.findall(lowered(text or ""))
        langs[lang].add(source)
        count[lang, source].update(terms)
        count[lang, None].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]

        def shares(source):
            total = sum(count[lang, source][t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[lang, source][t] + 1) // total for t in kept}

        p = {s: shares(s) for s in (None, *sources)}
        for s in sources:
            parts = {"pair": {o: sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept) for o in sources - {s}},
                     "term": {t: (p[s][t] - p[None][t])**2 // p[None][t] for t in kept if count[lang, s][t] and p[s][t] > p[None][t]}}
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, k) for k, (item, v) in enumerate(ranked, 1) if part == "pair" or k <= top}
    return out


def corpus(seed, n):
    """Invented words with common, rare and accented ones, ties and groups without any."""
    rng = random.Random(seed)
    vocabulary = [f"w{''.join(rng.choices('abcé', k=3))}" for _ in range(60)] + ["Émile", "ÉMILE", "Zoo", "\U0001F600", "￿", "naïve"]
    rows = []
    for k in range(n):
        text = " 1-".join(rng.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=rng.randint(0, 30)))
        rows.append((text, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", "B", None])))
    return rows + [(None, "en", "empty"), ("", "xx", "only"), ("12 34", "yy", "p"), ("", "yy", "q"), rows[0], rows[0]]


def test_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 40)
    rows = corpus(3, 150)
    docs = spark.createDataFrame([(k, *r, 0, 1, "x", 2) for k, r in enumerate(rows)], DOCS).repartition(5)
    for top in (7, 200):
        got = [tuple(r) for r in divergence.audit_sources(docs, top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == audit(rows, 3, top)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_long_division_is_exact():
    n, total = np.array([0, 5, 8 * 10**15]), np.array([7, 6, 9 * 10**15])
    assert divergence.shares(n, total).tolist() == [1 + 10**9 * (a + 1) // b for a, b in zip(n.tolist(), total.tolist())]
