"""Corpus operators against brute force on small invented texts with odd rows."""
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shopledger.llm import anomalies, extraction, mixing, neardups, packing, repeats, shards, sketches, surrogates, urlrules
from shopledger.llm.components import components
from shopledger.llm.tokens import WordTokenizer, default_tokenizer

# All texts, people and numbers below are made up for the tests.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, ix long, kept string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def corpus():
    base = words(1, 300)
    texts = [" ".join(base), " ".join(base[:150] + ["changed"] + base[151:]), " ".join(base).upper(), None, "", " \n\t ", "one two",
             "one two", " ".join(words(2, 40)), "so " * 400, " ".join(words(3, 6000)), "ünï çödé\u00a0x " + " ".join(words(4, 90))]
    texts += [" ".join(words(k, 120)) for k in range(20, 40)]
    sources = ["a", "b", None]
    return [(k, t, "en", sources[k % 3], len(t or ""), 5, 6, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables with ordinary and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = corpus()
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k != 9), 0) for k in range(len(rows))] + [(None, 1, 0), (2, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def texts_of():
    return {r[0]: r[1] or "" for r in corpus()}


def test_every_query_accepts_empty_tables(spark, empty):
    for query in (anomalies.judge_documents, sketches.fingerprint_documents, mixing.mix_report, repeats.report_repeats, neardups.link_documents,
                  urlrules.filter_pages, shards.shard_documents, extraction.extract_pages, surrogates.hide_personal, packing.pack_documents):
        assert query(spark, empty).collect() == []


def test_rule_statistics(spark, folder):
    got = {r.doc_id: r for r in anomalies.judge_documents(spark, folder).collect()}
    for k, text in texts_of().items():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(w) < 1000 else set()
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        assert r.kept == (not r.base_failed)


def test_forest_isolates_unusual_rows():
    rng = np.random.default_rng(0)
    rows = np.concatenate([rng.normal(0, 1, (500, 3)), rng.normal(9, 1, (25, 3))])
    good = np.arange(525) < 500
    forest = anomalies.calibrated(anomalies.grow(rows[::2]), anomalies.anomaly(anomalies.grow(rows[::2]), rows[::2]), good[::2])
    held_out = anomalies.anomaly(forest, rows[1::2]) <= forest.cutoff
    assert (held_out == good[1::2]).mean() > 0.97


def test_fingerprints(spark, folder):
    got = {r.doc_id: r for r in sketches.fingerprint_documents(spark, folder).collect()}
    order = sorted(texts_of().items(), reverse=True)
    for k, (doc, text) in enumerate(order):
        third, after = len(text) // 3, order[(k + 1) % len(order)][1]
        edited = text[:len(text) - third] + after[:third]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc].near_next <= 1
    assert got[6].fingerprint == got[7].fingerprint and got[0].fingerprint != got[10].fingerprint
    assert got[10].near_edited > 0.5 > got[10].near_next


def test_repeated_phrases_keep_their_fingerprints(spark):
    phrases = ["buy now", "call us", "more here", "read on", "so what", "good day", "come in", "well done"]
    texts = spark.createDataFrame([(k, f"{p} " * 1000) for k, p in enumerate([*phrases, "", " "])], "k long, text string")
    rows = sketches.add_sketch(texts, "text", "own")
    assert rows.where("k < 8").select(sketches.as_text(rows["own"])).distinct().count() == len(phrases)
    pairs = rows.select("k", "own").crossJoin(rows.select(rows["k"].alias("other"), rows["own"].alias("new")))
    for r in pairs.select("k", "other", sketches.containment(pairs["own"], pairs["new"]).alias("near")).collect():
        assert r.near == (r.k == r.other or min(r.k, r.other) >= len(phrases))


def test_mixture_meets_targets(spark, folder):
    rows = mixing.mix_report(spark, folder).collect()
    assert len(rows) == len(corpus()) and all(r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert sum(r.taken for r in rows if r.target == target) == pytest.approx(target, rel=0.1)
    assert sorted(rows) == sorted(mixing.mix_report(spark, folder).collect())


def test_permutation_and_targets():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 3)) == list(range(n))
    assert mixing.fill_targets(np.array([10.0, 100, 100]), np.array([5.0, 2, 1]), 200).tolist() == [20, 120, 60]


def test_mixed_texts_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = mixing.mix_texts(spark, docs, folder)
    assert rows.columns == docs.columns
    own = texts_of()
    assert all(r.text.split() and " ".join(r.text.split()[:3]) in " ".join(own[r.doc_id].split()) for r in rows.collect())


def test_removed_passages_equal_brute_force(spark):
    a, b = " ".join(words(5, 80)), " ".join(words(6, 80))
    texts = [a, b, a, a[:150] + b[50:260] + "é", "xyz" * 90, None, "", "short", b + a, a[:99]]
    docs = spark.createDataFrame([*enumerate(texts), (None, a)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for k, text in enumerate(texts):
        t = (text or "").encode()
        gone = set()
        for i in range(len(t) - 99):
            if t[i:i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(t[i:i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(t), len(gone), spans)
        assert bytes(got[k].kept) == bytes(x for i, x in enumerate(t) if i not in gone)
    assert got[None].n_removed == 0


def test_texts_are_shuffled_once_to_remove_passages(spark, monkeypatch):
    joined, all_runs, windows = [], repeats.all_runs, repeats.windows
    monkeypatch.setattr(repeats, "all_runs", lambda some, gram: joined.append(some) or all_runs(some, gram))
    monkeypatch.setattr(repeats, "windows", lambda some: joined.append(some) or windows(some))
    a = " ".join(words(5, 80))
    docs = spark.createDataFrame([(1, a), (2, a), (2, a), (3, None), (None, a), (None, None)], "doc_id long, text string")
    tables, limit = spark.catalog.listTables(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = repeats.remove_repeats(docs)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (*joined[1:], result)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 3 and all("Bucketed: true" in p for p in plans) and "Exchange" not in plans[-1]
    assert spark.catalog.listTables() == tables
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in result.collect()) == \
        [(0, 0, 0), (0, len(a), 0), (1, len(a), 0), (2, len(a), len(a)), (2, len(a), len(a)), (3, 0, 0)]


def test_shared_phrases_are_not_compared_by_window(spark, monkeypatch):
    rng, phrases = random.Random(4), [" ".join(words(k, 6)) for k in range(20)]
    texts = [" ".join(f"{rng.choice(phrases)} {rng.getrandbits(160):x}" for _ in range(20)) for _ in range(20)]
    compared, windows = [], repeats.windows
    monkeypatch.setattr(repeats, "windows", lambda some: compared.append(some.count()) or windows(some))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert all(r.n_removed == 0 for r in repeats.remove_repeats(docs).collect())
    assert compared == [0]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng, base = random.Random(3), words(7, 200)
    texts = [" ".join(w for w in base if rng.random() > rng.choice([0, 0.01, 0.03])) for _ in range(60)]
    texts += [None, "", "a b", "A  b", " ".join(words(8, 50))]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    name = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if x == old else x for x in name]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    for small in (50, 5):  # with 5, the groups count as crowded
        monkeypatch.setattr(neardups, "SMALL", small)
        got = {r.doc_id: r for r in neardups.find_components(docs).collect()}
        assert [got[k].component_id for k in range(len(texts))] == name
        assert all(got[k].n_shingles == len(sets[k]) and got[k].kept == (name[k] == k) for k in range(len(texts)))
        assert got[None].kept


@pytest.mark.parametrize(("percent", "kept"), [(80, 1), (85, 120)])
def test_versions_of_one_text_are_not_compared_pair_by_pair(spark, monkeypatch, percent, kept):
    base, compared, confirmed = words(12, 100), [], neardups.confirmed
    monkeypatch.setattr(neardups, "confirmed", lambda pairs, *rest: compared.append(pairs.distinct().count()) or confirmed(pairs, *rest))
    # A made-up form letter: two words differ in each, so any two letters share 86 of 106 shingles.
    letters = [(k, " ".join([*base[:30], f"name{k}", *base[31:70], f"sum{k}", *base[71:]])) for k in range(120)]
    got = neardups.find_components(spark.createDataFrame(letters, "doc_id long, text string"), percent)
    assert got.where("kept").count() == kept
    assert sum(compared) <= 3 * len(letters)


def test_keys_of_crowded_groups_miss_no_more():
    for percent in (80, 85, 90):
        how = neardups.search(percent)
        for n, rows in (how.wide, how.crowded):
            assert 1 - (1 - (1 - (percent / 100) ** rows) ** n) ** 2 < 1 / 2600


def test_one_is_kept_of_documents_that_share_four_fifths(spark):
    base = words(9, 200)
    # Four changed words leave 176 of 216 shingles shared.
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join("new" if k % 50 == 20 else w for k, w in enumerate(base)))], "doc_id long, text string")
    assert [r.doc_id for r in neardups.keep_one_of_each(spark, docs, "").collect()] == [1]
    assert neardups.find_components(docs).where("kept").count() == 2


def test_components_of_long_paths(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 102), (101, 102), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)


def test_url_rules(spark):
    urls = {"http://WWW.Example.com/en/a": ("www.example.com/en/", "allow"), "https://m.example.com/en/?q": ("example.com/en/", "block"),
            "https://x.com": (None, "allow"), "https://x.com/": ("com/", "allow"), "ftp://a.net/fr/x://y": ("net/fr/", "block"),
            "http://net/es/": ("net/es/", "block"), "http://subnet/es/": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"),
            "http://" + "a." * 5000 + "net/fr/": ("net/fr/", "block")}
    rules = spark.createDataFrame(list(urlrules.RULES), "host string, path string, verdict string")
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*urls, *urls])], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in urlrules.judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(2 * len(urls))] == [*urls.values()] * 2
    assert urlrules.judge_urls(pages, rules.limit(0), "block").where("verdict <> 'block'").isEmpty()


def test_shards_are_contiguous_and_even(spark, folder):
    rows = sorted(shards.shard_documents(spark, folder, 3).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for k in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows)))
    for r in rows:
        t = texts_of()[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(t) + 8, zlib.crc32(t))


def test_main_text():
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies on this page and you must agree to them</div><article><h1>Big &amp; small</h1>"
            "<p>First   paragraph\nwith <b>bold</b> words and more to read.<p>Yes.</p><form><input><p>Name</p></form>"
            "<div class=comments><p>I disagree with all of this, at some length</p></div></article><footer>&copy; me</footer>")
    assert extraction.main_text(page) == "Big & small\nFirst paragraph with bold words and more to read.\nYes."
    assert extraction.main_text("") == extraction.main_text("<p></p>") == ""
    assert extraction.main_text("just text <a hre") == "just text"


def test_main_text_keeps_short_parts():
    long, short = "Many words to read here. " * 200, "A short part."
    page = f"<body><div><a href=/>Menu</a></div><article><h1>Title</h1><section>{long}</section><section>{short}</section></article></body>"
    assert extraction.main_text(page) == f"Title\n{long.strip()}\n{short}"
    divs = f"<body><div><a href=/>Menu</a></div><div><h1>Title</h1><div>{long}</div><div>{short}</div><div>{long}</div></div></body>"
    assert extraction.main_text(divs) == f"Title\n{long.strip()}\n{short}\n{long.strip()}"


def test_marked_elements_end_where_html_ends_them():
    for page in ("<p class=ad>text<p>one</p><p>two</p>", "<ul><li class=ad>text<li>one<li>two</ul>", "<div><p class=ad>text</div><p>one<p>two",
                 "<table><tr><td class=ad>text<tr><td>one<tr><td>two</table>", "<head><title>text</title><body><p>one<p>two",
                 "<div class='content has-sidebar'><p>one<p>two</div>",
                 "<div class='page sidebar'><article><p>one<p>two<div class=comments><article>text</article></div></article></div>"):
        assert extraction.main_text(page) == "one\ntwo", page


def test_surrogates(spark):
    rows = [(1, "Mr. John Smith wrote to Jo.Doe7@Mail.example.com from 10.20.30.140."), (2, "jo.doe7@mail.example.com, +1 (212) 555-0147, 212-555-0147"),
            (3, "Version 1.2 of 2024-01-02 costs 1,000.50"), (4, None), (5, ""), (None, "card 4111 1111 1111 1111"), (None, "card 4111 1111 1111 1111")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, value string")
    got = surrogates.replace_personal(docs).collect()
    by = {r.doc_id: r.text for r in got}
    assert len(got) == 7 and by[3] == rows[2][1] and by[4] is None and by[5] == ""
    assert re.fullmatch(r"Mr\. [A-Z][a-z]+ [A-Z][a-z]+ wrote to [A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com from \d\d\.\d\d\.\d\d\.\d{3}\.", by[1])
    mail, phone, other = by[2].split(", ")
    assert mail in by[1].lower() and re.sub(r"\D", "", phone) == "1" + other.replace("-", "")
    assert not re.search(r"Smith|doe7|0147|4111 1111 1111 1111", " ".join(filter(None, by.values())), re.I)


def test_distinct_values_keep_distinct_surrogates(spark):
    rows = [(k, f"call 212-555-{k:04d}") for k in range(3000)]
    got = surrogates.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.select("text").distinct().count() == 3000


def test_crowded_formats_get_distinct_surrogates(spark):
    # Each of these formats has fewer surrogates than twice its values.
    ips = [".".join(f"{k:04d}") for k in range(0, 10000, 2)]
    mails = [f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    real = ips + mails
    docs = spark.createDataFrame([*enumerate(real)], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal(docs).collect()]
    assert len({*got}) == len(real) and not {*got} & {*real}
    assert all(re.fullmatch(r"\d+(\.\d+){3}|[a-z]+@[a-z]\.com", x) for x in got)


def test_phone_numbers_of_several_countries(spark):
    # Invented numbers: each row holds one number in the spellings of its country.
    rows = ["+12125550147, 212-555-0147", "+442079460958, +44 (0)20 7946 0958, 020 7946 0958", "+33 6 12 34 56 78, 06 12 34 56 78, 06.12.34.56.78, 0033612345678",
            "+49 30 12345678, 030/12345678, 030 12 34 56 78", "+34 612 34 56 78, 612 34 56 78, +34612345678", "+351 912 345 678, +351912345678"]
    plain = ["on 2024-01-02 03:04:05 and 12.05.2024", "pages 10 20 30 40 50, 1 234 567.89"]
    texts = [*rows, *plain, "+33 6 12 34 56 78 24 times"]
    got = [r.text for r in surrogates.replace_personal(spark.createDataFrame([*enumerate(texts)], "k long, text string")).orderBy("k").collect()]
    assert got[len(rows):-1] == plain and got[-1].endswith(" 24 times")
    for old, new in zip([r.split(", ") for r in rows], [r.split(", ") for r in got[:len(rows)]], strict=True):
        ends = {re.sub(r"\D", "", x)[-8:] for x in new}
        assert len(ends) == 1 and not ends & {re.sub(r"\D", "", x)[-8:] for x in old}
        assert [re.sub(r"\d", "0", x) for x in new] == [re.sub(r"\d", "0", x) for x in old]
        assert all(x[:3] == y[:3] for x, y in zip(old, new, strict=True) if x[0] == "+" and x[1] != "1")


def test_packing(spark, folder):
    rows = packing.pack_documents(spark, folder).collect()
    model = WordTokenizer.load(default_tokenizer()).model
    for doc, text in texts_of().items():
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want = [(k, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096


def test_words_tokenized_together_keep_their_ids():
    tokenizer = WordTokenizer.load(default_tokenizer())
    texts = ["", "a|b | c||", "|", "Hello HELLO, world's 12", "H\u0331 J\u030c E\u0301 \u0130", "x\u00a0y", "\u0301 z"]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.ids(t.encode() for t in texts)] == [tokenizer.model.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_are_passed_on_before_a_batch_ends(monkeypatch):
    monkeypatch.setattr(packing, "HELD", 1000)
    texts = [" ".join(words(k, 300)).encode() for k in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(texts)], ["doc_id", "text"])
    found = list(packing.pieces([batch], WordTokenizer.load(default_tokenizer()), 512, True))
    assert len(found) > 1 and all(sum(b["length"].to_pylist()[:-1]) < 1000 for b in found)
    assert {d for b in found for d in b["doc_id"].to_pylist()} == set(range(20))


def test_plan_wastes_little():
    rng = np.random.default_rng(2)
    counts = np.bincount(np.minimum(rng.lognormal(6.5, 1, 20000).astype(int) + 1, 4096), minlength=4097)
    plan = packing.plan_packing(counts)
    assert plan.sequences <= 1.002 * np.dot(counts, np.arange(4097)) / 4096 + 1


def test_pipeline_stages(spark, folder, empty):
    import corpus_pipeline

    for path in (folder, empty):
        docs = spark.read.parquet(f"{path}/documents.parquet")
        names = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == names
            docs = corpus_pipeline.saved(stage(spark, docs, path))
        assert {"doc_id", "ids", "sequence_id", "offset"} <= set(docs.columns)
        assert docs.isEmpty() == (path == empty)


def test_new_words_reach_the_tokenizer_in_short_texts():
    tokenizer, seen = WordTokenizer(default_tokenizer()), []
    whole, text = tokenizer.model, " ".join(words(13, 1000))

    class Watched:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    tokenizer.model = Watched()
    assert [*tokenizer.ids([text.encode()])] == [np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert max(len(x.split()) for x in seen) < 200
