"""Every corpus operator on a few made-up rows, compared with a plain computation."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keystride.llm import exact, mixing, neighbours, pieces, quality, simhash, spans, suffixes, urls, wrappers

_RANDOM = random.Random(5)


def _prose(words):
    return " ".join("".join(_RANDOM.choices("abcdeé", k=_RANDOM.randint(1, 6))) for _ in range(words))


_SHARED = _prose(120)
_LONG = _prose(3000)
TEXTS = [None, "", " \n ", "one", "One", "a" * 3000, _SHARED, _SHARED.upper(), _prose(30) + " " + _SHARED + " " + _prose(40),
         _SHARED + "  end\t.", _LONG, _LONG, _LONG.replace(" a ", " b ", 1), "x▁y \U0001f600  z ", _prose(200)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "s", "t"][i % 3], 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _covered(sequences, window):
    seen = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        hit = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i:i + window])] > 1:
                hit[i:i + window] = [True] * window
        yield hit


def test_repeated_bytes_and_words_go(docs, empty):
    raw = [(t or "").encode() for t in TEXTS]
    got = {r.doc_id: r for r in suffixes.drop_repeated_bytes(docs, 400).collect()}
    for i, (text, hit) in enumerate(zip(raw, _covered(raw, 400), strict=True)):
        kept = bytes(b for b, h in zip(text, hit, strict=True) if not h)
        assert (got[i].n_removed, got[i].kept_sha256) == (sum(hit), hashlib.sha256(kept).hexdigest())
    words = [t.split() for t in raw]
    got = {r.doc_id: r for r in spans.drop_repeated_words(docs, 35).collect()}
    for i, (text, hit) in enumerate(zip(words, _covered(words, 35), strict=True)):
        assert got[i].kept.encode() == b" ".join(w for w, h in zip(text, hit, strict=True) if not h)
    # an anchor with many surroundings is counted window by window, with the same result
    for limit in (0, 1_000):
        found = {(r.doc_id, i) for r in spans.repeated_spans(docs, 35, limit).collect() for i in range(r.first, r.last + 1)}
        seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
        assert found == {(d, i) for d, w in enumerate(words) for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1}
    assert suffixes.drop_repeated_bytes(empty).count() == spans.drop_repeated_words(empty).count() == 0


def test_automaton_measures_what_stands_elsewhere():
    texts = [[_RANDOM.choice([b"a", b"b", b"c"]) for _ in range(_RANDOM.randint(0, 30))] for _ in range(12)]
    automaton = spans.SuffixAutomaton(texts)
    seen = Counter(tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1))
    for text in texts:
        longest = [max((n for n in range(1, end + 1) if seen[tuple(text[end - n:end])] > 1), default=0) for end in range(1, len(text) + 1)]
        assert list(automaton.matching(text)) == longest


def test_exact_groups_split_their_buckets(docs, empty):
    same = [(t or "").encode().lower() for t in TEXTS]
    for r in exact.exact_groups(docs, bucket_entries=3).collect():
        copies = [i for i, t in enumerate(same) if t == same[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (copies[-1], len(copies), copies[-1] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(same[r.doc_id]).hexdigest()
    assert exact.exact_groups(empty).count() == 0


def test_index_tells_texts_with_equal_hashes_apart(spark):
    rows = [(i, (i % 7) << 60, f"text {i % 40}") for i in range(400)] + [(400, 0, "text 1")]
    keyed = spark.createDataFrame(rows, "doc_id long, hash long, text_sha256 string")
    index, bits = exact.build_index(keyed, bucket_entries=60)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    entries = {(h, t) for _, h, t in rows}
    assert sum(sizes) == len(entries) and max(sizes) <= 60 and len(sizes) > 1
    alike = {e: [i for i, *rest in rows if tuple(rest) == e] for e in entries}
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact.look_up(keyed, index, bits).collect()}
    assert got == {i: (alike[h, t][-1], len(alike[h, t])) for i, h, t in rows}
    # documents that came later find their entry in the stored index, or none
    later = spark.createDataFrame([(900, 0, "text 1"), (901, 0, "unseen")], keyed.schema)
    assert [(r.doc_id, r.keep_id) for r in exact.look_up(later, index, bits).collect()] == [(900, 400)]


def test_near_groups(docs, empty):
    def mark(text):
        words = text.encode().lower().split()
        parts = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(p >> b & 1 for p in parts) > len(parts))
    marks = {i: mark(t or "") for i, t in enumerate(TEXTS)}
    group = dict.fromkeys(marks)
    for i in marks:
        if group[i] is None:
            todo = [i]
            while todo:
                a = todo.pop()
                group[a] = i
                todo += [b for b in marks if group[b] is None and (marks[a] ^ marks[b]).bit_count() <= 4]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {i: (f"{m:016x}", group[i]) for i, m in marks.items()}
    assert simhash.near_groups(empty).count() == 0


def test_bit_sliced_comparison_finds_all_pairs():
    values = np.array([_RANDOM.getrandbits(64) for _ in range(90)], np.uint64)
    values = np.concatenate([values, values ^ np.uint64(0b10011), values ^ np.uint64(1 << 63 | 0b11111)])
    for radius in (1, 3, 4, 6):
        expected = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= radius}
        assert set(zip(*(x.tolist() for x in simhash.near_pairs(values, radius)), strict=True)) == expected


def test_mix_respects_caps(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix(empty).count() == 0


def test_mix_meets_targets_beside_a_huge_document(spark):
    rows = [(1_000 * s + i, str(s), "word " * (4_000 if i == 0 else 20)) for s in range(8) for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix(docs, budget=8_000.0).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(mixed) == 8 and all(0 <= r.target - r.taken < 20 for r in mixed)


def test_stages_decide_by_id(spark):
    rows = [(1, "s", _prose(50)), (1, "s", _prose(50)), (2, "s", _prose(50)), (None, "s", _prose(50))]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, source string, text string, _id int, _copies int, copy int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    mixed = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (None, 1)], "doc_id long, copies long")
    kept = [quality.drop_low_quality(docs, labels), exact.drop_exact_copies(docs), simhash.drop_near_copies(docs), mixing.apply_mix(docs, mixed)]
    assert all(k.columns == docs.columns for k in kept)
    assert [sorted(r.doc_id for r in k.collect()) for k in kept] == [[1, 1, 2], [1, 2], [1, 2], [1, 1, 1, 1, 2]]


def test_pieces_round_trip(docs, empty):
    got = {r.doc_id: r for r in pieces.encode_texts(docs).collect()}
    assert [got[i].decoded for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert got[1].token_ids == [] and pieces.encode_texts(empty).count() == 0


def test_pieces_have_the_best_total_score():
    texts = sorted({"".join(_RANDOM.choices("ab", k=_RANDOM.randint(2, 5))) for _ in range(30)} | {"a", "b", " ", " a"})
    scores = np.array([-_RANDOM.uniform(1, 9) for _ in texts])
    encoder = pieces.Pieces([t.encode() for t in texts], scores, np.ones(len(texts), int))
    for _ in range(200):
        text = "".join(_RANDOM.choices("aaabbb ", k=_RANDOM.randint(1, 30)))
        # a text is encoded with a space in front
        spaced, best = " " + text, [0.0]
        for end in range(1, len(spaced) + 1):
            best.append(max(best[end - len(t)] + s for t, s in zip(texts, scores, strict=True) if spaced[:end].endswith(t)))
        ids = encoder.encode([text.encode()])[0]
        assert encoder.decode(ids) == text.encode() and scores[ids].sum() == pytest.approx(best[-1])


def test_flat_trees_score_like_nested_ones():
    def grow(depth):
        if not depth or _RANDOM.random() < 0.2:
            return _RANDOM.uniform(-1, 1)
        return _RANDOM.randrange(3), _RANDOM.random(), grow(depth - 1), grow(depth - 1)

    def walk(tree, row):
        while isinstance(tree, tuple):
            tree = tree[3] if row[tree[0]] > tree[1] else tree[2]
        return tree

    forest = [grow(4) for _ in range(6)]
    feature, threshold, value = np.zeros((6, 31), int), np.zeros((6, 31)), np.zeros((6, 31))
    child = np.tile(np.arange(31)[None, :, None], (6, 1, 2))
    todo = [(t, 0, tree) for t, tree in enumerate(forest)]
    while todo:
        t, at, tree = todo.pop()
        if isinstance(tree, tuple):
            feature[t, at], threshold[t, at], child[t, at] = tree[0], tree[1], (2 * at + 1, 2 * at + 2)
            todo += [(t, 2 * at + 1, tree[2]), (t, 2 * at + 2, tree[3])]
        else:
            value[t, at] = tree
    stats = np.array([[_RANDOM.random() for _ in range(3)] for _ in range(100)])
    expected = [1 / (1 + np.exp(-2 * sum(walk(tree, row) for tree in forest))) for row in stats]
    assert quality.FlatTrees(feature, threshold, child, value, 4).score(stats) == pytest.approx(expected)


def test_quality_learns_from_labels(spark, empty):
    rows = [(i, _prose(60) if i % 2 else "!!! ### " * 30) for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels).where("held_out AND doc_id < 300").collect()
    assert scored and all(r.predicted == r.doc_id % 2 for r in scored)
    assert quality.score_quality(empty, labels).count() == 0


def test_url_rules(spark):
    cases = {"http://a.Example.NET/en/x?q": ("example.net/en/", "allow"), "http://a.example.net/de": ("net/", "block"), "x": (None, "allow"),
             None: (None, "allow"), "http://b.org/fr/": ("org/fr/", "allow"), "http://net?/": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages).collect()} == dict(enumerate(cases.values()))


@pytest.mark.parametrize("cascade_rules", [3, 1 << 22])
def test_cascades_know_every_key(spark, monkeypatch, cascade_rules):
    monkeypatch.setattr(urls, "CASCADE_RULES", cascade_rules)
    hosts = [f"{a}.{b}.{c}" for a in ("www", "x1", "y") for b in ("shop", "news", "blog") for c in ("com", "net", "org")]
    rules = [(_RANDOM.choice(hosts).split(".", _RANDOM.randint(0, 1))[-1] + _RANDOM.choice(["/", "/a", "/a/b"]), v) for v in ("allow", "block") for _ in range(8)]
    rules = list(dict(rules).items())
    pages = [(i, f"https://{_RANDOM.choice(hosts)}/{_RANDOM.choice(['', 'a', 'a/b/c', 'd'])}") for i in range(300)]
    expected = {}
    for i, url in pages:
        host, path = url.split("://")[1].split("/", 1)
        fits = [(-len(r), r, v) for r, v in rules if f".{host}".endswith("." + r.split("/")[0]) and f"/{path}".startswith(r[r.index("/"):])]
        expected[i] = min(fits)[1:] if fits else (None, "allow")
    assert len(set(expected.values())) > 5
    assert {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()} == expected


def test_page_text(spark):
    page = ("<html><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>one\n two"
            "<script>var a='<p>';</script><br><p>three</article><footer>Foot</footer>")
    pages = spark.createDataFrame([(1, "http://h/1", page), (2, None, None), (3, "http://h/2", "<p>plain &lt;")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.extract_text(pages).collect()} == {1: "A & B\n\none two\n\nthree", 2: "", 3: "plain <"}


@pytest.mark.parametrize("count", [3, 24])
def test_only_text_of_most_pages_is_template(spark, count):
    # made-up pages of one host without an article
    pages = [f"<div>Our shop</div><h1>Title {i}</h1><p>First {i}</p><p>Second {i}</p><p>Write to us</p>" for i in range(count)]
    pages[1] = "<div>Our shop</div><h1>Title 1</h1><p>First 1</p><blockquote>Quote</blockquote><p>Last 1</p>"
    rows = [(i, f"http://h/{i}", p) for i, p in enumerate(pages)]
    # the same page under many addresses keeps its text
    rows += [(100 + i, f"http://copies/{i}", "<p>One</p><p>Two</p>") for i in range(count)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    expected = {i: f"Title {i}\n\nFirst {i}\n\nSecond {i}" for i in range(count)} | {100 + i: "One\n\nTwo" for i in range(count)}
    expected[1] = "Title 1\n\nFirst 1\n\nQuote\n\nLast 1"
    assert {r.page_id: r.text for r in wrappers.extract_text(frame).collect()} == expected


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='content-sidebar-wrap'><article><p>Text</p></article><div class='sidebar'>Side</div></div>", "Text"),
    ("<main><div class='content-sidebar-wrap'><article><p>Text</p></article></div></main>", "Text"),
    ("<article><header class='entry-header'><h1>Head</h1></header><p>Text</p></article>", "Head\n\nText"),
    ("<article><p>Text</p></article><div class='comments'><article><p>Reply</p></article></div>", "Text"),
    ("<div class='has-comments'><article><p>Text</p></article></div>", "Text"),
    ("<aside><article><p>Teaser</p></article></aside><p>Text</p>", "Text"),
    ("<article><h2 class='share-price'>Share price</h2><p>Text</p><section id='social-history'><p>Past</p></section></article>", "Share price\n\nText\n\nPast"),
    ("<article><section class='search-methods'><p>Methods</p></section><div class='share-buttons'>Share</div></article>", "Methods"),
    ("<div><p>Only text</p></div><div class='related'><article><p>Another page</p></article></div>", "Only text"),
    ("<article><p>One <span class='ad'>Buy <span>now</span></span>two</p><p>Three<span class=ad>Buy</p><p>Four</p></article>", "One two\n\nThree\n\nFour"),
    ("<div class='site-footer'>Foot</div><p>Text</p><div id='cookie-notice-bar'>Accept</div>", "Text"),
])
def test_names_of_containers_keep_articles(page, text):
    assert wrappers.main_text(page, ()) == text


def test_self_closed_drawings_hide_no_text():
    page = "<article><p>One <svg class='a/b' width=1 /> two</p><svg/><p>Three<svg viewBox='0 0 1 1'><title>Icon</title><path d='M0'/></svg></p></article>"
    assert wrappers.main_text(page, ()) == "One two\n\nThree"
    assert wrappers.main_text("<article><p>One</p><svg/><p>Two</p></article>", ()) == "One\n\nTwo"


@pytest.mark.parametrize(("leaf", "block_values"), [(neighbours.LEAF, neighbours.BLOCK_VALUES), (4, 3)])
def test_top_products(spark, monkeypatch, leaf, block_values):
    # small leaves split every ball, small blocks search for one query at a time
    monkeypatch.setattr(neighbours, "LEAF", leaf)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", block_values)
    rows = [(i, [_RANDOM.uniform(-1, 1) for _ in range(3)]) for i in range(150)] + [(200, None), (201, [float("nan")] * 3), (202, [None] * 3)]
    vectors = spark.createDataFrame(rows + [(300 + i, v) for i, v in rows[:20]], "vec_id long, embedding array<double>")
    table = {r.vec_id: np.floor(np.array(r.embedding) * 1024).astype(int) for r in vectors.where("vec_id < 200 OR vec_id >= 300").collect()}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.top_products(vectors, F.col("vec_id") % 100 == 0, 5).collect()}
    for q in (0, 100, 300):
        best = sorted((-int(table[q] @ v), i) for i, v in table.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
