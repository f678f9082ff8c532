"""Filter audit, hard negatives and benchmark passages on a few made-up rows, compared with plain computations."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keystride.llm import filter_audit, hard_negatives, phrases

_RANDOM = random.Random(11)
_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _prose(words, letters="abcdeé"):
    return " ".join("".join(_RANDOM.choices(letters, k=_RANDOM.randint(1, 5))) for _ in range(words))


def test_filters_are_audited_in_every_order(spark):
    texts = [None, "", "", _prose(60), _prose(60), "LOUD " * 60, "LOUD " * 60, _prose(80) + " $", "a b " * 40, "x" * 4_000, _prose(5_000)]
    rows = [(i, t, [None, "", "s", "t"][i % 4]) for i, t in enumerate(texts * 3)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 33, 3)] + [(3, None, None), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, good int").repartition(3)
    labels_frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    known = {i: (q == 1, t == 1) for i, q, t in labels if q is not None}
    parts, seen = defaultdict(list), set()
    for i, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = {f for f, hit in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text), text in seen), strict=True) if hit}
        seen.add(text)
        parts[source or ""].append((failed, *known.get(i, (False, False))))
    expected, totals = {}, defaultdict(int)
    for part, left_at_first in parts.items():
        for order in permutations("ABCDE"):
            left = left_at_first
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                totals[part, f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[0] for d in left_at_first) - len(gone),
                    sum(d[0] == {f} for d in left_at_first), sum(d[1] for d in gone), sum(d[2] for d in gone)]
    for (part, order, step), row in expected.items():
        row.append(totals[part, order[step - 1]])
    got = filter_audit.audit_filters(docs, labels_frame).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == expected and len(got) == len(expected)
    assert filter_audit.audit_filters(docs.where("false"), labels_frame).count() == 0


def test_documents_without_an_id_are_audited(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (4, "a", "s"), (4, "a", "s"), (None, "b", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (2, 2)


def _clusters(count, width=4):
    centres = [[_RANDOM.uniform(-1, 1) for _ in range(width)] for _ in range(6)]
    return [[x + _RANDOM.gauss(0, 0.02) for x in _RANDOM.choice(centres)] for _ in range(count)]


@pytest.fixture
def small_nodes(monkeypatch):
    for name, value in (("SHARD", 150), ("LEAF", 8), ("CHILD", 2)):
        monkeypatch.setattr(hard_negatives, name, value)


def test_hard_negatives(spark, small_nodes, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 40)  # several blocks of anchors
    rows = [(i, v, i % 3) for i, v in enumerate(_clusters(400))]
    rows += [(500 + i, rows[7][1], i % 2) for i in range(60)]  # one vector many times
    odd = [(900, None, 1), (901, [float("nan")] * 4, 1), (902, [None] * 4, 1), (903, [1.0] * 4, None), (904, [], 1), (905, [0.5], 2)]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, question int").repartition(3)
    ids = np.array([r[0] for r in rows] + [904, 905])
    labels = np.array([r[2] for r in rows] + [1, 2])
    points = np.array([np.floor(np.array(r[1]) * 256) for r in rows] + [[0] * 4, [128, 0, 0, 0]]).astype(int)
    expected = []
    for a in np.flatnonzero(ids % 20 == 0):
        score = points @ points[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            expected += [(ids[a], ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(hard, 1)]
    got = hard_negatives.mine_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected
    assert hard_negatives.mine_negatives(frame.where("false"), F.lit(True)).count() == 0


def test_cover_tree_bounds_hold(small_nodes):
    points = (np.array(_clusters(300)) * 256).astype(int)
    questions = hard_negatives.Questions(np.arange(5), points[:5], np.zeros(5, int), 3, True)
    tree, depth = hard_negatives.CoverTree(points), 0
    level = [tree.root]
    while level:
        depth += 1
        for node in level:
            low, high = tree.bounds(questions, node)
            products = points[:5] @ points[node[2]].T
            assert (products >= low[:, None]).all() and (products <= high[:, None]).all()
        level = [child for node in level for child in tree.children(node)]
    assert depth > 3


ITEMS = [(1, _prose(30)), (2, _prose(12)), (10, "Only, Three words"), (11, "..."), (12, None), (None, _prose(11)), (13, "zz"), (14, _prose(3_000))]


def _contamination(text, items, window=10):
    low = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text, *[t for _, t in items])]
    words, *others = [_WORD.findall(t) for t in low]
    hit, names = set(), set()
    for (name, _), other in zip(items, others, strict=True):
        size = min(window, len(other))
        passages = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in passages:
                hit.update(range(i, i + size))
                names.add("" if name is None else str(name))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def test_benchmark_passages_are_found(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT", 4_000)
    monkeypatch.setattr(phrases, "STRETCH", 50)
    monkeypatch.setattr(phrases, "BLOCK", 900)
    monkeypatch.setattr(phrases, "CANDIDATES", 100)
    long_item = ITEMS[-1][1].split()
    texts = [None, "", "...", ITEMS[0][1], ITEMS[0][1].upper().replace(" ", "-\n"), " ".join(ITEMS[0][1].split()[:9]),
             _prose(50) + " " + " ".join(ITEMS[0][1].split()[3:20]) + "; " + ITEMS[1][1] + " only three WORDS " + ITEMS[5][1],
             "only three", "words", " ".join(long_item[990:1_100]) + " zz", "zz " * 5_000, _prose(6_000, "ab")]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, ITEMS[1][1], 1), (3, "zz", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted(map(repr, (tuple(r) for r in phrases.contamination(docs, items).collect())))
    plain = [(n, t or "") for n, t in ITEMS]
    assert got == sorted(repr((i, *_contamination(t or "", plain))) for i, t, _ in rows)
    assert phrases.contamination(docs.where("false"), items).count() == 0
    assert phrases.contamination(docs, items.where("false")).where("contaminated").count() == 0


def test_words_may_stand_a_few_places_off(spark):
    docs = spark.createDataFrame([(1, "one two new three four"), (2, "one two a b c three four")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    index = phrases.build_index(docs)
    assert phrases.find_items(index, items).count() == 0
    assert [(r["first"], r["last"]) for r in phrases.find_items(index, items, slack=1).collect()] == [(0, 4)]


def test_large_rows_of_the_phrase_index_are_written_and_read_few_at_a_time(spark):
    # invented words, each another one, so that nothing compresses
    docs = spark.range(5, numPartitions=1).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 600000), i -> hex(id * 600000 + i)), ' ')").alias("text"))
    index = phrases.build_index(docs)
    sizes = [g.num_rows for f in index.inputFiles() for part in [pq.ParquetFile(f.removeprefix("file://")).metadata]
             for g in map(part.row_group, range(part.num_row_groups))]
    assert sum(sizes) == 5 and max(sizes) <= 2
    assert index.select(F.sum(F.aggregate("sizes", F.lit(0), lambda a, b: a + b))).first()[0] == 5 * 600_000
