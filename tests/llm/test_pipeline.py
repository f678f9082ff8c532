"""The pipeline from raw documents to token ids, end to end on made-up documents of one source."""

import os
import random
import uuid

import corpus_pipeline

_RANDOM = random.Random(2)


def test_pipeline_keeps_one_good_document_of_each_text(spark):
    words = ["".join(_RANDOM.choices("abcdeghilnorstu", k=_RANDOM.randint(2, 8))) for _ in range(900)]
    good = {i: " ".join(_RANDOM.choices(words, k=150)) for i in range(120)}
    bad = {1_000 + i: "!!! ### " * _RANDOM.randint(20, 40) for i in range(120)}
    near = good[3].split()
    near[70] = "changed"
    copies = {2_000: good[5], 2_001: good[5].upper(), 2_002: " ".join(near)}
    base = os.path.join(spark.conf.get("spark.keystride.work.dir"), "pipeline-" + uuid.uuid4().hex[:8])
    rows = [(i, t, "en", "web", len(t), 1) for i, t in (good | bad | copies).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, _id int")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1_000), 0) for i in good | bad], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    # the highest id of equal texts stays, and the lowest of near copies
    expected = {i: t for i, t in good.items() if i != 5} | {2_001: copies[2_001]}
    assert result.keys() == expected.keys()
    assert all(r.token_ids and r.decoded == expected[i] for i, r in result.items())
