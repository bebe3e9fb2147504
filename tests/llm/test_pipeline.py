"""The pipeline keeps clean documents once and drops the planted rest."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import corpus, documents, sentence


def test_stages(spark, tmp_path):
    rng = random.Random(99)
    rows = [(i, t) for i, t in corpus(12) if i != 81]
    passage = sentence(rng, 30)
    rows += [(500, f"{passage} {sentence(rng, 10)}"), (501, rows[5][1]), (501, rows[5][1])]
    docs = documents(spark, rows)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, str(tmp_path))
        sizes.append([r.doc_id for r in docs.select("doc_id").collect()])
    texts = {(t or "").encode().lower() for _, t in rows}
    assert len(sizes[0]) == len(texts) and sizes[0].count(501) == 1 and 5 not in sizes[0]
    assert len(sizes[1]) < len(sizes[0]) and 500 in sizes[1]
    assert set(sizes[1]) - set(sizes[2]) == {500} and set(sizes[3]) == set(sizes[2])


def test_whole_run(spark, tmp_path):
    documents(spark, corpus(13)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 40
