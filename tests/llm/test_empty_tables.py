"""Corpus models without any document, and with nothing to learn from."""

from __future__ import annotations

import pytest

from tabflow.llm import language_id, lm_scoring, near_dedup, packing, quality, queries, substring_dedup, token_counts
from tests.llm.texts import documents


@pytest.mark.parametrize("job", [
    lambda docs, labels: quality.quality_scores(docs, labels, queries.LEARNABLE),
    lambda docs, labels: token_counts.token_counts(docs, [(97,)]),
    lambda docs, labels: substring_dedup.without_repeats(docs),
    lambda docs, labels: packing.packed_documents(docs, queries.tokenizer_json()),
    lambda docs, labels: near_dedup.near_duplicates(docs),
    lambda docs, labels: language_id.languages(docs, queries.LEARNABLE),
    lambda docs, labels: lm_scoring.scores(docs, queries.LM_HELD_OUT)],
    ids=["quality", "tokens", "substrings", "packing", "near", "language", "model"])
def test_no_documents_give_no_rows(spark, job):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert job(documents(spark, []), labels).count() == 0
