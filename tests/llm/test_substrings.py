"""Removal of repeated strings, and the suffix order behind it."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tabflow.llm.substring_dedup import without_repeats
from tabflow.llm.suffixes import sorted_suffixes
from tests.llm.texts import corpus, documents


def brute_kept(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(t, gone) if not g), sum(gone)


@pytest.mark.parametrize("length,gram,crowd", [(400, 128, 5000), (60, 20, 5000), (60, 20, 1), (400, 128, 0)])
def test_matches_brute_force(spark, length, gram, crowd):
    rows = corpus(3)
    texts = [(t or "").encode() for _, t in rows]
    got = without_repeats(documents(spark, rows), length, gram, crowd).collect()
    expected = Counter((i, len(t), hashlib.sha256(kept).hexdigest(), gone)
                       for (i, _), t, (kept, gone) in zip(rows, texts, brute_kept(texts, length)))
    assert Counter((r.doc_id, r.n_bytes, r.sha256, sum(b - a for a, b in r.spans)) for r in got) == expected
    assert any(r.spans for r in got)


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_suffixes_are_in_order(seed):
    rng = random.Random(seed)
    parts = [bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(12, 60))) for _ in range(9)]
    stops = np.cumsum([len(p) for p in parts])
    begins = np.concatenate([[0], stops[:-1]])
    order = sorted_suffixes(b"".join(parts), begins, stops - 9, stops)
    assert len(order) == sum(len(p) - 9 for p in parts) == len(set(order.tolist()))
    keys = [b"".join(parts)[i:i + 10] for i in order]
    assert keys == sorted(keys)
