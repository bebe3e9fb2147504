"""Language identification with averaged hashed subword embeddings.

A text's overlapping runs of two to four bytes are hashed to embedding rows;
their average goes through a linear softmax.  Stochastic gradient descent in
numpy trains both on a bounded sample.  After training, embeddings and softmax
fold into one table of scores per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents per language that training uses on average, chosen by a hash.
SAMPLE_PER_LANGUAGE = 1200
BUCKETS = 1 << 15
WIDTH = 16
#: Letters (A-Z lowered) and all non-ASCII bytes stay; anything else is a gap.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def subword_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs in the whole text."""
    data = FOLD[np.frombuffer(b" " + (text or "").encode() + b" ", np.uint8)]
    total, rolled = np.zeros(BUCKETS, np.int64), data
    for order in (2, 3, 4):
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ data[order - 1:]
        if len(rolled):
            total += np.bincount((rolled * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)
    return total


class LanguageModel(NamedTuple):
    """``scores``: buckets x languages; confidences below ``floor`` are rejected."""

    languages: list[str]
    scores: np.ndarray
    scale: float
    floor: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        raw = self.scale * (counts @ self.scores) / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        raw = np.exp(raw - raw.max(axis=-1, keepdims=True))
        return raw / raw.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8, rate: float = 0.5,
          keep: float = 0.99, seed: int = 5) -> LanguageModel:
    """Fit on (buckets, counts) rows; a fifth of them calibrates the confidences.

    The softmax scale minimises log loss on the calibration part, and the
    rejection floor accepts the share ``keep`` of its rightly labelled rows.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    table, head = rng.normal(0, 0.1, (BUCKETS, WIDTH)), np.zeros((WIDTH, len(languages)))
    order = rng.permutation(len(rows))
    fitted = order[len(rows) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            buckets, counts = rows[i]
            weight = counts / max(counts.sum(), 1)
            hidden = weight @ table[buckets]
            p = np.exp(hidden @ head - (hidden @ head).max())
            slope = p / p.sum()
            slope[target[i]] -= 1
            change = np.outer(weight, head @ slope)
            head -= step * np.outer(hidden, slope)
            table[buckets] -= step * len(buckets) ** 0.5 * change
    model = LanguageModel(languages, (table @ head).astype(np.float32), 1.0, 0.0)
    checked = order[:len(rows) // 5]
    if not len(checked):
        return model
    dense = np.zeros((len(checked), len(languages)))
    for k, i in enumerate(checked):
        dense[k] = rows[i][1] @ model.scores[rows[i][0]] / max(rows[i][1].sum(), 1)

    def chances(scale: float) -> np.ndarray:
        raw = np.exp(scale * (dense - dense.max(axis=1, keepdims=True)))
        return raw / raw.sum(axis=1, keepdims=True)

    at = np.arange(len(checked)), target[checked]
    scale = min(2.0 ** np.arange(-3, 5), key=lambda s: -np.log(chances(s)[at] + 1e-6).mean())
    right = chances(scale).argmax(axis=1) == target[checked]
    sure = chances(scale).max(axis=1)[right]
    return model._replace(scale=float(scale), floor=float(np.quantile(sure, 1 - keep)) if len(sure) else 0.0)


def training_rows(docs: DataFrame, learnable: str) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[str]]:
    """A hash sample of the documents that may be learnt from, as bucket counts.

    Only buckets reach the driver, so a very long text takes no more room than
    a few hundred kilobytes.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).where(learnable)
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / F.lit(2.0 ** 53)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense = [subword_counts(text.as_py()) for text in batch["text"]]
            used = [np.flatnonzero(row) for row in dense]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([u.astype("<u2").tobytes() for u in used], pa.binary()),
                 pa.array([row[u].astype("<u4").tobytes() for row, u in zip(dense, used)], pa.binary())],
                ["lang", "buckets", "counts"])

    sample = (known.where(place < share[F.col("lang")]).select("lang", "text")
              .mapInArrow(count, "lang string, buckets binary, counts binary").toArrow().sort_by("buckets").to_pylist())
    return ([(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["counts"], "<u4")) for r in sample],
            [r["lang"] for r in sample])


def languages(docs: DataFrame, learnable: str = "true") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every document.

    Learns from ``text`` and ``lang`` of rows that meet the SQL condition
    ``learnable``.  A text that is null or has no letter gets ``und`` with score
    1.  Every other text gets the likeliest language; ``accepted`` is false where
    its calibrated confidence is too low to rely on.  Without anything to learn
    from, all documents get ``und`` with score 0.
    """
    rows, labels = training_rows(docs, learnable)
    model = train(rows, labels) if labels else LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = LanguageModel(*shared.value)
        for batch in batches:
            names, scores, accepted = [], [], []
            for text, lettered in zip(batch["text"], batch["lettered"]):
                if not lettered.as_py() or not fitted.languages:
                    names.append("und"), scores.append(0.0 if lettered.as_py() else 1.0), accepted.append(False)
                    continue
                chances = fitted.probabilities(subword_counts(text.as_py()))
                best = int(chances.argmax())
                names.append(fitted.languages[best]), scores.append(float(chances[best]))
                accepted.append(scores[-1] >= fitted.floor)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")
