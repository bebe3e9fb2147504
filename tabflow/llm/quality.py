"""A quality classifier: boosted trees over document statistics.

Histogram gradient boosting is trained in numpy on a bounded sample of labelled
documents.  The trees are complete binary trees in flat arrays, so a batch of
documents walks down all of them with array operations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import row_key, stored

#: Labelled documents that training may use, taken by a hash of their ids.
MAX_LABELLED = 40_000
BINS = 64
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~"))
ENDINGS = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
LETTERS = np.array([chr(c).isalpha() or c > 127 for c in range(256)])


def statistics(text: str | None) -> list[float]:
    """Numbers that describe the whole text: sizes, characters, repetition."""
    data = (text or "").encode()
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n, common = max(len(words), 1), Counter(words).most_common(3)
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    share = counts[counts > 0] / size
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), len(words) / max(len(lines), 1),
        lengths.mean(), lengths.std(), lengths.max(),
        counts[LETTERS].sum() / size, counts[65:91].sum() / size, counts[48:58].sum() / size,
        counts[SYMBOLS].sum() / size, counts[ENDINGS].sum() / size, counts[33] / size, counts[124] / size,
        (counts[32] + counts[9:14].sum()) / size, float(-(share * np.log2(share)).sum()),
        len(set(words)) / n, (common[0][1] / n if common else 0.0), sum(c for _, c in common) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / max(len(lines), 1),
        sum(map(bytes.isupper, words)) / n, sum(map(bytes.istitle, words)) / n,
        len(re.findall(rb"[^\w\s\x80-\xff]{2,}", data)) / n,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, row ``key`` and ``statistics``, one row per input row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([statistics(text.as_py()) for text in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], rows], ["doc_id", "key", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), row_key(F.col("doc_id"), F.col("text")).alias("key"), "text").mapInArrow(
        compute, "doc_id long, key struct<a: long, b: long>, statistics array<double>")


class Trees(NamedTuple):
    """``feature`` and ``threshold``: trees x inner nodes; ``value``: trees x leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        if not len(self.feature):
            return np.full(len(rows), 1 / (1 + np.exp(-self.base)))
        tree, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(self.value.shape[1]))):
            node = 2 * node + 1 + (rows[at, self.feature[tree, node]] > self.threshold[tree, node])
        raw = self.base + self.value[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-raw))


def boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 200, depth: int = 4, rate: float = 0.08,
                  ridge: float = 5.0, least: int = 20) -> Trees:
    """Fit log-loss boosting on per-feature histograms.

    With one class only, or no rows, the model is that class's smoothed share.
    """
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(mean / (1 - mean))), 2 ** depth - 1
    feature, threshold, value = [], [], []
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    raw = np.full(len(rows), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = labels - p, p * (1 - p)
        f, t, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            best, place = np.full(nodes, 1e-6), node - first
            for k, column in enumerate(binned):
                cell = place * BINS + column
                g, h, n = (np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (gradient, weight, None))
                gain = (g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                        - g[:, -1:] ** 2 / (h[:, -1:] + ridge))
                gain[(n < least) | (n[:, -1:] - n < least)] = 0
                at = gain[:, :len(edges[k])].argmax(axis=1) if len(edges[k]) else np.zeros(nodes, np.int64)
                for i in np.flatnonzero(gain[np.arange(nodes), at] > best) if len(edges[k]) else ():
                    best[i], f[first + i], t[first + i] = gain[i, at[i]], k, edges[k][at[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), f[node]] > t[node])
        leaf = node - inner
        v = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        raw += v[leaf]
        feature.append(f), threshold.append(t), value.append(v)
    return Trees(base, np.array(feature), np.array(threshold), np.array(value))


def quality_scores(docs: DataFrame, labels: DataFrame, learnable: str | None = None) -> DataFrame:
    """``doc_id``, row ``key`` and ``score``, the probability of quality label 1, per document.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null are ignored, and of
    contradicting labels the lower one holds.  ``learnable`` is an SQL condition
    on ``doc_id`` that labelled rows must meet.  At most about ``MAX_LABELLED`` of them
    are used.  Null and empty texts get a score like any other, and without
    labels every document gets 0.5.  Each text is read once, into a narrow
    table of statistics that serves training and scoring.
    """
    table = stored(document_statistics(docs), "statistics")
    marked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(learnable or "true")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sample = (table.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
              .select("statistics", "quality").toArrow())
    rows = np.array(sample["statistics"].to_pylist(), np.float64).reshape(len(sample), len(statistics("")))
    shared = docs.sparkSession.sparkContext.broadcast(boosted_trees(rows, sample["quality"].to_numpy().astype(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*shared.value)
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                values = np.array(part["statistics"].to_pylist(), np.float64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["key"], pa.array(trees.score(values))], ["doc_id", "key", "score"])

    return table.mapInArrow(score, "doc_id long, key struct<a: long, b: long>, score double")
