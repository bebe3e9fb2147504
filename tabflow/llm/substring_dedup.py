"""Removal of long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes has an anchor: the ``GRAM`` bytes inside it with the
smallest hash, the first of them on ties.  Equal strings have equal anchors at
equal places, so only strings with equal anchors need comparing.  Consecutive
strings with one anchor form a stretch.  Stretches that occur whole more than
once are settled by counting; the texts of the others are gathered by anchor,
their suffixes sorted, and neighbours compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored
from tabflow.llm.suffixes import repeated_beginnings, sorted_suffixes

LENGTH = 400
GRAM = 128
#: Different stretches around one anchor that one task may sort.  Those of more
#: crowded anchors are compared string by string over all tasks.
CROWD = 5000
SORTED_AT_ONCE = 1 << 20
#: Anchors with more places than this are busy: the places of one stretch are spread over ``SHARES`` parts.
BUSY = 500
SHARES = 32
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n-1`` modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def stretches(data: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Per stretch: hash of the anchor, hash of all its bytes, first and last beginning."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    text = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    power, inverse = powers(BASE, len(data) + 1), powers(INVERSE, len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(text * power[:-1], dtype=np.uint64)])

    def digest(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))

    places = np.arange(len(data) - gram + 1)
    hashes = mixed((sums[gram:] - sums[:-gram]) * inverse[:len(places)])
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    anchor = (window_minimum(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    last = np.concatenate([first[1:] - 1, [len(anchor) - 1]])
    return hashes[anchor[first]].view(np.int64), digest(first, last + length).view(np.int64), first, last


def anchored(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Every text with its size, digest and stretches."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [(t.as_py() or "").encode() for t in part["text"]]
                found = [stretches(t, length, gram) for t in texts]
                offsets = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
                columns = [pa.array(np.concatenate([f[k] for f in found]), pa.int64()) for k in range(4)]
                rows = pa.StructArray.from_arrays(columns, ["anchor", "whole", "first", "last"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(texts, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.ListArray.from_arrays(offsets, rows)],
                    ["doc_id", "data", "n_bytes", "sha256", "stretches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, data binary, n_bytes long, sha256 string, "
                 "stretches array<struct<anchor: long, whole: long, first: long, last: long>>")


def sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Beginnings (``row``, ``first`` to ``last``) of strings that another piece repeats.

    ``pieces`` has ``anchor``, ``row``, ``first`` and ``data``; pieces of one anchor meet
    in one task, and several anchors are sorted together.
    """
    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        data = b"".join(r[3] for r in rows)
        stops = np.cumsum([len(r[3]) for r in rows])
        begins = np.concatenate([[0], stops[:-1]])
        order = sorted_suffixes(data, begins, stops - length + 1, stops)
        found = np.sort(repeated_beginnings(data, order, length))
        owner = np.searchsorted(begins, found, side="right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (np.diff(owner) != 0)
        head, tail = np.flatnonzero(new), np.flatnonzero(np.concatenate([new[1:], [True]])[:len(found)])
        shift = np.array([r[2] for r in rows])[owner] - begins[owner] if len(found) else found
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[1] for r in rows])[owner[head]]), pa.array((found + shift)[head]), pa.array((found + shift)[tail])],
            ["row", "first", "last"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SORTED_AT_ONCE and row[0] != held[-1][0]:
                    yield repeats(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield repeats(held)

    return (pieces.select("anchor", "row", "first", "data").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(sort, "row long, first long, last long"))


def compared_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """The same beginnings for crowded anchors, by counting equal strings over all tasks."""
    window = F.substring("data", F.col("i") + 1, F.lit(length))
    strings = pieces.select("row", "first", "data", F.explode(F.sequence(F.lit(0), F.length("data") - length)).alias("i")).select(
        "row", (F.col("first") + F.col("i")).alias("first"), F.xxhash64(window).alias("a"), F.xxhash64(F.lit(1), window).alias("b"))
    repeated = strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(repeated, ["a", "b"]).select("row", "first", F.col("first").alias("last"))


def removed(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``n_removed``, ``spans`` and the ``kept`` bytes, from ``data`` and beginnings ``found``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                spans, kept = [], []
                for data, found in zip(part["data"], part["found"]):
                    merged: list[list[int]] = []
                    for span in sorted((x["first"], x["last"] + length) for x in found.as_py()):
                        if merged and span[0] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], span[1])
                        else:
                            merged.append(list(span))
                    edges = [0, *(x for span in merged for x in span), None]
                    spans.append(merged)
                    kept.append(b"".join(data.as_py()[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())], ["row", "spans", "kept"])

    return texts.select("row", "data", "found").mapInArrow(cut, "row long, spans array<array<long>>, kept binary")


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string that also begins elsewhere.

    Texts are UTF-8 bytes, null counts as empty, and strings never cross documents.
    All occurrences go, in the same document too; a repeated row is an occurrence
    of its own.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans``
    (begin and end of each removed run), ``kept`` (the remaining bytes; null where
    nothing was removed) and ``sha256`` of the remaining bytes.
    """
    texts = stored(anchored(docs, length, gram).withColumn("row", F.monotonically_increasing_id()), "texts")
    parts = texts.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    shared = parts.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    # Stored first, as are the kinds below, so that the joins can split an anchor with very many places.
    shared = stored(shared.select("anchor", (F.col("low") != F.col("high")).alias("mixed"), (F.col("n") > BUSY).alias("busy")), "shared_anchors")
    likely = stored(parts.join(shared, "anchor"), "stretches")

    kinds = likely.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.max("busy").alias("busy"), F.min(F.struct("row", "first", "last")).alias("one"))
    kinds = stored(kinds, "stretch_kinds")
    repeated = kinds.where("n > 1").select("anchor", "whole", F.explode(F.sequence(F.lit(0), F.when(F.col("busy"), SHARES - 1).otherwise(0))).alias("part"))
    place = F.when(F.col("busy"), F.pmod(F.xxhash64("row", "first"), F.lit(SHARES))).otherwise(0).cast("int")
    settled = likely.withColumn("part", place).join(repeated, ["anchor", "whole", "part"]).select("row", "first", "last")
    open_kinds = kinds.where("mixed").select("anchor", "one.*")
    crowded = open_kinds.groupBy("anchor").agg(F.count("*").alias("n")).select("anchor", (F.col("n") > crowd).alias("crowded"))
    asked = (open_kinds.join(crowded, "anchor").groupBy("row")
             .agg(F.collect_list(F.struct("anchor", "first", "last", "crowded")).alias("asked")))
    pieces = stored(texts.select("row", "data").join(asked, "row").select("row", "data", F.explode("asked").alias("s")).select(
        "row", "s.anchor", "s.crowded", "s.first",
        F.substring("data", F.col("s.first").cast("int") + 1, (F.col("s.last") - F.col("s.first")).cast("int") + length).alias("data")), "pieces")
    found = settled.union(sorted_repeats(pieces.where("NOT crowded"), length)).union(compared_repeats(pieces.where("crowded"), length))
    found = stored(found.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("found")), "found")
    changed = removed(texts.select("row", "data").join(found, "row"), length)
    return texts.select("row", "doc_id", "n_bytes", "sha256").join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("spans", F.array().cast("array<array<bigint>>")).alias("spans"), "kept",
        F.coalesce(F.sha2("kept", 256), "sha256").alias("sha256"))
