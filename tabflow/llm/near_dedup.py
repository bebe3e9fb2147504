"""Near-duplicate groups from SimHash fingerprints and covering hash tables.

Each of the 64 bit positions gets one of 31 non-zero five-bit codes.  For each
non-zero five-bit vector, a table keeps the positions whose code has an odd
overlap with it.  Four differing positions span at most four dimensions, so
some vector is orthogonal to all their codes, and in its table the two
fingerprints are equal.  With radius r the same holds for codes of r + 1 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import row_key, stored
from tabflow.llm.components import connected_components

BLOCK = 1 << 15  # shingles whose bits are counted at once
CROWD = 20_000  # fingerprints that one task may compare with each other


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits; any two values at most ``radius`` bits apart agree under one."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & vector).bit_count() % 2)
            for vector in range(1, 2 ** (radius + 1))]


def simhash(text: str | None, width: int) -> int:
    """The fingerprint of a whole text over shingles of ``width`` words, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - width + 1, 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(data[a:b], 42) for a, b in zip(first[at:at + BLOCK], last[at:at + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, row ``key`` and the signed 64-bit ``fingerprint`` of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py(), width) for text in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(values)], ["doc_id", "key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), row_key(F.col("doc_id"), F.col("text")).alias("key"), "text").mapInArrow(
        compute, "doc_id long, key struct<a: long, b: long>, fingerprint long")


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect whatever all such links would connect.

    A value that has been reached is never compared with others reached before
    it, so a crowd of near copies costs little more than its size.
    """
    links, rest = [], np.unique(values)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count(rest ^ value) <= radius
            links += [(value, other) for other in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def narrower(mask: int, radius: int) -> list[int]:
    """Masks with more bits than ``mask``; values that agree under it and are at most ``radius`` bits apart agree under one."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[k::radius + 1]) for k in range(radius + 1)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def buckets(distinct: DataFrame, radius: int, crowd: int = CROWD) -> DataFrame:
    """``mask``, ``masked`` and ``fingerprint``: any two at most ``radius`` bits apart share a mask and masked value.

    Where more than ``crowd`` fingerprints do, they are divided under narrower masks,
    until at most ``radius`` bits are free.
    """
    def under(table: DataFrame, masks: Column) -> DataFrame:
        return table.select("fingerprint", F.explode(masks).alias("mask")).select(
            "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"), "fingerprint")

    keys, done = under(distinct, F.array(*[F.lit(signed(m)).cast("long") for m in covering_masks(radius)])), []
    while True:
        crowds = stored(keys.groupBy("mask", "masked").agg(F.count("*").alias("n")).where(F.col("n") > crowd).drop("n"), "crowds")
        masks = [r.mask for r in crowds.select("mask").distinct().collect()]
        masks = [m for m in masks if 64 - (m % (1 << 64)).bit_count() > radius]
        if not masks:
            break
        crowds = crowds.where(F.col("mask").isin(masks))
        done.append(keys.join(crowds, ["mask", "masked"], "left_anti"))
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(m).cast("long"), F.array(*[F.lit(signed(f)).cast("long") for f in narrower(m % (1 << 64), radius)]))])
        keys = stored(under(keys.join(crowds, ["mask", "masked"], "left_semi"), finer[F.col("mask")]).distinct(), "divided")
    for part in done:
        keys = keys.union(part)
    return keys


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints at most ``radius`` bits apart, enough to connect all such pairs.

    Every mask's equal masked values meet in one sorted run.  Only distinct
    fingerprints take part: eight bytes each, however many documents share one.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_run: list[np.ndarray] = []

        def pairs(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Links of sorted rows (mask, masked, fingerprint)."""
            cuts = np.flatnonzero((run[1:, :2] != run[:-1, :2]).any(axis=1)) + 1
            begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(run)]])
            values = run[:, 2].view(np.uint64)
            two = begin[end - begin == 2]
            two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
            more = [x for a, b in zip(begin[end - begin > 2], end[end - begin > 2]) for x in spanning_links(values[a:b], radius)]
            rest = np.array(more, np.uint64).reshape(-1, 2)
            return np.concatenate([values[two], rest[:, 0]]), np.concatenate([values[two + 1], rest[:, 1]])

        def batch_of(run: np.ndarray) -> pa.RecordBatch:
            a, b = pairs(run)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns], axis=1)
            if not len(rows):
                continue
            ended = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            if open_run and (open_run[0][0, :2] != rows[-1, :2]).any():
                cut = ended[-1] + 1 if len(ended) else 0
                yield batch_of(np.concatenate([*open_run, rows[:cut]]))
                open_run = [rows[cut:]]
            elif not open_run and len(ended):
                yield batch_of(rows[:ended[-1] + 1])
                open_run = [rows[ended[-1] + 1:]]
            else:
                open_run.append(rows)
        if open_run:
            yield batch_of(np.concatenate(open_run))

    return (buckets(distinct, radius).repartition("mask", "masked").sortWithinPartitions("mask", "masked", "fingerprint")
            .mapInArrow(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``, ``kept`` and row ``key``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id that links reach, and one row of
    that id is ``kept``.  Null, empty and white-space texts have fingerprint zero
    and are linked like any other.  Rows without a doc_id are named and kept only
    if all of their component are.  Other columns of ``docs`` are ignored.
    """
    table = stored(fingerprints(docs, width).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    distinct = stored(table.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    placed = stored(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    # Stored first, so that the join can split a component with very many fingerprints.
    keeps = stored(placed.groupBy("root").agg(F.min("first").alias("keep")), "component_keeps")
    named = stored(placed.join(keeps, "root").select("fingerprint", "keep"), "components")
    return table.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("keep.doc_id").alias("component_id"),
        (F.col("row") == F.col("keep.row")).alias("kept"), "key")
