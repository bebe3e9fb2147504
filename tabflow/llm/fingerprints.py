"""Document fingerprints that stay alike when a part of the text changes.

Every three bytes in a row are hashed into one of ``BUCKETS`` counters.  The
fingerprint holds for each counter in which quarter of all counters it lies, and
the length of the text on a logarithmic scale.  Two fingerprints are compared by
how many quarters their counters lie apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored

BUCKETS = 512
#: Lengths differ by this much at most, in eighths of a doubling.
LENGTH_GAP = 32
LENGTH_WEIGHT = 4
#: The four quarters held by each byte of a fingerprint.
QUARTERS = np.array([[b >> 6, b >> 4 & 3, b >> 2 & 3, b & 3] for b in range(256)], np.int8)

COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def fingerprint(text: str) -> str:
    """The digest in hexadecimal digits: first the length, then the quarters of the counters."""
    data = text.encode()
    symbols = np.frombuffer(data, np.uint8).astype(np.uint32)
    triplets = symbols[:-2] | symbols[1:-1] << 8 | symbols[2:] << 16
    mixed = triplets * np.uint32(2654435761)
    mixed = (mixed ^ mixed >> 15) * np.uint32(2246822507)
    counts = np.bincount(mixed >> 16 & BUCKETS - 1, minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > limits).sum(1).reshape(-1, 4)
    size = round(8 * math.log2(len(data) + 1))
    return bytes([min(size, 255), *(quarters @ [64, 16, 4, 1])]).hex()


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, 0 for the largest possible difference."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    gap = min(abs(int(a[0]) - int(b[0])), LENGTH_GAP) * LENGTH_WEIGHT
    apart = int(np.abs(QUARTERS[a[1:]] - QUARTERS[b[1:]]).sum())
    return 1 - (apart + gap) / (3 * BUCKETS + LENGTH_GAP * LENGTH_WEIGHT)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; null texts count as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py() or "") for text in batch["text"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, fingerprint string")


def _compared(doc_id: int | None, text: str, own: str, following: str, next_own: str) -> tuple:
    size = len(text) // 4
    edited = text[:len(text) - size] + following[:size]
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, next_own))


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])
_OPEN = _RESULT.append(pa.field("part", pa.int32())).append(pa.field("text", pa.string())).append(pa.field("first_text", pa.string()))


def _within_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next; the part's last row is passed on with the text of its first."""
    last = first = None
    for batch in batches:
        rows = []
        for doc_id, text, part in zip(*(batch[c] for c in ("doc_id", "text", "part"))):
            text = text.as_py() or ""
            own = fingerprint(text)
            if last is None:
                first = text
            else:
                rows.append((*_compared(*last[:3], text, own), None, None, None))
            last = doc_id.as_py(), text, own, part.as_py()
        yield _batch(rows, _OPEN)
    if last is not None:
        doc_id, text, own, part = last
        yield _batch([(doc_id, None, None, own, None, None, None, part, text, first)], _OPEN)


def _across_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([_compared(row["doc_id"], row["text"], row["fingerprint"], row["following"], fingerprint(row["following"]))
                      for row in batch.to_pylist()], _RESULT)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise an edited text, and how alike unrelated texts look.

    The edited text is the document with its last quarter of code points replaced by
    as many from the start of the next document by ``doc_id``; after the last comes
    the first.  Returns one row per input row with the columns of ``COMPARED``;
    ``near_next`` is the likeness to the next document itself.

    Null texts count as empty, and two empty texts are fully alike.  Null ids come
    first; rows with the same id are ordered by a hash of the text.  A single row is
    its own successor.  Columns other than ``doc_id`` and ``text`` are ignored.

    The texts are shuffled once, into ranges of ids.  Only each range's last row still
    lacks its successor then; these rows, one a range, are joined afterwards.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"),
                       F.monotonically_increasing_id().alias("row"))
    ordered = (rows.repartitionByRange("doc_id", "tie", "row").sortWithinPartitions("doc_id", "tie", "row")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    found = stored(ordered.mapInArrow(_within_part, f"{COMPARED}, part int, text string, first_text string"), "fingerprints")
    ends = found.where("part IS NOT NULL")
    # One number per range goes through this window, never a text.
    parts = ends.select("part", F.expr("coalesce(lead(part) OVER (ORDER BY part), min(part) OVER ())").alias("next_part"))
    starts = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    joined = ends.select("part", "doc_id", "text", "fingerprint").join(parts, "part").join(starts, "next_part")
    finished = joined.select("doc_id", "text", "fingerprint", "following").mapInArrow(_across_parts, COMPARED)
    return found.where("part IS NULL").select(finished.columns).unionByName(finished)
