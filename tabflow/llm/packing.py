"""Packing tokenised documents into fixed-size training sequences.

Documents longer than a window are first cut into full windows.  The pieces
that remain are placed by best-fit decreasing: longest first, each into the
open window with the least room that still holds it.  A segment tree over the
remaining capacities finds that window.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored
from tabflow.llm.token_counts import END, word_end_vocabulary

#: Words whose token ids a task remembers before it starts afresh.
CACHED_WORDS = 300_000
#: How the tokenizer file splits text into words.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Pieces packed together in one task; larger tables get more groups.
GROUP_PIECES = 50_000


def word_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """The token ids (unsigned 32-bit, little-endian) of a word without white space.

    ``tokenizer_json`` is the content of a ``tokenizers`` file for byte pairs in lower
    case with ``</w>`` at word ends.  Words of Latin-1 characters, which need no
    Unicode normalisation, take a path that is several times faster: the end of
    a word is written as byte 255, which no UTF-8 text holds, and the pairs merge
    in ``tiktoken``.  All other words go through ``tokenizers`` itself.
    """
    import regex
    import tiktoken

    pieces = word_end_vocabulary(tokenizer_json)
    ranks = {bytes(255 if s == END else s for s in piece): number for piece, number in pieces.items()}
    merge = tiktoken._tiktoken.CoreBPE(ranks, {}, "(?s).+").encode_single_piece
    parts, whole = regex.compile(PARTS), []

    def encode(word: bytes) -> bytes:
        text = word.decode()
        if max(text) > "\xff":
            if not whole:
                from tokenizers import Tokenizer

                whole.append(Tokenizer.from_str(tokenizer_json))
                whole[0].encode_special_tokens = True
            return np.array(whole[0].encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return array("I", [i for part in parts.findall(text.lower()) for i in merge(part.encode() + b"\xff")]).tobytes()

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, window: int, end_id: int) -> DataFrame:
    """The token ids of whole documents, cut into pieces of at most ``window`` ids.

    ``tokenizer_json`` is described at ``word_encoder``.  Each document ends with ``end_id``, so an empty or null
    text has one id.  Returns ``doc_id``, ``start`` (ids before the piece),
    ``length``, ``ids`` (unsigned 32-bit, little-endian) and ``doc_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value)
        end, known = np.array([end_id], "<u4").tobytes(), {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text.as_py() or "").encode().lower().split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = encode(word)
                ids = b"".join([known[w] for w in words]) + end
                pieces = [ids[i:i + 4 * window] for i in range(0, len(ids), 4 * window)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id.as_py()] * len(pieces), pa.int64()),
                    "start": pa.array(range(0, len(ids) // 4, window), pa.int64()),
                    "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    "ids": pa.array(pieces, pa.binary()),
                    "doc_tokens": pa.array([len(ids) // 4] * len(pieces), pa.int64())})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One output batch per few hundred documents instead of one each."""
        held, size = [], 0
        for small in cut(batches):
            held.append(small)
            size += small.nbytes
            if size > 4_000_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        joined, "doc_id long, start long, length long, ids binary, doc_tokens long")


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every piece, by best-fit decreasing."""
    leaves = 1 << window.bit_length()
    filled = [0] * (2 * leaves)  # per node: open windows whose remaining capacity lies below it
    room: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def add(capacity: int, change: int) -> None:
        node = leaves + capacity
        while node:
            filled[node] += change
            node >>= 1

    def tightest(least: int) -> int:
        """The smallest remaining capacity of at least ``least``, or -1."""
        node = leaves + least
        if filled[node]:
            return least
        while node > 1:
            if not node & 1 and filled[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if filled[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return -1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        capacity = tightest(length) if length < window else -1
        if capacity < 0:
            target, capacity, opened = opened, window, opened + 1
        else:
            target = room[capacity].pop()
            add(capacity, -1)
        sequence[piece], offset[piece] = target, window - capacity
        if left := capacity - length:
            room[left].append(target)
            add(left, 1)
    return sequence, offset


def packed(pieces: DataFrame, window: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed with little padding.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``window``) and may
    have more columns, all of which are kept; existing columns named
    ``sequence_id`` or ``offset`` are replaced.  Pieces are dealt to groups of
    about ``GROUP_PIECES`` by a hash that includes a row number, so no group grows
    with the table, however many pieces share a doc_id or have none.  Each group wastes at
    most a few windows.
    """
    # Stored with their numbers, so that a task that runs again deals them alike.
    numbered = stored(pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    pieces = numbered.drop("_piece")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop(columns="_group").sort_values(["doc_id", "start"], kind="stable")
        sequence, offset = best_fit(part["length"].to_numpy(), window)
        return part.assign(sequence_id=sequence * groups + key[0], offset=offset)

    dealt = numbered.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "_piece"), F.lit(groups))).drop("_piece")
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def packed_documents(docs: DataFrame, tokenizer_json: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents and place every piece in a sequence.

    The token ids stay where they were made: only their CRC-32 goes on.
    ``token_pieces`` returns the same pieces with their ids.
    """
    pieces = token_pieces(docs, tokenizer_json, window, end_id)
    return packed(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), window)
