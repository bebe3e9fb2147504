"""Greedy word-piece lengths of documents from a longest-match automaton.

The vocabulary becomes a trie.  Every node holds a failure link and the number
of pieces that leave the automaton when it follows that link, so a word is
counted in one pass over its bytes, without going back and without building
the pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 256  # the symbol after a word's last byte
CACHED_WORDS = 200_000


class Automaton(NamedTuple):
    """``child`` maps ``node * 512 + symbol`` to a node; node 0 is the root."""

    child: dict[int, int]
    fail: list[int]
    popped: list[int]

    def pieces(self, word: bytes) -> int:
        """Pieces of the greedy longest-match split; -1 if no split exists."""
        child, fail, popped = self
        node = count = 0
        for symbol in (*word, END):
            while (below := child.get(node * 512 + symbol)) is None:
                if node == 0 or fail[node] < 0:
                    return -1
                count += popped[node]
                node = fail[node]
            node = below
        while node:
            if fail[node] < 0:
                return -1
            count += popped[node]
            node = fail[node]
        return count


def automaton(vocabulary: Iterable[tuple[int, ...]]) -> Automaton:
    """Build the automaton for pieces given as tuples of symbols.

    The piece ``(END,)``, if given, costs nothing: any piece may then end a word.
    """
    child: dict[int, int] = {}
    parents, symbols, whole = [0], [0], {0}
    levels: list[list[int]] = [[]]
    for piece in vocabulary:
        node = 0
        for depth, symbol in enumerate(piece):
            key = node * 512 + symbol
            if key not in child:
                child[key] = len(parents)
                parents.append(node)
                symbols.append(symbol)
                if depth == len(levels) - 1:
                    levels.append([])
                levels[depth].append(child[key])
            node = child[key]
        whole.add(node)
    fail, popped = [-1] * len(parents), [0] * len(parents)
    for node in (n for level in levels for n in level):
        if node in whole:
            fail[node], popped[node] = 0, 1
            continue
        back, count = fail[parents[node]], popped[parents[node]]
        while back >= 0 and (below := child.get(back * 512 + symbols[node])) is None:
            count += popped[back]
            back = fail[back]
        if back >= 0:
            fail[node], popped[node] = below, count
    if END in child:
        popped[child[END]] = 0
    return Automaton(child, fail, popped)


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_end_vocabulary(tokenizer_json: str, suffix: str = "</w>") -> dict[tuple[int, ...], int]:
    """Pieces of a byte-level vocabulary that marks word ends with ``suffix``, and their ids."""
    letters, model = byte_letters(), json.loads(tokenizer_json)["model"]["vocab"]
    pieces = {}
    for piece, number in model.items():
        stem = piece.removesuffix(suffix)
        if stem and all(c in letters for c in stem):
            pieces[(*(letters[c] for c in stem), *([END] if piece != stem else []))] = number
    return pieces


def token_counts(docs: DataFrame, vocabulary: Iterable[tuple[int, ...]]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every document.

    Words are separated by ASCII white space, with A-Z in lower case.  A word
    that the vocabulary cannot spell counts as one token and as unknown.  Null
    and empty texts have no words.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton([(END,), *vocabulary]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, known = Automaton(*shared.value), {}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().lower().split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = machine.pieces(word)
                sizes = [known[word] for word in words]
                unknown = sizes.count(-1)
                rows.append((len(words), sum(sizes) + 2 * unknown, unknown))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], [])))],
                ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_unknown long")
