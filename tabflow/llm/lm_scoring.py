"""Log-probabilities of documents under a language model of the corpus.

A word's probability depends on the words before it.  Runs of up to ``WORDS`` words
are counted over all texts that may be learnt from, and the counts of longer runs
are smoothed with the probability that the shorter ones give.  Below single words
lies the chance of a spelling under a byte n-gram trie, so that unseen words are
possible and cost what they look like.

Texts are read in blocks.  A block asks once for each of its different runs, and
every run has one place where the counts of all blocks are added up.  So a frequent
run costs its place no more than one entry from each block.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import lower_ascii, stored
from tabflow.llm.trie import Trie, build_trie

ORDER = 5
WORD = r"[^\x20\x09-\x0D]+"
START, STOP = 32, 10  # a space begins a word, a line feed ends it; neither occurs inside
SPELLED_AT_ONCE = 4 << 20
#: Words in the longest runs that are counted.
WORDS = 3
#: What the shorter run's probability weighs, in tokens, by the size of the run.
PRIOR = {2: 100.0, 3: 30.0}
BLOCK_TOKENS = 2 << 20
#: Tokens of the corpus per place where counts are added up, at most.
PLACE_TOKENS = 4 << 20
#: Bits of a hash that stand for a word.
KEY_BITS = 56
#: Runs of words have shorter keys: this many bits more than it takes to number the
#: corpus's tokens, so that about one run in 5,000 shares its key with another.
SPARE_BITS = 13
LEAST_RUN_BITS = 40
#: Rows that travel between texts and counts.  Size 0 is the block itself; the block
#: of the corpus's word table is -1.
PARCEL = pa.schema([("place", pa.int32()), ("block", pa.int64()), ("size", pa.int32()), ("n", pa.int64()),
                    ("keys", pa.binary()), ("counts", pa.binary()), ("spelling", pa.binary())])
PARCEL_SQL = "place int, block long, size int, n long, keys binary, counts binary, spelling binary"


def compressed(values: np.ndarray) -> bytes:
    """Eight-byte values, compressed one byte position after the other."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def expanded(data: bytes, n: int, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def parcels(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(PARCEL)], schema=PARCEL)


def dealt(block: int, size: int, keys: np.ndarray, counts: np.ndarray, places: int, spelling: np.ndarray | None = None,
          together: int = 0, bits: int = KEY_BITS) -> pa.RecordBatch:
    """Sorted ``keys`` of ``bits`` bits and what belongs to them, cut into one row for each place.

    Keys that differ only in their last ``together`` bits have the same place.
    """
    width = -(-(1 << bits - together) // places) << together
    cuts = [0, *np.searchsorted(keys, np.arange(1, places) * width).tolist(), len(keys)]
    return parcels([(place, block, size, b - a, compressed(np.diff(keys[a:b], prepend=0)), compressed(counts[a:b]),
                     None if spelling is None else compressed(spelling[a:b]))
                    for place, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])


def shortened(keys: np.ndarray, bits: int = KEY_BITS) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def word_runs(ids: np.ndarray, keys: np.ndarray, end: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, last positions and keys of all runs of 2 to ``WORDS`` words.

    ``ids`` are places in ``keys`` for the tokens of whole texts.  Each text closes
    with ``end``, which also stands before its first word; no run reaches further back.
    """
    own = keys.astype(np.uint64)[ids]
    run, live, inside = own, np.ones(len(ids), bool), np.roll(ids, 1) != end
    for size in range(2, WORDS + 1):
        run = np.roll(run, 1) * np.uint64(0x9E3779B97F4A7C15) + own
        run = (run ^ (run >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        run ^= run >> np.uint64(29)
        if size > 2:
            live = np.roll(live, 1) & inside
        at = np.flatnonzero(live)
        yield size, at, shortened(run[at], bits)


def asked(table: DataFrame, places: int, bits: int) -> DataFrame:
    """Blocks of ``table`` (doc_id, held_out, text) and the runs of words that they ask for."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers = TaskContext.get().partitionId(), count()

        def block(names: list, held: list[bool], texts: list[np.ndarray], known: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
            k = next(numbers)
            number, keys, sizes = part << 32 | k, shortened(word_keys(list(known))), np.array([len(t) for t in texts])
            # Words are numbered in the order of their keys, which come back with the counts.
            order = np.argsort(keys, kind="stable")
            numbered = np.empty(len(keys), np.uint32)
            numbered[order] = np.arange(len(keys))
            words, ids, end = keys[order], numbered[np.concatenate(texts)], int(numbered[known[b""]])
            content = pickle.dumps((names, held, sizes, np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T), end))
            yield parcels([((part + k) % places, number, 0, len(content), None, pa.compress(content, "zstd", asbytes=True), None)])
            yield dealt(number, 1, words, np.zeros(len(words), np.int64), places)
            learnt = np.repeat(~np.array(held), sizes)
            for size, at, runs in word_runs(ids, words, end, bits):
                runs, which = np.unique(runs, return_inverse=True)
                yield dealt(number, size, runs, np.bincount(which, learnt[at], len(runs)).astype(np.int64), places, bits=bits)

        def empty() -> tuple:
            return [], [], [], defaultdict(count().__next__)

        held_back, tokens = empty(), 0
        for batch in batches:
            for doc_id, held, text in zip(*(batch[c] for c in ("doc_id", "held_out", "text"))):
                names, flags, texts, known = held_back
                words = (text.as_py() or "").encode().lower().split()
                words.append(b"")
                names.append(doc_id.as_py())
                flags.append(held.as_py())
                texts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                tokens += len(words)
                if tokens >= BLOCK_TOKENS:
                    yield from block(*held_back)
                    held_back, tokens = empty(), 0
        if tokens:
            yield from block(*held_back)

    return table.select("doc_id", "held_out", "text").mapInArrow(ask, PARCEL_SQL)


def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts over all blocks, for every run that a block asked for at this place."""
    wanted: dict[int, list[tuple]] = defaultdict(list)
    table: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[2] == 0:
                yield parcels([row])
            else:
                (table if row[1] < 0 else wanted[row[2]]).append(row)
    for size, rows in wanted.items():
        keys = np.concatenate([np.cumsum(expanded(r[4], r[3])) for r in rows])
        spelling = None
        if size == 1:
            words = np.concatenate([np.cumsum(expanded(r[4], r[3])) for r in table])
            order = np.argsort(words)
            found = order[np.searchsorted(words, keys, sorter=order)]
            counts = np.concatenate([expanded(r[5], r[3]) for r in table])[found]
            spelling = np.concatenate([expanded(r[6], r[3], np.float64) for r in table])[found]
        else:
            runs, which = np.unique(keys, return_inverse=True)
            counts = np.bincount(which, np.concatenate([expanded(r[5], r[3]) for r in rows]), len(runs)).astype(np.int64)[which]
        stop = 0
        for place, block, _, n, asked_keys, *_ in rows:
            start, stop = stop, stop + n
            yield parcels([(place, block, size, n, asked_keys if size == 1 else None, compressed(counts[start:stop]),
                            None if spelling is None else compressed(spelling[start:stop]))])


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[int, list[np.ndarray]], list[np.ndarray], list[np.ndarray]]]:
    """Every block's content with the counts, by size, spellings and keys that came back for it."""
    content = None
    for batch in batches:
        for _, _, size, n, own, data, chances in zip(*(c.to_pylist() for c in batch.columns)):
            if size == 0:
                if content:
                    yield content, counts, spelling, keys
                content, counts, spelling, keys = pickle.loads(pa.decompress(data, n, "zstd", asbytes=True)), defaultdict(list), [], []
            else:
                if data:
                    counts[size].append(expanded(data, n))
                if chances:
                    spelling.append(expanded(chances, n, np.float64))
                if own:
                    keys.append(np.cumsum(expanded(own, n)))
    if content:
        yield content, counts, spelling, keys


def returned(parcels: DataFrame) -> DataFrame:
    return parcels.repartition("block").sortWithinPartitions("block", "size", "place")


def spelled(words: list[bytes]) -> np.ndarray:
    """The bytes of all words, each between START and STOP."""
    return np.frombuffer(b"".join([b" %b\n" % w for w in words]), np.uint8)


def endings(data: np.ndarray) -> np.ndarray:
    """For every spelled byte but START: it and the ORDER - 1 bytes before it, as one key.

    STOP stands for what lies before the word.  The key begins with a mixture of the
    two bytes before the last, so that all that can follow these two has one place.
    """
    at = np.arange(len(data))
    inside = at - np.maximum.accumulate(np.where(data == START, at, 0))
    runs = data.astype(np.int64)
    for back in range(1, ORDER):
        runs |= np.where(inside >= back, np.roll(data, back), STOP).astype(np.int64) << 8 * back
    return (((runs >> 8 & 0xFFFF) * 40503 & 0xFFFF) << 8 * ORDER | runs)[data != START]


def short_grams(words: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sorted runs of one and of two bytes in the spelled ``word`` column, and their counts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = np.zeros(1 << 8, np.int64), np.zeros(1 << 16, np.int64)
        for batch in batches:
            data = spelled(batch["word"].cast(pa.binary()).to_pylist())
            one += np.bincount(data, minlength=len(one))
            two += np.bincount((data[:-1].astype(np.int64) << 8 | data[1:])[data[1:] != START], minlength=len(two))
        for size, n in ((1, one), (2, two)):
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size)), pa.array(found), pa.array(n[found])], ["size", "gram", "n"])

    grams = (words.select("word").mapInArrow(tally, "size long, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))
             .toArrow().sort_by([("size", "ascending"), ("gram", "ascending")]))
    size, gram, n = (grams[c].to_numpy() for c in ("size", "gram", "n"))
    return [gram[size == k] for k in (1, 2)], [n[size == k] for k in (1, 2)]


def spelling_trie(short: tuple[list[np.ndarray], list[np.ndarray]], runs: np.ndarray, counts: np.ndarray) -> Trie:
    """The trie of all n-grams that tell what follows the two bytes that ``runs`` share.

    ``runs`` are different ``endings`` with their ``counts``.  Runs of one and two
    bytes are counted over all words; longer ones have all their counts here.
    Beginnings of runs, which the trie needs as paths, may be counted in part.
    """
    grams, totals = [*short[0]], [*short[1]]
    for size in range(3, ORDER + 1):
        found, n = [], []
        for skipped in range(ORDER - size + 1):
            whole = runs >> 8 * (skipped + size - 1) & 255 != STOP
            gram, which = np.unique(runs[whole] >> 8 * skipped & ((1 << 8 * size) - 1), return_inverse=True)
            found.append(gram)
            n.append(np.bincount(which, counts[whole], len(gram)).astype(np.int64))
        gram, which = np.unique(np.concatenate(found), return_inverse=True)
        most = np.zeros(len(gram), np.int64)
        np.maximum.at(most, which, np.concatenate(n))
        grams.append(gram)
        totals.append(most)
    return build_trie(grams, totals, START)


def word_table(counts: DataFrame, places: int) -> DataFrame:
    """Parcels of all words with ``seen`` and the log10 chance of their spelling.

    Only different words with ``seen`` above 0 are learnt from.  Each place builds and
    uses the part of the trie for its own pairs of bytes, so no task or driver holds all of it.
    """
    short = counts.sparkSession.sparkContext.broadcast(short_grams(counts.where("seen > 0")))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers = TaskContext.get().partitionId(), count()

        def block(words: list[bytes], seen: list[int]) -> Iterator[pa.RecordBatch]:
            k = next(numbers)
            content = pickle.dumps((words, seen))
            yield parcels([((part + k) % places, part << 32 | k, 0, len(content), None, pa.compress(content, "zstd", asbytes=True), None)])
            runs, which = np.unique(endings(spelled(words)), return_inverse=True)
            learnt = np.repeat(np.array(seen) > 0, [len(w) + 1 for w in words])
            yield dealt(part << 32 | k, 1, runs, np.bincount(which, learnt, len(runs)).astype(np.int64), places, together=8 * ORDER)

        words, seen, size = [], [], 0
        for batch in batches:
            words += batch["word"].cast(pa.binary()).to_pylist()
            seen += batch["seen"].to_pylist()
            size += batch["word"].nbytes
            if size > SPELLED_AT_ONCE:
                yield from block(words, seen)
                words, seen, size = [], [], 0
        if words:
            yield from block(words, seen)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2]:
                    rows.append(row)
                else:
                    yield parcels([row])
        if not rows:
            return
        runs, which = np.unique(np.concatenate([np.cumsum(expanded(r[4], r[3])) for r in rows]), return_inverse=True)
        n = np.bincount(which, np.concatenate([expanded(r[5], r[3]) for r in rows]), len(runs)).astype(np.int64)
        runs &= (1 << 8 * ORDER) - 1
        trie = spelling_trie(short.value, runs[n > 0], n[n > 0])
        data = np.stack([runs >> 8 * back & 255 for back in reversed(range(ORDER))], axis=1).astype(np.uint8)
        step = SPELLED_AT_ONCE // ORDER
        chance = np.concatenate([trie.log10(data[i:i + step].ravel())[ORDER - 1::ORDER] for i in range(0, len(data), step)])[which]
        stop = 0
        for place, number, size, n, *_ in rows:
            start, stop = stop, stop + n
            yield parcels([(place, number, size, n, None, None, compressed(chance[start:stop]))])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (words, seen), _, chances, _ in by_block(batches):
            chance = np.concatenate(chances)[np.unique(endings(spelled(words)), return_inverse=True)[1]]
            sizes = np.array([len(w) + 1 for w in words])
            chance, keys = np.add.reduceat(chance, np.cumsum(sizes) - sizes), shortened(word_keys(words))
            order = np.argsort(keys)
            yield dealt(-1, 1, keys[order], np.array(seen)[order], places, chance[order])

    asked = counts.select("word", "seen").mapInArrow(ask, PARCEL_SQL).repartitionById(places, F.col("place"))
    return returned(asked.mapInArrow(answer, PARCEL_SQL)).mapInArrow(spell, PARCEL_SQL)


def scores(docs: DataFrame, held_out: str = "false") -> DataFrame:
    """Whole texts scored by a model of the texts that are not ``held_out``.

    ``held_out`` is an SQL condition on the columns of ``docs``.  A-Z count as lower
    case; tokens are the runs between ASCII white space and one end per text,
    so null and empty texts have one token.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-0.1 smoothed word frequencies) and
    ``score`` (the model's log10 probability of the text).
    """
    spark = docs.sparkSession
    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "text")
    tokens = F.array_append(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0)), "")
    counts = stored(table.select("held_out", F.explode(tokens).alias("word")).groupBy("word").agg(
        F.count("*").alias("tokens"), F.count_if(~F.col("held_out")).alias("seen")), "word_counts")
    size = counts.agg(F.sum("tokens").alias("tokens"), F.sum("seen").alias("seen"), F.count_if(F.col("seen") > 0).alias("types"),
                      F.count_if(F.col("seen") == 1).alias("once")).first().asDict()
    size = {k: v or 0 for k, v in size.items()}
    train, fresh = size["seen"], (size["once"] + 1) / (size["seen"] + 2) if size["seen"] else 1.0
    base = math.log10(train + 0.1 * (size["types"] + 1))
    places = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size["tokens"] // PLACE_TOKENS))
    bits = min(max(size["tokens"].bit_length() + SPARE_BITS, LEAST_RUN_BITS), 62)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(content: tuple, counts: dict[int, list[np.ndarray]], spelling: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
            names, held, sizes, planes, end = content
            ids = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
            seen, chance = np.concatenate(counts[1]), np.concatenate(spelling)
            # Logarithms throughout: the chance of a very long unseen word is too small for a float.
            chance = np.where(seen > 0, np.log10((1 - fresh) * np.maximum(seen, 1) / max(train, 1) + fresh * 10 ** chance),
                              math.log10(fresh) + chance)[ids]
            before = seen[ids]
            for size, at, runs in word_runs(ids, np.concatenate(keys), end, bits):
                if len(at):
                    n = np.concatenate(counts[size])[np.unique(runs, return_inverse=True)[1]]
                    shorter, prior = chance[at], PRIOR[size]
                    chance[at] = np.where(n > 0, np.log10(n + prior * 10 ** shorter), math.log10(prior) + shorter) - np.log10(
                        np.roll(before, 1)[at] + prior)
                    before = np.zeros(len(ids))
                    before[at] = n
            begins = np.cumsum(sizes) - sizes
            known, plain, whole = (np.add.reduceat(x, begins) for x in ((seen > 0).astype(np.int64)[ids], (np.log10(seen + 0.1) - base)[ids], chance))
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(held, pa.bool_()), pa.array(sizes), pa.array(known), pa.array(np.full(len(sizes), train)),
                 pa.array(plain), pa.array(whole)], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        for block in by_block(batches):
            yield scored(*block)

    met = asked(table, places, bits).union(word_table(counts, places)).repartitionById(places, F.col("place"))
    return returned(met.mapInArrow(answered, PARCEL_SQL)).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
