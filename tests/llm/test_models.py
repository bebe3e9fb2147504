"""Fingerprints, packing, token counts and trained models."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm import language_id, lm_scoring, near_dedup, packing, quality, queries, token_counts
from tabflow.llm.components import connected_components
from tabflow.llm.trie import Pointers, Trie
from tests.llm.texts import corpus, documents


def brute_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("radius", [1, 4, 12])
def test_near_duplicates_match_brute_force(spark, radius):
    masks = near_dedup.covering_masks(4)
    rng = random.Random(4)
    assert all(any(not mask & changed for mask in masks)
               for changed in (sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(3000)))
    rows = corpus(4)
    got = near_dedup.near_duplicates(documents(spark, rows), 4, radius if radius < 12 else 7).collect()
    radius = radius if radius < 12 else 7
    prints = [brute_fingerprint(t) for _, t in rows]
    roots = components(set(prints), lambda a, b: (a ^ b).bit_count() <= radius)
    smallest = defaultdict(list)
    for (i, _), p in zip(rows, prints):
        smallest[roots[p]].append(i)
    expected = Counter((i, f"{p:016x}", min((x for x in smallest[roots[p]] if x is not None), default=None)) for (i, _), p in zip(rows, prints))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == expected
    assert sum(r.kept for r in got) == len(smallest)
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_crowded_links_connect_everything():
    rng = random.Random(1)
    values = np.array([rng.getrandbits(64)] * 300, np.uint64)
    values ^= np.array([sum(1 << b for b in rng.sample(range(12), 4)) for _ in values], np.uint64)
    links = near_dedup.spanning_links(values, 4)
    distinct = [int(v) for v in np.unique(values)]
    expected = components(distinct, lambda a, b: (a ^ b).bit_count() <= 4)
    pairs = {(int(a), int(b)) for a, b in links} | {(int(b), int(a)) for a, b in links}
    assert components(distinct, lambda a, b: (a, b) in pairs) == expected and len(links) < len(distinct)


def test_pieces_hold_every_token_once(spark):
    rows, end = corpus(5), 1
    json = queries.tokenizer_json()
    tokenizer = Tokenizer.from_str(json)
    tokenizer.encode_special_tokens = True
    window = 256
    expected = Counter()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        for at in range(0, len(ids), window):
            part = np.array(ids[at:at + window], "<u4")
            expected[i, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    got = packing.packed_documents(documents(spark, rows), json, window, end).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == expected
    placed = defaultdict(list)
    for r in got:
        placed[r.sequence_id].append((r.offset, r.length))
    for spans in placed.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(n for _, n in spans) <= window
    assert len(placed) <= 1.03 * sum(r.length for r in got) / window + 1
    assert packing.packed_documents(documents(spark, []), json).count() == 0


def test_word_encoder_equals_the_tokenizer():
    encode, tokenizer = packing.word_encoder(queries.tokenizer_json()), Tokenizer.from_str(queries.tokenizer_json())
    tokenizer.encode_special_tokens = True
    rng = random.Random(3)
    letters = [*map(chr, range(33, 127)), *map(chr, range(161, 256)), *"ΣσςİıŁ中文ｆ́̈٣½Ⅳ<|endoftext|>'s'll"]
    for _ in range(20_000):
        word = "".join(rng.choices(letters, k=rng.randint(1, 9)))
        assert np.frombuffer(encode(word.encode()), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_best_fit_decreasing_matches_a_plain_search():
    lengths = np.array(random.Random(6).choices(range(1, 65), k=500))
    windows = []
    for n in sorted(lengths.tolist(), reverse=True):
        fitting = [w for w in windows if w[0] >= n]
        if fitting:
            min(fitting)[0] -= n
        else:
            windows.append([64 - n])
    sequence, _ = packing.best_fit(lengths, 64)
    assert sequence.max() + 1 == len(windows)


def greedy(word, pieces):
    count, at = 0, 0
    while at < len(word):
        size = max((n for n in range(1, len(word) - at + 1) if word[at:at + n] in pieces), default=0)
        if not size:
            return -1
        count, at = count + (word[at:at + size] != (token_counts.END,)), at + size
    return count


def test_token_counts_match_greedy_search(spark):
    vocabulary = token_counts.word_end_vocabulary(queries.tokenizer_json())
    pieces, machine = {(token_counts.END,), *vocabulary}, token_counts.automaton(vocabulary)
    rows = corpus(7)
    got = Counter(tuple(r) for r in token_counts.token_counts(documents(spark, rows), vocabulary).collect())
    expected = Counter()
    for i, text in rows:
        words = (text or "").encode().lower().split()
        expected[i, len(words), sum(greedy((*w, token_counts.END), pieces) for w in words), 0] += 1
    assert got == expected and machine.pieces(b"the") == 1
    rng = random.Random(8)
    for _ in range(200):
        small = {tuple(rng.choices((0, 1, 2, token_counts.END), k=rng.randint(1, 5))) for _ in range(8)}
        small = {p for p in small if token_counts.END not in p[:-1]}
        machine = token_counts.automaton(sorted(small))
        for _ in range(20):
            word = bytes(rng.choices((0, 1, 2), k=rng.randint(1, 12)))
            assert machine.pieces(word) == greedy((*word, token_counts.END), small)


@pytest.fixture(scope="module")
def stored_documents(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_separates_held_out_labels(spark, stored_documents):
    labels = spark.read.parquet(f"{stored_documents}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, stored_documents).join(labels, "doc_id").where("held_out").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    none = labels.where("false")
    odd = quality.quality_scores(documents(spark, corpus(9)), none).collect()
    assert {r.score for r in odd} == {0.5} and len(odd) == len(corpus(9))


def test_language_of_held_out_documents(spark, stored_documents):
    truth = spark.read.parquet(f"{stored_documents}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, stored_documents).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = documents(spark, [(1, None), (2, " 12 ²!"), (3, "plain words")]).withColumn("lang", F.when(F.col("doc_id") == 3, "aa"))
    assert {r.doc_id: r.lang_pred for r in language_id.languages(odd).collect()} == {1: "und", 2: "und", 3: "aa"}
    assert {r.score for r in language_id.languages(odd.where("doc_id = 3"), "false").collect()} == {0.0}


def test_pointers_round_trip():
    rng = np.random.default_rng(1)
    for top in (0, 1, 5, 300, 100_000):
        values = np.sort(rng.integers(0, top + 1, 700))
        assert (Pointers.encode(values)[np.arange(700)] == values).all()


def test_language_model_scores(spark):
    rows = corpus(10)
    got = lm_scoring.scores(documents(spark, rows), "doc_id % 5 = 0").collect()
    tokens = [[*(t or "").encode().lower().split(), b""] for _, t in rows]
    held = [i is not None and i % 5 == 0 for i, _ in rows]
    counts = Counter(w for words, h in zip(tokens, held) if not h for w in words)
    total = sum(counts.values())
    expected = sorted((i or -1, h, len(words), sum(w in counts for w in words), total,
                       round(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), 6))
                      for (i, _), h, words in zip(rows, held, tokens))
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    alone = lm_scoring.scores(documents(spark, rows[:3]), "true").collect()
    assert all(r.n_known == 0 and r.score < 0 for r in alone)


def test_word_order_changes_the_score(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[at:] + words[:at])) for i in range(1, 60) for at in [rng.randrange(40)]]
    text = rows[0][1].split()
    mixed = rng.sample(text, len(text))
    got = {r.doc_id: r for r in lm_scoring.scores(documents(spark, [*rows, (100, " ".join(text)), (200, " ".join(mixed))]), "doc_id >= 100").collect()}
    assert got[100].score > got[200].score + 10 and abs(got[100].base_score - got[200].base_score) < 1e-6


def test_word_probabilities_follow_the_counts_of_runs(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", 50)
    texts = ["a b a b c", "b a b", "", "c a b a"] * 9
    got = lm_scoring.scores(documents(spark, [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(["a b a", "a b b", "a b c", "a b"]))]), "doc_id >= 1000")
    got = {r.doc_id: r.score for r in got.collect()}
    runs = Counter()
    for t in texts:
        words = ["", *t.split(), ""]
        runs.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(1 if k == 1 else 0, len(words) - k + 1))
    total = sum(n for run, n in runs.items() if len(run) == 1)

    def chance(*run):
        if len(run) == 1:
            return runs[run] / total
        prior = lm_scoring.PRIOR[len(run)]
        return (runs[run] + prior * chance(*run[1:])) / (runs[run[:-1]] + prior)

    for i, t in enumerate(["a b a", "a b b", "a b c", "a b"]):
        words = ["", *t.split(), ""]
        expected = sum(np.log10(chance(*words[max(k - 2, 0):k + 1])) for k in range(1, len(words)))
        assert abs(got[1000 + i] - expected) < 0.05  # spelling has a small share in known words


def test_spelling_probabilities_sum_to_at_most_one(spark):
    words = spark.createDataFrame([(w,) for w in {w for _, t in corpus(11) if t for w in t.lower().split()}], "word string")
    runs, n = np.unique(lm_scoring.endings(lm_scoring.spelled([r.word.encode() for r in words.collect()])), return_counts=True)
    trie = Trie.mapped(lm_scoring.spelling_trie(lm_scoring.short_grams(words), runs & (1 << 40) - 1, n).to_bytes())
    for context in (b" ", b" k", b" ka", b" kalo", b"zz", " kaé".encode()):
        chance = sum(10 ** trie.log10(np.frombuffer(context + bytes([b]), np.uint8))[-1] for b in range(256))
        assert 0.97 < chance <= 1 + 1e-9


def test_rare_spellings_count_in_a_large_vocabulary(spark):
    common = " ".join(f"{i * 7919 % 1_000_003:09d}" for i in range(150_000))
    rows = [(1, common), (2, "\u0298\u01c2\u01c1\u026e"), (100, "\u0298\u01c2\u01c1"), (200, "\u0398\u0782\u0841\u096e")]
    got = {r.doc_id: r for r in lm_scoring.scores(documents(spark, rows), "doc_id >= 100").collect()}
    assert got[100].n_known == got[200].n_known == 1
    assert got[100].score > got[200].score + 8


def test_a_rare_language_is_learnt_from_all_texts(spark):
    rng = random.Random(13)
    rare = " ".join(f"q{i}x" for i in range(30))
    rows = [*((i, " ".join(rng.choices(["ka", "lo", "mi", "ren"], k=10))) for i in range(4000)), (5000, rare), (9000, rare)]
    row = lm_scoring.scores(documents(spark, rows), "doc_id = 9000").where("held_out").first()
    assert row.n_known == 31 and row.score > row.base_score + 30


def test_crowded_buckets_are_divided_without_losing_pairs(spark):
    rng = random.Random(14)
    first = rng.getrandbits(62)
    values = sorted({first ^ sum(1 << b for b in rng.sample(range(0, 60, 3), 3)) for _ in range(400)})
    found = near_dedup.buckets(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, 60).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.mask, r.masked].add(r.fingerprint)
    assert max(map(len, groups.values())) <= 60
    met = {(a, b) for group in groups.values() for a in group for b in group}
    assert all((a, b) in met for a in values for b in values if (a ^ b).bit_count() <= 4)


def test_pieces_without_an_id_are_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    pieces = spark.createDataFrame([(None, 0, 5)] * 400, "doc_id long, start long, length long")
    got = packing.packed(pieces, 16).collect()
    assert len(got) == 400 and max(Counter(r.sequence_id % 8 for r in got).values()) < 120
