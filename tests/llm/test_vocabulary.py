"""Fingerprints, source divergence and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabflow.llm import divergence, fingerprints, spelling_variants
from tests.llm.texts import corpus, documents, sentence


def test_fingerprints_tell_edits_from_other_texts():
    rng = random.Random(3)
    texts = [" ".join(sentence(rng, 30) for _ in range(5)) for _ in range(40)]
    digests = [fingerprints.fingerprint(t) for t in texts]
    edited = [fingerprints.fingerprint(t[:-len(t) // 4] + other[:len(t) // 4]) for t, other in zip(texts, texts[1:] + texts[:1])]
    near = [fingerprints.likeness(a, b) for a, b in zip(digests, edited)]
    apart = [fingerprints.likeness(a, b) for i, a in enumerate(digests) for b in digests[i + 1:]]
    assert min(near) > max(apart)
    assert all(fingerprints.likeness(d, d) == 1 for d in digests)


@pytest.mark.parametrize("text", ["", "a", "ab", "abc", "é", "z" * 3_000_000])
def test_fingerprints_of_odd_texts(text):
    digest = fingerprints.fingerprint(text)
    assert len(digest) == 2 + fingerprints.BUCKETS // 2
    for other in ("", "quite another text", "z" * 9):
        there = fingerprints.likeness(digest, fingerprints.fingerprint(other))
        assert 0 <= there <= 1 and there == fingerprints.likeness(fingerprints.fingerprint(other), digest)


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_edited_texts_continue_with_the_next_document(spark, ranges):
    rows = {i: t for i, t in corpus(5) if i is not None}  # ids once, so that the order is known
    order = sorted(rows)
    expected = {}
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = rows[i] or "", rows[following] or ""
        size = len(text) // 4
        edited = text[:len(text) - size] + after[:size]
        own, changed, other = map(fingerprints.fingerprint, (text, edited, after))
        expected[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                       fingerprints.likeness(own, changed), fingerprints.likeness(own, other))
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = fingerprints.edit_likeness(documents(spark, rows.items()).repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_edits_with_repeated_missing_and_no_ids(spark):
    rows = corpus(6) + [(None, None), (None, None), (3, None)]
    got = fingerprints.edit_likeness(documents(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert Counter(r.fingerprint for r in got) == Counter(fingerprints.fingerprint(t or "") for _, t in rows)
    single = fingerprints.edit_likeness(documents(spark, [(1, "abcdefgh")])).collect()
    assert single[0].edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and single[0].near_next == 1
    assert fingerprints.edit_likeness(documents(spark, [])).count() == 0
    digests = fingerprints.fingerprints(documents(spark, rows)).collect()
    assert Counter(r.fingerprint for r in digests) == Counter(r.fingerprint for r in got)


def brute_divergence(rows, least, top):
    groups, found, documents_with = set(), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang, source].update(terms)
        documents_with[lang].update(set(terms))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in documents_with[lang].items() if n >= least]
        whole = sum((found[g] for g in groups if g[0] == lang), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = shares(found[lang, source])
        pairs = [(-sum((p[t] - q[t])**2 // q[t] for t in kept), other.encode())
                 for g, other in groups if g == lang and other != source for q in [shares(found[lang, other])]]
        q = shares(whole)
        terms = [(-((p[t] - q[t])**2 // q[t]), t.encode()) for t in kept if found[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("seed,top", [(1, 200), (2, 5), (3, 1)])
def test_source_divergence_matches_brute_force(spark, monkeypatch, seed, top):
    monkeypatch.setattr(divergence, "TOP_TERMS", top)
    rng = random.Random(seed)
    rows = [(t, rng.choice(["en", "é", None]), rng.choice(["a", "b", "B", "ü", None, ""])) for _, t in corpus(seed, 90)]
    rows += [(None, "xx", "a"), ("once", "xx", "b"), ("", "yy", None), ("Ünder ünder 1a2 a b", "en", "a"), ("a " * 50_000, "en", "b")]
    table = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "text string, lang string, source string, n long, term int, value int")
    got = divergence.source_divergence(table).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_divergence(rows, 3, top)


def test_shares_are_exact_for_large_counts(spark):
    counts = [(10**14, 3 * 10**14, 10**9), (7, 10**15 + 1, 12345), (0, 0, 0)]
    table = spark.createDataFrame(counts, "c long, total long, terms long")
    got = [r[0] for r in table.select(divergence.share(F.col("c"), F.col("total"), F.col("terms"))).collect()]
    assert got == [1 + 10**9 * (c + 1) // max(total + terms, 1) for c, total, terms in counts]


def test_source_divergence_without_documents(spark):
    assert divergence.source_divergence(documents(spark, [])).count() == 0


def brute_variants(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if drawn % 199 == 0:
                at = drawn % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))

    result = {}
    for word, n in counts.items():
        around = sorted((-counts[other], other) for other in counts if near(word, other))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        result[word] = (form, n, len(around), counts[form] if form else None)
    whole = set()
    for word, (form, *rest) in result.items():
        root = word
        while result[root][0]:
            root = result[root][0]
        whole.add((word, form, root, *rest))
    return whole


def misspelt(seed):
    """Made-up documents whose words have many variants, some of them variants of variants."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abàzß", k=rng.randint(5, 9))) for _ in range(12)]
    words = []
    for stem in stems:
        n = rng.choice([30, 200, 900])
        while n >= 5:
            words += [stem] * n
            for _ in range(4):
                at = rng.randrange(len(stem))
                words += [stem[:at] + rng.choice(["", "b", "é"]) + stem[at + rng.randint(0, 1):]] * rng.choice([5, 6, n // 6 + 1])
            at, n = rng.randrange(len(stem)), n // 5
            stem = stem[:at] + rng.choice("abz") + stem[at:]
    rng.shuffle(words)
    rows = [(i, rng.choice([" ", "-", "Ā", "\n"]).join(words[i * 50:i * 50 + 50])) for i in range(len(words) // 50 + 1)]
    return rows + [(None, "aaaaaa aaaaaaa AAAAAAA " * 9), (7, None), (8, ""), (9, " ".join(["y" * 3000, "y" * 3001] * 5))]


@pytest.mark.parametrize("seed,in_range", [(1, 200_000), (2, 15), (3, 4)])
def test_spelling_variants_match_brute_force(spark, monkeypatch, seed, in_range):
    monkeypatch.setattr(spelling_variants, "RANGE_WORDS", in_range)
    monkeypatch.setattr(spelling_variants, "SPLIT_LETTERS", 3 if seed == 3 else 32)
    rows = misspelt(seed)
    got = spelling_variants.spelling_variants(documents(spark, rows)).collect()
    expected = brute_variants(rows)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(r.form and r.root != r.form for r in got)


def test_spelling_variants_without_words(spark):
    assert spelling_variants.spelling_variants(documents(spark, [(1, None), (2, "short words")])).count() == 0
    assert spelling_variants.spelling_variants(documents(spark, [])).count() == 0
