"""Exact duplicates, sharding and decontamination against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabflow.llm import decontaminate, exact_dedup, sharding
from tests.llm.texts import corpus, documents


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.xxhash64(c) % 3], ids=["hash", "colliding hash"])
def test_exact_duplicates(spark, chunk_hash):
    rows = corpus(1)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    got = exact_dedup.exact_duplicates(documents(spark, rows), chunk_hash).collect()
    expected = Counter((i, max(x for x in [*ids, -1] if x is not None) if ids != [None] else None, len(ids), hashlib.sha256(t.encode()).hexdigest())
                       for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert len(kept) == len(groups) and set(kept.values()) == {1}
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_join_to_the_text(spark):
    text = "No stop here " * 3000 + "end. " * 500 + "\n"
    parts = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks(F.col("t"))).first()[0]
    assert "".join(parts) == text and len(parts) > 5


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert sharding.shuffled_shards(empty.select("doc_id"), 4).count() == 0
    assert decontaminate.contamination(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("n,shards", [(1, 4), (2, 3), (3, 2), (7, 3), (100, 40), (1001, 10)])
def test_shards_are_gapless_equal_and_shuffled(spark, n, shards):
    rows = spark.createDataFrame([(i if i % 7 else None, i % 5) for i in range(n)], "doc_id long, shard int")
    got = sharding.shuffled_shards(rows, shards).collect()
    assert sorted(r.row_number for r in got) == list(range(n))
    assert Counter(r.doc_id for r in got) == Counter(i if i % 7 else None for i in range(n))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    again = sharding.shuffled_shards(rows.repartition(5), shards).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def brute_contamination(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))

    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark):
    rows = corpus(2)
    long = [t for _, t in rows if t and len(t.split()) > 60]
    items = [(i, " ".join(t.split()[5:5 + size])) for i, (t, size) in enumerate(zip(long, [12, 13, 14, 25, 40, 3, 1]))]
    items += [(50, items[3][1]), (51, None), (52, "!!"), (53, "never seen words"), (100, items[0][1].upper())]
    rows += [(900, f"intro {items[3][1]} outro"), (901, items[5][1]), (902, f"{items[4][1]} {items[4][1]}")]
    got = decontaminate.contamination(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = Counter()
    for doc_id, text in rows:
        n, hit, found = brute_contamination(text, items)
        expected[doc_id, n, hit, tuple(found), hit > 0 and 20 * hit >= n] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in got) == expected
