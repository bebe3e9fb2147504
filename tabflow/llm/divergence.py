"""Which sources of a language write differently, and by which words.

Terms that are equally frequent in a source and equally frequent in the whole
language have the same divergence.  So terms are grouped into cells by their two
counts, and the measure is computed once per cell.  Cells are ranked by value,
and only those that reach the report are expanded into their terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares of terms are whole numbers out of this many.
SCALE = 1_000_000_000
#: Distinct terms that a task counts before it passes its counts on.
HELD_TERMS = 400_000

#: Letters and all bytes of non-ASCII characters stay, with A-Z in lower case; anything else parts terms.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            both = list(terms.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array([n for n, _ in both], pa.int64()), pa.array([n for _, n in both], pa.int64())],
                ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            terms = counts.setdefault((lang, source), {})
            before = len(terms)
            own: dict[bytes, int] = {}
            for term in (text.as_py() or b"").translate(_LETTERS).split():
                own[term] = own.get(term, 0) + 1
            for term, n in own.items():
                if term in terms:
                    terms[term][0] += n
                    terms[term][1] += 1
                else:
                    terms[term] = [n, 1]
            size += len(terms) - before
            if size > HELD_TERMS:
                yield from counted()
                counts.clear()
                size = 0
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and ``documents`` with the term."""
    partial = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, from 1; exact at any size of the counts."""
    above = (count + 1).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, F.greatest(total + terms, F.lit(1)).cast("decimal(28,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the term shares of every source with the other sources and with its whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the items are all other sources of the language, and the value adds up
    the divergence of all its terms.  In part ``term`` they are the ``TOP_TERMS``
    terms that the source uses most above the language's share.  Ranks fall with the
    value; equal values are ordered by item.

    A language's terms are those in ``LEAST_DOCUMENTS`` of its documents.  Null texts,
    languages and sources count as empty strings; repeated rows count each time.  A
    source without terms still takes part in ``pair``.  No documents give no rows,
    and other columns are ignored.
    """
    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counts = stored(term_counts(named), "term_counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept_terms")
    used = stored(counts.drop("documents").join(kept, ["lang", "term"]), "used_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = stored(
        named.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("terms", "lang_total", "total")]), "sources")
    return _pairs(used, groups).unionByName(_terms(used, groups))


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(used: DataFrame, groups: DataFrame) -> DataFrame:
    cells = used.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size")).join(groups, ["lang", "source"])
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    valued = (cells.select("lang", "source", "n", "lang_n", "size", p.alias("p"), q.alias("q")).where("p > q")
              .withColumn("value", divergence(F.col("p"), F.col("q"))))
    # Every value stands for one term at least, so the largest TOP_TERMS values are enough.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (valued.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= TOP_TERMS)
              .withColumn("above", F.sum("size").over(by_value) - F.col("size")).where(F.col("above") < TOP_TERMS))
    lowest = values.groupBy("lang", "source").agg(F.min("value").alias("lowest"))
    top = valued.join(lowest, ["lang", "source"]).where("value >= lowest").select("lang", "source", "n", "lang_n", "value")
    expanded = used.join(top, ["lang", "source", "n", "lang_n"]).select("lang", "source", F.col("term").alias("item"), "value")
    return _ranked(expanded, "term").where(F.col("rank") <= TOP_TERMS)


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Add up the divergence of every source from every other source of its language.

    All terms first count as absent from both sources.  Terms that one of them uses
    then correct this by their count there, and terms that both use by the pair of
    counts.  Both directions of two sources come from the same cells.
    """
    absent = share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))
    own = groups.select("lang", "source", "terms", "total", absent.alias("p0"))
    other = own.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("p0").alias("q0"))
    pairs = own.join(other, "lang").where("source < item")
    alone = stored(used.groupBy("lang", "source", "n").agg(F.count("*").alias("size")), "cells")
    item_alone = alone.select("lang", F.col("source").alias("item"), F.col("n").alias("item_n"), "size")
    others = used.select("lang", "term", F.col("source").alias("item"), F.col("n").alias("item_n"))
    shared = (used.join(others, ["lang", "term"]).where("source < item")
              .groupBy("lang", "source", "item", "n", "item_n").agg(F.count("*").alias("size")))

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("item_n"), F.col("item_total"), F.col("terms"))
    p0, q0 = F.col("p0"), F.col("q0")
    corrections = [
        (pairs.withColumn("size", F.col("terms")), lambda f: f(p0, q0)),
        (pairs.join(alone, ["lang", "source"]), lambda f: f(p, q0) - f(p0, q0)),
        (pairs.join(item_alone, ["lang", "item"]), lambda f: f(p0, q) - f(p0, q0)),
        (pairs.join(shared, ["lang", "source", "item"]), lambda f: f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0))]
    sums = None
    for cells, measured in corrections:
        there, back = measured(divergence), measured(lambda a, b: divergence(b, a))
        part = cells.groupBy("lang", "source", "item").agg(*[
            F.sum((value * F.col("size").cast("decimal(18,0)")).cast("decimal(38,0)")).alias(name)
            for name, value in (("there", there), ("back", back))])
        sums = part if sums is None else sums.unionByName(part)
    both = sums.groupBy("lang", "source", "item").agg(F.sum("there").cast("long").alias("there"), F.sum("back").cast("long").alias("back"))
    return _ranked(both.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))))), "pair")
