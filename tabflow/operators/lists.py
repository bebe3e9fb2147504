"""Item category and property lists, and how well the search query predicted them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import (
    first_parts,
    overlap_count,
    predicted_pairs,
    second_parts,
    split_tokens,
)


def add_list_tokens(df: DataFrame) -> DataFrame:
    """``item_category`` and ``item_property``: each row's own lists as tokens."""
    return df.withColumns({
        "item_category": split_tokens("item_category_list"),
        "item_property": split_tokens("item_property_list"),
    })


def add_predicted_pairs(df: DataFrame, col: str = "predict_category_property") -> DataFrame:
    """``predict_category`` and ``predict_property`` parsed from ``cat:prop;cat``."""
    pairs = predicted_pairs(col)
    return df.withColumns({
        "predict_category": first_parts(pairs),
        "predict_property": second_parts(pairs),
    })


def add_match_counts(df: DataFrame) -> DataFrame:
    """``category_match`` and ``property_match`` from the row's own lists.

    The item lists are split on every row rather than once per item and
    joined back: splitting is cheap, while the join would shuffle the whole
    log and repeat rows of items whose lists changed.
    """
    pairs = predicted_pairs("predict_category_property")
    return df.withColumns({
        "category_match": overlap_count(split_tokens("item_category_list"), first_parts(pairs)),
        "property_match": overlap_count(split_tokens("item_property_list"), second_parts(pairs)),
    })


def item_list_variants(df: DataFrame) -> DataFrame:
    """Distinct (item, category list, property list) with row and variant counts."""
    triples = df.groupBy("item_id", "item_category_list", "item_property_list").agg(
        F.count(F.lit(1)).alias("rows"))
    per_item = Window.partitionBy("item_id")
    return triples.withColumn("variants", F.count(F.lit(1)).over(per_item))


def item_list_fanout(df: DataFrame) -> DataFrame:
    """The literal item-list join: each row repeats once per list variant of its item."""
    variants = df.select("item_id", "item_category_list", "item_property_list").distinct()
    return (df.select("instance_id", "item_id", "is_trade")
              .join(variants, "item_id", "inner")
              .select("instance_id", "item_id", "is_trade", "item_category_list", "item_property_list"))
