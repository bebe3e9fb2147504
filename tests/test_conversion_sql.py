"""Conversion queries against their reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from tabflow.plans import conversion as C
from tabflow.plans import conversion_models as M
from tabflow.plans import conversion_reports as R
from tabflow.plans import point_in_time as P
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (C.dedup_impressions, C.DEDUP_IMPRESSIONS_SQL),
    (C.sentinel_to_null_query, C.SENTINEL_TO_NULL_SQL),
    (C.clean_impressions_query, C.CLEAN_IMPRESSIONS_SQL),
    (C.impression_time_parts, C.IMPRESSION_TIME_PARTS_SQL),
    (C.rebased_user_levels, C.REBASED_USER_LEVELS_SQL),
    (C.buy_show_rate, C.BUY_SHOW_RATE_SQL),
    (C.item_list_tokens, C.ITEM_LIST_TOKENS_SQL),
    (C.predicted_category_pairs, C.PREDICTED_CATEGORY_PAIRS_SQL),
    (C.category_property_match, C.CATEGORY_PROPERTY_MATCH_SQL),
    (C.user_daily_activity, C.USER_DAILY_ACTIVITY_SQL),
    (C.user_hourly_activity, C.USER_HOURLY_ACTIVITY_SQL),
    (C.prior_purchase_count, C.PRIOR_PURCHASE_COUNT_SQL),
    (C.purchase_timestamps_query, C.PURCHASE_TIMESTAMPS_SQL),
    (C.item_buyer_mean_levels, C.ITEM_BUYER_MEAN_LEVELS_SQL),
    (C.item_buyer_mode_codes, C.ITEM_BUYER_MODE_CODES_SQL),
    (C.profile_fallbacks_query, C.PROFILE_FALLBACKS_SQL),
    (C.item_profile_query, C.ITEM_PROFILE_SQL),
    (C.purchase_history_lookup, C.PURCHASE_HISTORY_LOOKUP_SQL),
    (C.activity_history_slice, C.ACTIVITY_HISTORY_SLICE_SQL),
    (C.item_list_variants_query, C.ITEM_LIST_VARIANTS_SQL),
    (C.item_list_fanout_query, C.ITEM_LIST_FANOUT_SQL),
    (C.impression_sentinel_profile, C.IMPRESSION_SENTINEL_PROFILE_SQL),
    (C.temporal_split, C.TEMPORAL_SPLIT_SQL),
    (C.apply_item_profile_query, C.APPLY_ITEM_PROFILE_SQL),
    (C.carry_purchase_history, C.CARRY_PURCHASE_HISTORY_SQL),
    (C.scoring_cold_start, C.SCORING_COLD_START_SQL),
    (C.conversion_training_features, C.CONVERSION_TRAINING_FEATURES_SQL),
    (C.conversion_scoring_features, C.CONVERSION_SCORING_FEATURES_SQL),
    (P.point_in_time_item_profile, P.POINT_IN_TIME_ITEM_PROFILE_SQL),
    (M.export_feature_table, C.CONVERSION_TRAINING_FEATURES_SQL),
    (R.item_daily_conversion, R.ITEM_DAILY_CONVERSION_SQL),
    (R.shop_conversion_trend, R.SHOP_CONVERSION_TREND_SQL),
    (R.user_conversion_funnel, R.USER_CONVERSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
