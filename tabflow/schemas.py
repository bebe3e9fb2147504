"""Column names and schemas of the two workflows' inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The impression log in its stored column order; ``is_trade`` is the label
# and is absent from impressions that are still to be scored.
IMPRESSION_COLUMNS = [
    ("instance_id", T.LongType()),
    ("item_id", T.LongType()),
    ("item_category_list", T.StringType()),
    ("item_property_list", T.StringType()),
    ("item_brand_id", T.LongType()),
    ("item_city_id", T.LongType()),
    ("item_price_level", T.LongType()),
    ("item_sales_level", T.LongType()),
    ("item_collected_level", T.LongType()),
    ("item_pv_level", T.LongType()),
    ("user_id", T.LongType()),
    ("user_gender_id", T.LongType()),
    ("user_age_level", T.LongType()),
    ("user_occupation_id", T.LongType()),
    ("user_star_level", T.LongType()),
    ("context_timestamp", T.LongType()),
    ("predict_category_property", T.StringType()),
    ("shop_id", T.LongType()),
    ("shop_review_num_level", T.LongType()),
    ("shop_review_positive_rate", T.DoubleType()),
    ("shop_star_level", T.LongType()),
    ("shop_score_service", T.DoubleType()),
    ("shop_score_delivery", T.DoubleType()),
    ("shop_score_description", T.DoubleType()),
]
LABEL = "is_trade"

SCORING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in IMPRESSION_COLUMNS])
LABELLED_SCHEMA = T.StructType(SCORING_SCHEMA.fields + [T.StructField(LABEL, T.IntegerType(), True)])

# The 29 model features of the conversion model, in the model's fixed order.
CONVERSION_FEATURES = [
    "num_user_buy_item", "item_user_occupation_mode", "item_user_gender_mode",
    "item_user_mean_star_level", "item_user_mean_age_level", "buy_show_rate",
    "property_match", "category_match",
    "item_id", "item_brand_id", "item_city_id", "item_price_level", "item_sales_level",
    "item_collected_level", "item_pv_level", "user_gender_id", "user_occupation_id",
    "user_age_level", "user_star_level", "user_query_day", "user_query_day_hour",
    "hour", "shop_id", "shop_review_num_level", "shop_star_level",
    "shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
    "shop_score_description",
]
CONVERSION_CATEGORICAL = ["user_gender_id"]

# Column order of the scoring feature table (keys, then the features in
# model order); the training table adds the label after ``day``.
SCORING_FEATURE_COLUMNS = ["instance_id", "user_id", "context_timestamp", "day", *CONVERSION_FEATURES]
TRAINING_FEATURE_COLUMNS = SCORING_FEATURE_COLUMNS[:4] + [LABEL] + SCORING_FEATURE_COLUMNS[4:]

# Offsets of the user codes: age levels start at 1000, occupations at 2000
# and star levels at 3000.
LEVEL_OFFSETS = {"user_age_level": 1000, "user_star_level": 3000, "user_occupation_id": 2000}

# Patient records: id, two text attributes, 15 measurements and the label.
MEASUREMENTS = [
    "age_years", "body_temp_c", "heart_rate", "resp_rate", "systolic_bp",
    "diastolic_bp", "wbc", "hemoglobin", "platelets", "crp", "glucose",
    "creatinine", "alt", "sodium", "potassium",
]
PATIENT_COLUMNS = (
    [("record_id", T.LongType()), ("Sex", T.StringType()), ("Source", T.StringType())]
    + [(m, T.DoubleType()) for m in MEASUREMENTS]
    + [("Diagnosis", T.StringType())]
)
PATIENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PATIENT_COLUMNS])
NEW_PATIENT_SCHEMA = T.StructType([f for f in PATIENT_SCHEMA.fields if f.name != "Diagnosis"])
DIAGNOSIS_LABEL = "Diagnosis"
OUTPATIENT = "Outpatient"
