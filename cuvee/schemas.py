"""Column names and declared schemas of the raw and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 wine measurements as the lab names them, in file order.
WINE_RAW_MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]

# Lab names that the jobs shorten; the other measurements keep their names.
WINE_RENAMES = {
    "fixed_acidity": "fixed_acid",
    "volatile_acidity": "volatile_acid",
    "free_sulfur_dioxide": "free_sd",
    "total_sulfur_dioxide": "total_sd",
}

# The 11 measurements after renaming, in file order.
WINE_MEASURES = [WINE_RENAMES.get(c, c) for c in WINE_RAW_MEASURES]

# total_sd duplicates free_sd closely and is left out of the feature table.
DROPPED_FEATURE = "total_sd"
WINE_BINNED = [c for c in WINE_MEASURES if c != DROPPED_FEATURE]

# Model inputs of the wine feature table: encoded type and the 10 bins.
WINE_FEATURES = ["type"] + WINE_BINNED

IRIS_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Header of an uploaded lab CSV: the 13 reading fields named as typed by the lab.
UPLOAD_HEADER = ("type,fixed acidity,volatile acidity,citric acid,residual sugar,chlorides,"
                 "free sulfur dioxide,total sulfur dioxide,density,pH,sulphates,alcohol,quality")

WINE_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("winery_id", T.LongType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in WINE_RAW_MEASURES]
    + [T.StructField("quality", T.LongType())]
)

IRIS_MEASUREMENTS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in IRIS_MEASURES]
    + [T.StructField("variety", T.StringType())]
)

LAB_UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("winery_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

WINE_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("prediction", T.LongType()),
    T.StructField("label", T.LongType()),
])

IRIS_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("label", T.StringType()),
])

WINE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("type", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in WINE_MEASURES]
)

EXPECTATION_RULES_SCHEMA = T.StructType([
    T.StructField("suite_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("policy", T.StringType()),
])

CLASS_BOUNDS_SCHEMA = T.StructType([
    T.StructField("spec_name", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("bound_a", T.DoubleType()),
    T.StructField("bound_b", T.DoubleType()),
    T.StructField("class_weight", T.DoubleType()),
])

DECLARED = {
    "wine_readings": WINE_READINGS_SCHEMA,
    "iris_measurements": IRIS_MEASUREMENTS_SCHEMA,
    "lab_uploads": LAB_UPLOADS_SCHEMA,
    "wine_predictions": WINE_PREDICTIONS_SCHEMA,
    "iris_predictions": IRIS_PREDICTIONS_SCHEMA,
    "wine_requests": WINE_REQUESTS_SCHEMA,
    "expectation_rules": EXPECTATION_RULES_SCHEMA,
    "class_bounds": CLASS_BOUNDS_SCHEMA,
}
