"""Profiling jobs over the raw wine readings: the tables behind the exploration charts.

Each function takes the session and the folder holding the input tables and returns the
report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import profile
from cuvee.operators.quantiles import approx_column_quantiles, column_quantiles
from cuvee.schemas import WINE_MEASURES
from cuvee.sources.tables import read_table, wine_readings

# Probabilities of the exact quantile report.
REPORT_PROBS = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]

# Probabilities of the three cut points of the 40/20/20/20 feature bins.
CUT_PROBS = [0.4, 0.6, 0.8]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled and missing count of every raw column (NaN counts as missing)."""
    return profile.null_profile(read_table(spark, data_dir, "wine_readings"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every measurement and the grade."""
    return profile.describe_numeric(wine_readings(spark, data_dir), WINE_MEASURES + ["quality"])


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct values, top value and its frequency of the text columns."""
    return profile.describe_categorical(read_table(spark, data_dir, "wine_readings"),
                                        ["type", "source_file"])


def quality_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per grade, most frequent first."""
    return profile.value_counts(read_table(spark, data_dir, "wine_readings"), "quality")


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quantiles of every measurement at the report probabilities."""
    return column_quantiles(wine_readings(spark, data_dir), WINE_MEASURES, REPORT_PROBS)


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut points at 0.4, 0.6 and 0.8 within 0.1% rank error, in one bounded-memory scan."""
    return approx_column_quantiles(wine_readings(spark, data_dir), WINE_MEASURES, CUT_PROBS,
                                   rank_error=0.001)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every raw column."""
    return profile.approx_distinct_counts(read_table(spark, data_dir, "wine_readings"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 equal-width bins per measurement, empty bins included."""
    return profile.histogram(wine_readings(spark, data_dir), WINE_MEASURES, bins=20)


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per grade and measurement with a 95% normal interval."""
    return profile.class_means(wine_readings(spark, data_dir), WINE_MEASURES, "quality")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and a 50-point Gaussian kernel density curve per grade and measurement."""
    return profile.class_distribution(wine_readings(spark, data_dir), WINE_MEASURES, "quality")


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per measurement."""
    return profile.box_summary(wine_readings(spark, data_dir), WINE_MEASURES)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 joint counts of every measurement pair per grade."""
    return profile.pair_density(wine_readings(spark, data_dir), WINE_MEASURES, "quality", bins=10)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurements and the grade."""
    return profile.correlation_matrix(wine_readings(spark, data_dir), WINE_MEASURES + ["quality"])


def quantile_cut_table(df: DataFrame, columns=WINE_MEASURES, decimals: int = 9) -> DataFrame:
    """Exact q40, q60, q80 per column, rounded: ``(column_name, q, cut)``."""
    return (column_quantiles(df, columns, CUT_PROBS)
            .select("column_name", "q", F.round("value", decimals).alias("cut")))
