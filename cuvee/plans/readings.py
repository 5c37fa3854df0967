"""Jobs over the raw wine readings as a keyed table: cleaning steps, arrival keys, the
current state per reading, point-in-time reads, daily upserts and the keyed split."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import keyed_uniform
from cuvee.operators import cleaning
from cuvee.operators.keys import dense_row_key as add_dense_key
from cuvee.schemas import WINE_MEASURES, WINE_RAW_MEASURES
from cuvee.session import materialize
from cuvee.sources import keyed_table, store
from cuvee.sources.tables import read_table, table_path, wine_readings

log = logging.getLogger(__name__)

# Columns of a cleaned sample row.
SAMPLE_COLUMNS = ["type"] + WINE_MEASURES + ["quality"]
ROW_COLUMNS = ["reading_id", "received_at"] + SAMPLE_COLUMNS
CURRENT_COLUMNS = ["reading_id", "winery_id", "measured_at", "received_at", "type"] + WINE_MEASURES + ["quality"]
# Deliveries are copies of each other only if they agree in every column, the file included.
DELIVERY_COLUMNS = CURRENT_COLUMNS + ["source_file"]

# Moment of the point-in-time read.
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def drop_null_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with no NULL or NaN in type, any measurement or quality (a multiset)."""
    df = wine_readings(spark, data_dir, nan_as_null=False)
    return cleaning.drop_null_rows(df, SAMPLE_COLUMNS).select(*ROW_COLUMNS)


def drop_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct sample (type text, measurements, quality), with the reading id and
    arrival time of its first delivery."""
    df = wine_readings(spark, data_dir)
    return (cleaning.drop_duplicate_samples(df, SAMPLE_COLUMNS, ["received_at", "reading_id"])
            .select(*ROW_COLUMNS))


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly inside the 1.5 x IQR fences of every measurement (fences over the rows
    with all measurements present). The fences used are logged and saved in the job store."""
    df = cleaning.drop_null_rows(wine_readings(spark, data_dir), WINE_MEASURES)
    fences = materialize(cleaning.fit_iqr_fences(df, WINE_MEASURES))
    kept, _ = cleaning.iqr_outlier_filter(df, WINE_MEASURES, fences=fences)
    for r in fences.collect():
        log.info("fence %s: %s < x < %s", r["column_name"], r["lower_fence"], r["upper_fence"])
    fp = store.input_fingerprint([table_path(data_dir, "wine_readings")])
    fences.write.mode("overwrite").parquet(
        os.path.join(store.artifact_dir(spark, "iqr_fences", fp), "fences"))
    store.mark_complete(store.artifact_dir(spark, "iqr_fences", fp))
    return kept.select("reading_id", "received_at", *WINE_MEASURES)


def dense_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key 0..n-1 for every raw reading (copies included) in arrival order, ties broken by the
    reading id, file, type text, measurements in file order and quality."""
    df = read_table(spark, data_dir, "wine_readings")
    order = ["received_at", "reading_id", "source_file", "type"] + WINE_RAW_MEASURES + ["quality"]
    return add_dense_key(df, order).select("key", "reading_id", "received_at")


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of each reading; fails naming any reading whose latest deliveries
    differ."""
    df = wine_readings(spark, data_dir).select(*DELIVERY_COLUMNS)
    return keyed_table.current_rows(df, ["reading_id"], "received_at", CURRENT_COLUMNS)


def readings_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """The readings as they stood at ``moment``: latest delivery received before it."""
    df = wine_readings(spark, data_dir).select(*DELIVERY_COLUMNS)
    return keyed_table.rows_as_of(df, ["reading_id"], "received_at", moment, CURRENT_COLUMNS)


def reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings in daily batches (UTC arrival date) into a keyed table, one partition
    per batch date, and return the table's current rows. A replayed batch replaces itself."""
    df = (wine_readings(spark, data_dir).select(*DELIVERY_COLUMNS)
          .withColumn("batch_date", F.to_date("received_at")))
    fp = store.input_fingerprint([table_path(data_dir, "wine_readings")])
    path = os.path.join(store.artifact_dir(spark, "wine_readings_keyed", fp), "deliveries")
    refused = keyed_table.write_batches(df, path, ["reading_id"], "received_at", "batch_date")
    if refused:
        log.warning("refused batches with conflicting deliveries: %s", refused)
    return keyed_table.read_current(spark, path, ["reading_id"], "received_at", "batch_date",
                                    CURRENT_COLUMNS)


def assign_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
                 salt: str = "split") -> DataFrame:
    """Add ``split``: 'test' when the keyed draw is below ``test_share``, else 'train'."""
    return df.withColumn("split", F.when(keyed_uniform(key, salt, seed) < F.lit(test_share), "test")
                         .otherwise("train"))


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Reproducible keyed 80/20 assignment of every current reading."""
    return assign_split(current_readings(spark, data_dir), "reading_id", test_share).select(
        "reading_id", "split")
