"""Validation jobs: range reports and whole-batch gates that refuse a delivery with any
failing value before it is written."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.validation import accepted_rows, batch_report, check_ranges
from cuvee.sources import store
from cuvee.sources.tables import read_table, rules, table_path, wine_readings

log = logging.getLogger(__name__)


def range_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wine measurement of every reading against the wine range rules."""
    return check_ranges(wine_readings(spark, data_dir), rules(spark, data_dir, "wine_ranges"))


def gate_batches(spark: SparkSession, df: DataFrame, suite: DataFrame, batch_col: str,
                 name: str, fingerprint: str) -> DataFrame:
    """Validate each batch as a whole, write the rows of accepted batches and a quarantine
    report of refused ones, and return the per-batch report."""
    report = batch_report(df, suite, [batch_col]).cache()
    folder = store.artifact_dir(spark, name, fingerprint)
    accepted_rows(df, report, [batch_col]).write.mode("overwrite").parquet(os.path.join(folder, "accepted"))
    refused = report.filter(~F.col("accepted"))
    refused.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    log.info("%s: %d batches refused", name, refused.count())
    store.mark_complete(folder)
    return report


def wine_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered wine file against the wine range rules; accepted files are
    written whole and refused files are reported."""
    df = wine_readings(spark, data_dir)
    fp = store.input_fingerprint([table_path(data_dir, "wine_readings"),
                                  table_path(data_dir, "expectation_rules")])
    report = gate_batches(spark, df, rules(spark, data_dir, "wine_ranges"), "source_file",
                          "wine_file_gate", fp)
    return report.select("source_file", "rows", "failed_values", "accepted")


def strict_ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each iris delivery against the iris range rules; an accepted delivery is
    written whole, a refused one writes nothing and is reported."""
    df = read_table(spark, data_dir, "iris_measurements")
    fp = store.input_fingerprint([table_path(data_dir, "iris_measurements"),
                                  table_path(data_dir, "expectation_rules")])
    report = gate_batches(spark, df, rules(spark, data_dir, "iris_ranges"), "delivery_id",
                          "iris_delivery_gate", fp)
    return report.select("delivery_id", "rows", "failed_values", "accepted",
                         F.when(F.col("accepted"), F.col("rows")).otherwise(F.lit(0)).cast("bigint")
                         .alias("written_rows"))
