"""Readers of the raw input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions import nan_to_null
from cuvee.schemas import DECLARED, WINE_RAW_MEASURES, WINE_RENAMES


class SchemaMismatch(ValueError):
    """A table's stored schema differs from the declared one."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    return got == want


def read_table(spark: SparkSession, data_dir: str, name: str, check_schema: bool = True) -> DataFrame:
    """Read one Parquet table; tables with a declared schema must match it exactly
    (names, order and types), so that a changed upstream file fails before any write."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = DECLARED.get(name)
    if check_schema and declared is not None and not _same_fields(df.schema, declared):
        raise SchemaMismatch(
            f"{name}: stored schema {df.schema.simpleString()} differs from declared "
            f"{declared.simpleString()}")
    return df


def rename_measures(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Lab measurement names -> short names; optionally NaN -> NULL in the measurements."""
    out = df.withColumnsRenamed({k: v for k, v in WINE_RENAMES.items() if k in df.columns})
    if nan_as_null:
        measures = [WINE_RENAMES.get(c, c) for c in WINE_RAW_MEASURES]
        out = out.withColumns({c: nan_to_null(c) for c in measures if c in out.columns})
    return out


def wine_readings(spark: SparkSession, data_dir: str, renamed: bool = True,
                  nan_as_null: bool = True) -> DataFrame:
    """The raw wine readings, optionally with short measurement names and NaN as NULL."""
    df = read_table(spark, data_dir, "wine_readings")
    return rename_measures(df, nan_as_null) if renamed else df


def rules(spark: SparkSession, data_dir: str, suite_name: str) -> DataFrame:
    """Range rules of one expectation suite; copies of a rule count once."""
    return (read_table(spark, data_dir, "expectation_rules")
            .filter(F.col("suite_name") == suite_name)
            .dropDuplicates(["suite_name", "column_name"]))
