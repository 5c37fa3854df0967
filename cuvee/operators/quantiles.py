"""Exact and approximate quantiles, distributed.

``exact_quantiles`` returns the linearly interpolated quantile at position ``(n - 1) * q`` of the
``n`` sorted values of each group, the definition pandas and DuckDB's ``quantile_cont`` use.
Spark's ``percentile`` computes the same figure but merges every distinct value of a group in one
task; this operator instead selects the needed order statistics:

1. The rows are read once and counted per group and distinct value, on the map side first. All
   later steps read these counts, so repeated values cost no more than one.
2. A group of more than ``resolve_limit`` distinct values is cut into about ``grid_size`` parts of
   neighbouring values. The exact row count of each part tells which parts hold a wanted rank.
3. Only in those parts, the running count over the sorted values gives each value's ranks.

Only the largest number of distinct values in a group reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions import nan_to_null
from cuvee.session import materialize


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), resolve_limit: int = 5_000_000,
                    grid_size: int = 64, accuracy: int = 20000) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group.

    NULL (and NaN) values are skipped. Returns ``(*group_cols, q, value)`` with one row per
    group that has at least one value and per ``q`` in ``probs``.
    """
    value = F.col(value_col).cast("double")
    if isinstance(df.schema[value_col].dataType, (T.DoubleType, T.FloatType)):
        value = nan_to_null(value)
    groups = list(group_cols) or ["_all"]
    source = df if group_cols else df.withColumn("_all", F.lit(0))
    counted = materialize(source.select(*groups, value.alias("value")).filter(F.col("value").isNotNull())
                          .groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("_n")))
    parts = _parts(counted, groups, resolve_limit, grid_size, accuracy)
    part = [*groups, "_part"]

    # The wanted positions, each with the parts that hold its two neighbouring ranks.
    of_group = Window.partitionBy(*groups)
    wanted = (parts.groupBy(*part).agg(F.sum("_n").alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(of_group.orderBy("_part")) - F.col("_rows"))
              .withColumn("_last", F.sum("_rows").over(of_group) - 1)
              .withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs])))
              .withColumn("_position", F.col("_last") * F.col("q")))
    low, high = F.floor("_position"), F.ceil("_position")
    wanted = wanted.filter((F.col("_before") <= high) & (F.col("_before") + F.col("_rows") > low))

    running = Window.partitionBy(*part).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (parts.join(F.broadcast(wanted.select(*part).distinct()), part, "left_semi")
              .withColumn("_upto", F.sum("_n").over(running)))
    end = F.col("_before") + F.col("_upto")
    return (ranked.join(F.broadcast(wanted), part)
            .filter((end - F.col("_n") <= high) & (end > low))
            .groupBy(*groups, "q", "_position").agg(F.min("value").alias("_low"), F.max("value").alias("_high"))
            .select(*group_cols, "q", (F.col("_low") + (F.col("_high") - F.col("_low"))
                                       * (F.col("_position") - low)).alias("value")))


def _parts(counted: DataFrame, groups: Sequence[str], resolve_limit: int, grid_size: int,
           accuracy: int) -> DataFrame:
    """The counted values with the number ``_part`` of their part, which rises with the value."""
    per_group = counted.groupBy(*groups)
    largest = per_group.agg(F.count(F.lit(1)).alias("_values")).agg(F.max("_values")).first()[0]
    if (largest or 0) <= resolve_limit:
        return counted.withColumn("_part", F.lit(0))
    edges = per_group.agg(F.percentile_approx(
        "value", [i / grid_size for i in range(1, grid_size)], accuracy).alias("_edges"))
    return (counted.join(F.broadcast(edges), groups)
            .withColumn("_part", F.size(F.filter("_edges", lambda edge: edge < F.col("value"))))
            .drop("_edges"))


def unpivot_measures(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = (),
                     name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Wide measurement columns -> long ``(*id_cols, column_name, value)`` rows, values as double
    with NaN turned into NULL."""
    cast = df.select(*id_cols, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    return cast.unpivot(list(id_cols), list(columns), name_col, value_col)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     group_cols: Sequence[str] = (), **kwargs) -> DataFrame:
    """Exact interpolated quantiles of several columns at once:
    ``(*group_cols, column_name, q, value)``."""
    long = unpivot_measures(df, columns, group_cols)
    return exact_quantiles(long, "value", probs, list(group_cols) + ["column_name"], **kwargs)


def approx_column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                            rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles per column with a guaranteed rank error.

    Spark's ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per column, so the
    cost is one scan with bounded memory, whatever the size of the table. An accuracy of ten
    times ``1 / rank_error`` keeps the returned value's rank within ``rank_error * n``. Each
    returned value is one of the column's values and the values are non-decreasing in ``q``.
    """
    accuracy = int(math.ceil(10 / rank_error))
    probs = [float(q) for q in probs]
    aggs = [F.percentile_approx(nan_to_null(F.col(c).cast("double")), probs, accuracy).alias(c)
            for c in columns]
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cuts")) for c in columns])).alias("s"))
    return (stacked.select("s.column_name", F.posexplode("s.cuts").alias("i", "cut"))
            .join(F.broadcast(df.sparkSession.createDataFrame(
                [(i, q) for i, q in enumerate(probs)], "i int, q double")), "i")
            .select("column_name", "q", "cut"))
