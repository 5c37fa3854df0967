"""Gap-free row keys and running totals in an explicit order, without a single-partition window.

A global ``row_number()`` or ``sum() over (order by ...)`` plans as one partition. Instead the
rows are range-partitioned on the order (Spark samples the boundaries), sorted within each
partition and written once with their partition and position. One small table with a row per
partition then gives each partition its offset. The rows are written before anything is
derived from them: a second pass over the plan could sample other boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import materialize


def _in_order(df: DataFrame, order: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    """The rows with their partition ``_pid`` and a position ``_pos`` that rises within it."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exprs = [F.col(c) if isinstance(c, str) else c for c in order]
    return materialize(df.repartitionByRange(n, *exprs).sortWithinPartitions(*exprs)
                       .withColumn("_pid", F.spark_partition_id())
                       .withColumn("_pos", F.monotonically_increasing_id()))


def _offsets(per_partition: DataFrame, total: str) -> Column:
    """Sum of ``total`` over earlier partitions; one row per partition, so one window is enough."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(before), F.lit(0))


def dense_row_key(df: DataFrame, order: Sequence[str | Column], key_col: str = "key",
                  start: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start + position of the row in ``order`` (ascending, NULL first, NaN after
    every number). ``start`` may be a literal or a one-value column expression."""
    tagged = _in_order(df, order, num_partitions)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    offsets = counts.select("_pid", "_first", _offsets(counts, "_cnt").alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(key_col, (base + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_pos", "_first", "_offset"))


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, total_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``total_col`` = sum of ``value`` over all rows before this one in ``order``."""
    tagged = _in_order(df, order, num_partitions)
    sums = tagged.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_pid", _offsets(sums, "_sum").alias("_offset"))
    before = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_within", F.coalesce(F.sum(value).over(before), F.lit(0)))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(total_col, (F.col("_offset") + F.col("_within")).cast("bigint"))
            .drop("_pid", "_pos", "_within", "_offset"))
