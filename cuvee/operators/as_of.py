"""As-of join: to every row on the left, the last row of its key on the right before its time.

Both sides are merged in time order per key and the latest right row is carried forward. A key is
cut into calendar months, so one with a large share of the rows is spread over tasks; the last
right row of each month, one per key and month, is handed on to the months after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
               columns: Sequence[str], later: str) -> DataFrame:
    """``left`` with ``right_time`` and ``columns`` of the last ``right`` row of its ``key`` strictly
    before ``left_time``, and the flag ``later``: the key has a right row at or after that time.

    Of right rows with equal times the largest counts, compared by ``columns`` in order with NULL
    lowest. Left rows without such a row, time or key are kept with NULLs and a false flag."""
    month = lambda time: F.date_format(F.coalesce(time, F.lit(0).cast("timestamp")), "yyyy-MM").alias("_month")
    found = F.struct(F.col(right_time), *(F.col(c) for c in columns))
    events = left.select(F.col(key).alias("_key"), month(F.col(left_time)), F.col(left_time).alias("_time"),
                         F.struct(*left.columns).alias("_left")).withColumn("_found", F.lit(None).cast(
                             right.select(found.alias("f")).schema["f"].dataType)).unionByName(
        right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
            F.col(key).alias("_key"), month(F.col(right_time)), F.col(right_time).alias("_time"), found.alias("_found")),
        allowMissingColumns=True)

    months = events.groupBy("_key", "_month").agg(F.max("_found").alias("_last"))
    by_month = Window.partitionBy("_key").orderBy("_month")
    months = months.select(
        F.col("_key").alias("_k"), F.col("_month").alias("_m"),
        F.max("_last").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max(F.col("_last")[right_time]).over(Window.partitionBy("_key")).alias("_latest"))

    # At one moment the left rows come first, so that only earlier right rows are carried to them.
    so_far = (Window.partitionBy("_key", "_month").orderBy("_time", F.col("_left").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = events.withColumn("_here", F.max("_found").over(so_far)).where("_left is not null")
    joined = carried.join(months, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_month") == F.col("_m")), "left")
    timed = F.col("_time").isNotNull() & F.col("_key").isNotNull()
    return (joined.withColumn("_row", F.when(timed, F.coalesce("_here", "_before")))
            .select("_left.*", *(F.col("_row")[c].alias(c) for c in (right_time, *columns)),
                    F.coalesce(F.col("_latest") >= F.col("_time"), F.lit(False)).alias(later)))
