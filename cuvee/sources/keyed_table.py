"""Keyed tables on plain Parquet: latest row per key, batch upserts and point-in-time reads.

Plain Parquet has neither ``MERGE`` nor in-place updates, so a keyed table is stored as one
partition per batch, and readers resolve the current row per key. Writing a batch with dynamic
partition overwrite replaces exactly that batch's partition, so replaying a batch (after a retry
or a rerun) leaves the table unchanged.

Resolution is one grouped aggregation. Per key it keeps the largest and the smallest full row
among those with the latest order value (a struct comparison led by the order column); the two
agree exactly when the latest rows are copies of each other. Partial aggregation runs on the
map side, so a key that holds a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import materialize
from cuvee.sources.store import store_root

# Conflicting keys that an error message spells out; its table has them all.
NAMED_CONFLICTS = 20


class KeyConflict(ValueError):
    """Two different rows share a key and its latest order value."""


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Per key (within optional groups), the row with the latest ``order_col``.

    One row per key with the input columns plus ``_same``: false when the latest rows of that
    key differ, which makes the latest row ambiguous.
    """
    key_cols, group_cols = list(key_cols), list(group_cols)
    others = [c for c in df.columns if c not in key_cols and c not in group_cols and c != order_col]
    order_num = F.unix_micros(F.col(order_col)) if dict(df.dtypes)[order_col].startswith("timestamp") \
        else F.col(order_col)
    hi = F.max(F.struct(order_num.alias("_o"), *[F.col(c) for c in others])).alias("_hi")
    lo = F.min(F.struct((-order_num).alias("_o"), *[F.col(c) for c in others])).alias("_lo")
    agg = df.groupBy(*group_cols, *key_cols).agg(hi, lo, F.max(order_col).alias(order_col))
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    return agg.select(*group_cols, *key_cols, order_col,
                      *[F.col(f"_hi.{c}").alias(c) for c in others], same.alias("_same"))


def current_rows(df: DataFrame, key_cols: Sequence[str], order_col: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The latest row per key; raises :class:`KeyConflict` where the latest rows of a key differ.
    All such keys are written to a table that the error names, along with the first of them. The
    resolved rows are materialised once, so the check and the caller share them."""
    rows = materialize(latest_per_key(df, key_cols, order_col))
    conflicts = rows.filter(~F.col("_same")).select(*key_cols)
    if first := conflicts.orderBy(*key_cols).head(NAMED_CONFLICTS):
        path = f"{store_root(df.sparkSession)}/key-conflicts/{uuid.uuid4().hex}"
        conflicts.write.parquet(path)
        names = ", ".join(str(tuple(r)) if len(r) > 1 else str(r[0]) for r in first)
        raise KeyConflict(f"different rows share the latest {order_col} for {conflicts.count()} key(s), "
                          f"all of them in {path}: {names}")
    return rows.select(*(columns or df.columns))


def write_batches(df: DataFrame, path: str, key_cols: Sequence[str], order_col: str,
                  batch_col: str) -> list:
    """Upsert every batch of ``df`` (one value of ``batch_col`` each) into the table at ``path``.

    Each batch is reduced to its latest row per key; a batch in which two different rows share
    a key and its latest order value is refused and writes nothing. Accepted batches are
    written in one job, each into its own partition with dynamic overwrite, which is the same
    as applying them one after the other. Returns the refused batch values.
    """
    rows = materialize(latest_per_key(df, key_cols, order_col, [batch_col]))
    refused = [r[batch_col] for r in rows.filter(~F.col("_same")).select(batch_col).distinct().collect()]
    accepted = rows.drop("_same")
    if refused:
        accepted = accepted.filter(~F.col(batch_col).isin(refused))
    # Contiguous ranges of (batch, key) per task: few files per batch, and a batch holding a
    # large share of the rows still spreads over several tasks.
    spread = accepted.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                                         batch_col, *key_cols)
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(path))
    return refused


def read_current(spark, path: str, key_cols: Sequence[str], order_col: str,
                 batch_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of an upserted table: the latest row per key over all batch partitions."""
    stored = spark.read.parquet(path).drop(batch_col)
    return current_rows(stored, key_cols, order_col, columns)


def rows_as_of(df: DataFrame, key_cols: Sequence[str], order_col: str, moment,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The table as it stood at ``moment``: latest row per key among rows ordered before it."""
    return current_rows(df.filter(F.col(order_col) < F.lit(moment)), key_cols, order_col, columns)
