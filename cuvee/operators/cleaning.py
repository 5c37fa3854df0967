"""Row cleaning: missing values, repeated samples and interquartile-range outliers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions import nan_to_null
from cuvee.operators.profile import iqr_fences


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no NULL and no NaN in ``columns``; repeated rows stay repeated."""
    conds = []
    for c in columns:
        dtype = df.schema[c].dataType
        cond = F.col(c).isNotNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def drop_duplicate_samples(df: DataFrame, sample_cols: Sequence[str],
                           order_cols: Sequence[str]) -> DataFrame:
    """One row per distinct ``sample_cols`` value (NULL equals NULL, NaN counts as NULL),
    carrying ``order_cols`` of the first row in that order.

    A grouped ``min`` of the order struct is combined on the map side, so a sample repeated in a
    large share of the rows is reduced before the shuffle.
    """
    normal = df.withColumns({c: nan_to_null(c) for c in sample_cols
                             if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))})
    first = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    return (normal.groupBy(*sample_cols).agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) for c in order_cols], *sample_cols))


def inside_fences(fences: dict[str, tuple[float, float]]) -> Column:
    """``lower < x < upper`` strictly for every fenced column: a value on a fence fails."""
    conds = [(F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi)) for c, (lo, hi) in fences.items()]
    return reduce(lambda a, b: a & b, conds)


def fit_iqr_fences(df: DataFrame, columns: Sequence[str], factor: float = 1.5) -> DataFrame:
    """Fences per column from exact quartiles, rounded to 9 decimals.
    Columns: column_name, q1, median, q3, lower_fence, upper_fence."""
    return iqr_fences(df, columns, factor)


def iqr_outlier_filter(df: DataFrame, columns: Sequence[str], factor: float = 1.5,
                       fences: DataFrame | None = None,
                       skip_zero_iqr: bool = False) -> tuple[DataFrame, DataFrame]:
    """Drop rows with any value on or beyond its column's fences; returns (kept rows, fences).

    All fences come from the same input before any row is removed and are applied once. A column
    whose interquartile range is zero removes every row unless ``skip_zero_iqr`` is set, in
    which case such columns are not checked. The fences table has one row per column, so it is
    collected and the check becomes a literal predicate that Spark evaluates in generated code.
    """
    fences = fences if fences is not None else fit_iqr_fences(df, columns, factor)
    rows = {r["column_name"]: r for r in fences.collect()}
    bounds = {}
    for c in columns:
        r = rows.get(c)
        if r is None or r["q1"] is None:
            bounds[c] = (float("inf"), float("-inf"))
            continue
        if skip_zero_iqr and r["q3"] == r["q1"]:
            continue
        bounds[c] = (r["lower_fence"], r["upper_fence"])
    kept = df.filter(inside_fences(bounds)) if bounds else df
    return kept, fences
