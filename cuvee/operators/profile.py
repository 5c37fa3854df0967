"""Table profiling: missing values, numeric and text summaries, distributions, correlations.

Every figure is one or two aggregations over the whole table. Wide aggregates compute all
columns in a single scan; per-value work is pre-aggregated on the map side before any shuffle,
so a value or group that holds a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions import nan_to_null, round_to
from cuvee.operators.quantiles import column_quantiles, unpivot_measures


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _stack(df: DataFrame, rows: Sequence[tuple[str, Sequence]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row wide aggregate into one row per entry of ``rows``: each entry is a column
    label plus the expressions (over the wide row) of the remaining output fields."""
    structs = [F.struct(F.lit(label).alias(names[0]), *[e.alias(n) for e, n in zip(exprs, names[1:])])
               for label, exprs in rows]
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, rows, filled values and missing values (NaN counts as missing).

    Columns: column_name, data_type, rows, non_null, nulls.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = nan_to_null(F.col(f.name)) if _is_fractional(f.dataType) else F.col(f.name)
        aggs.append(F.count(c).alias(f"_c{i}"))
    wide = df.agg(*aggs)
    rows = [(f.name, [F.lit(f.dataType.simpleString()), F.col("_rows"), F.col(f"_c{i}"),
                      F.col("_rows") - F.col(f"_c{i}")])
            for i, f in enumerate(df.schema.fields)]
    return _stack(wide, rows, ["column_name", "data_type", "rows", "non_null", "nulls"])


def numeric_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min and max per column, NULL and NaN skipped,
    all in one scan. Columns: column_name, count, mean, std, min, max."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [(c, [F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")])
            for i, c in enumerate(columns)]
    return _stack(wide, rows, ["column_name", "count", "mean", "std", "min", "max"])


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Columns: column_name, count, mean, std, min, q25, q50, q75, max.
    """
    moments = numeric_moments(df, columns)
    quart = (column_quantiles(df, columns, [0.25, 0.5, 0.75])
             .groupBy("column_name")
             .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n)
                    for q, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]))
    return (moments.join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct values, most frequent value and its frequency per text column.

    Values compare exactly as stored; a tie for the top value goes to the value first in binary
    order. Columns: column_name, count, unique, top, freq.
    """
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([], list(columns), "column_name", "value")
            .filter(F.col("value").isNotNull()))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("c").alias("freq"))
    top = (per_value.join(summary.select("column_name", "freq"), "column_name")
           .filter(F.col("c") == F.col("freq"))
           .groupBy("column_name").agg(F.min("value").alias("top")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(summary.join(top, "column_name"), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top",
                    F.col("freq").cast("bigint").alias("freq")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value. Columns: <column>, n."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(column)))


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct non-NULL values of every column from HyperLogLog sketches, in one scan.

    Each value is hashed to 64 bits (NaN counts as NULL) and fed to a DataSketches HLL sketch
    with 2^lg_k buckets: about 0.8% relative standard error for lg_k = 14, small counts
    nearly exact, and bounded memory per column however large the table.
    Columns: column_name, distinct_values.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = nan_to_null(F.col(f.name)) if _is_fractional(f.dataType) else F.col(f.name)
        sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"d{i}"))
    wide = df.agg(*aggs)
    rows = [(f.name, [F.col(f"d{i}").cast("bigint")]) for i, f in enumerate(df.schema.fields)]
    return _stack(wide, rows, ["column_name", "distinct_values"])


def _min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its minimum and maximum (NULL and NaN skipped)."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return _stack(wide, [(c, [F.col(f"lo{i}"), F.col(f"hi{i}")]) for i, c in enumerate(columns)],
                  ["column_name", "lo", "hi"])


def equal_width_bin(x, lo, hi, bins: int):
    """Bin 1..bins of equal width between lo and hi; hi falls in the last bin, and a constant
    column puts everything in bin 1."""
    raw = F.lit(1) + F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.lit(bins), raw.cast("int"))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width counts per column, empty bins included.

    Columns: column_name, bin, lower, upper, n.
    """
    spark = df.sparkSession
    bounds = _min_max(df, columns).filter(F.col("lo").isNotNull())
    long = unpivot_measures(df, columns).filter(F.col("value").isNotNull())
    # One row per column: the bounds table is as small as the column list.
    counted = (long.join(F.broadcast(bounds), "column_name")
               .withColumn("bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins))
               .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    span, nb = F.col("hi") - F.col("lo"), F.lit(float(bins))
    return (grid.join(counted, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * span / nb).alias("lower"),
                    (F.col("lo") + F.col("bin") * span / nb).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def class_means(df: DataFrame, columns: Sequence[str], label: str, z: float = 1.96) -> DataFrame:
    """Mean per label and column with a normal interval mean -/+ z * s / sqrt(n).

    Columns: <label>, column_name, n, mean, ci_low, ci_high (interval NULL below 2 values).
    """
    long = (unpivot_measures(df, columns, [label])
            .filter(F.col(label).isNotNull() & F.col("value").isNotNull()))
    stats = long.groupBy(label, "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("s"))
    half = F.lit(z) * F.col("s") / F.sqrt(F.col("n"))
    valid = F.col("n") >= 2
    return stats.select(label, "column_name", "n", "mean",
                        F.when(valid, F.col("mean") - half).alias("ci_low"),
                        F.when(valid, F.col("mean") + half).alias("ci_high"))


def class_distribution(df: DataFrame, columns: Sequence[str], label: str,
                       points: int = 50) -> DataFrame:
    """Quartiles and a Gaussian kernel density curve per label and column.

    The curve is evaluated on ``points`` evenly spaced x between the column's overall minimum
    and maximum, with bandwidth h = s * n^(-1/5) (Scott's rule, s the class's sample standard
    deviation); density is NULL when n < 2 or h = 0. The kernel sum runs over distinct values
    with their multiplicities, so repeated values cost nothing extra.

    Columns: <label>, column_name, point, x, density, q25, q50, q75.
    """
    long = (unpivot_measures(df, columns, [label])
            .filter(F.col(label).isNotNull() & F.col("value").isNotNull()))
    bounds = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = long.groupBy(label, "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    bw = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    per_value = long.groupBy(label, "column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = bounds.select("column_name", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * step)
    # Groups x columns x points rows: bounded by the label and column lists.
    curve_in = (per_value.join(F.broadcast(bw.select(label, "column_name", "n", "h")), [label, "column_name"])
                .join(F.broadcast(grid.select("column_name", "point", "x")), "column_name"))
    zval = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.exp(-zval * zval / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    curve = (curve_in.filter((F.col("n") >= 2) & (F.col("h") > 0))
             .groupBy(label, "column_name", "point")
             .agg((F.sum(F.col("c") * kernel) / F.first("n")).alias("density")))
    quart = (column_quantiles(df.filter(F.col(label).isNotNull()), columns, [0.25, 0.5, 0.75], [label])
             .groupBy(label, "column_name")
             .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n)
                    for q, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]))
    frame = (bw.select(label, "column_name")
             .join(F.broadcast(grid.select("column_name", "point", "x")), "column_name"))
    return (frame.join(curve, [label, "column_name", "point"], "left")
            .join(quart, [label, "column_name"], "left")
            .select(label, "column_name", F.col("point").cast("int").alias("point"), "x", "density",
                    "q25", "q50", "q75"))


def iqr_fences(df: DataFrame, columns: Sequence[str], factor: float = 1.5,
               decimals: int = 9) -> DataFrame:
    """Exact Q1 and Q3 per column and the fences Q1 - f*IQR, Q3 + f*IQR, all rounded.

    Columns: column_name, q1, median, q3, lower_fence, upper_fence.
    """
    q = (column_quantiles(df, columns, [0.25, 0.5, 0.75])
         .groupBy("column_name")
         .agg(round_to(F.max(F.when(F.col("q") == 0.25, F.col("value"))), decimals).alias("q1"),
              round_to(F.max(F.when(F.col("q") == 0.5, F.col("value"))), decimals).alias("median"),
              round_to(F.max(F.when(F.col("q") == 0.75, F.col("value"))), decimals).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "q1", "median", "q3",
                    round_to(F.col("q1") - F.lit(factor) * iqr, decimals).alias("lower_fence"),
                    round_to(F.col("q3") + F.lit(factor) * iqr, decimals).alias("upper_fence"))


def box_summary(df: DataFrame, columns: Sequence[str], factor: float = 1.5) -> DataFrame:
    """Box-plot figures per column: quartiles, whiskers (the extreme values on or inside the
    fences) and the number of values strictly outside them.

    Columns: column_name, q1, median, q3, lower_whisker, upper_whisker, outliers.
    """
    fences = iqr_fences(df, columns, factor)
    long = unpivot_measures(df, columns).filter(F.col("value").isNotNull())
    v, lo, hi = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    figures = (long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")),
                         "column_name")
               .groupBy("column_name")
               .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                    F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                    F.count(F.when((v < lo) | (v > hi), F.lit(1))).alias("outliers")))
    return (fences.join(figures, "column_name")
            .select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("bigint").alias("outliers")))


def pair_density(df: DataFrame, columns: Sequence[str], label: str, bins: int = 10) -> DataFrame:
    """Joint counts of every column pair (a before b in list order) per label on a bins x bins
    equal-width grid; only rows with both values and a label count, only non-empty cells return.

    Columns: column_a, column_b, <label>, bin_a, bin_b, n.
    """
    bounds = {r["column_name"]: (r["lo"], r["hi"]) for r in _min_max(df, columns).collect()}
    binned = {}
    for c in columns:
        lo, hi = bounds[c]
        v = nan_to_null(F.col(c).cast("double"))
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        else:
            binned[c] = F.when(v.isNotNull(), equal_width_bin(v, F.lit(lo), F.lit(hi), bins))
    # Each value is binned once, and rows with equal bins are counted before they are dealt to the
    # pairs. A cell of a pair's grid is one number until the cells are counted.
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    rows = df.filter(F.col(label).isNotNull()).select(label, *[binned[c].cast("long").alias(f"_b{i}") for i, c in enumerate(columns)])
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))
    side = bins + 1
    cells = F.array(*[(F.lit(p * side) + F.col(f"_b{i}")) * side + F.col(f"_b{j}") for p, (i, j) in enumerate(pairs)])
    counts = (rows.select(label, "_rows", F.explode(cells).alias("_cell")).filter(F.col("_cell").isNotNull())
              .groupBy(label, "_cell").agg(F.sum("_rows").alias("n")))
    pair = F.expr(f"int(_cell div {side * side})")
    name = lambda end: F.get(F.array(*[F.lit(columns[p[end]]) for p in pairs]), pair)
    return counts.select(name(0).alias("column_a"), name(1).alias("column_b"), label,
                         F.expr(f"int(_cell div {side} % {side})").alias("bin_a"), F.expr(f"int(_cell % {side})").alias("bin_b"), "n")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    NULL when fewer than 2 rows have both values or either column is constant over them; the
    diagonal is exactly 1 otherwise.

    Rows are grouped by their pattern of missing values, and each group sums the values, their
    squares and cross products after centring on the column means (for numerical stability).
    A pair's figures are the sums over the patterns in which both columns are present, so two
    scans give every pair, and only one row per missing-value pattern (at most 2^columns, in
    practice a handful) reaches the driver.

    Columns: column_a, column_b, corr.
    """
    spark = df.sparkSession
    cols = list(columns)
    vals = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    means_row = df.agg(*[F.avg(vals[c]).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    means = [means_row[f"m{i}"] or 0.0 for i in range(len(cols))]
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(vals[c].isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    centred = df.select(mask.alias("mask"),
                        *[(vals[c] - F.lit(means[i])).alias(f"d{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(cols)):
        aggs += [F.sum(f"d{i}").alias(f"s{i}"), F.min(f"d{i}").alias(f"lo{i}"),
                 F.max(f"d{i}").alias(f"hi{i}")]
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"p{i}_{j}"))
    groups = centred.groupBy("mask").agg(*aggs).collect()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo_i, hi_i = min(i, j), max(i, j)
            n = sa = sb = qaa = qbb = qab = 0.0
            mins_a, maxs_a, mins_b, maxs_b = [], [], [], []
            for g in groups:
                if not (g["mask"] >> i) & 1 or not (g["mask"] >> j) & 1:
                    continue
                n += g["n"]
                sa += g[f"s{i}"]
                sb += g[f"s{j}"]
                qaa += g[f"p{i}_{i}"]
                qbb += g[f"p{j}_{j}"]
                qab += g[f"p{lo_i}_{hi_i}"]
                mins_a.append(g[f"lo{i}"])
                maxs_a.append(g[f"hi{i}"])
                mins_b.append(g[f"lo{j}"])
                maxs_b.append(g[f"hi{j}"])
            corr = None
            if n >= 2 and min(mins_a) < max(maxs_a) and min(mins_b) < max(maxs_b):
                sxx = qaa - sa * sa / n
                syy = qbb - sb * sb / n
                sxy = qab - sa * sb / n
                if i == j:
                    corr = 1.0
                elif sxx > 0 and syy > 0:
                    corr = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
            out.append((a, b, corr))
    return spark.createDataFrame(out, "column_a string, column_b string, corr double")


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, minimum, maximum and sample standard deviation per column (one scan).

    Columns: column_name, mean, minimum, maximum, std_dev.
    """
    return numeric_moments(df, columns).select(
        "column_name", "mean", F.col("min").alias("minimum"), F.col("max").alias("maximum"),
        F.col("std").alias("std_dev"))


def grouped_describe(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """describe_numeric per group value, NULL group kept as its own group; every group gets a
    row per column, with NULL statistics when it has no value.

    Columns: <group>, column_name, rows, count, mean, std, min, q25, q50, q75, max.
    """
    gkey = "_grp"
    keyed = df.withColumn(gkey, F.struct(F.col(group).alias("g")))
    rows = keyed.groupBy(gkey).agg(F.count(F.lit(1)).alias("rows"))
    long = unpivot_measures(keyed, columns, [gkey])
    stats = (long.groupBy(gkey, "column_name")
             .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                  F.max("value").alias("max")))
    quart = (column_quantiles(keyed, columns, [0.25, 0.5, 0.75], [gkey])
             .groupBy(gkey, "column_name")
             .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n)
                    for q, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]))
    return (stats.join(rows, gkey).join(quart, [gkey, "column_name"], "left")
            .select(F.col(f"{gkey}.g").alias(group), "column_name", "rows", "count", "mean", "std",
                    "min", "q25", "q50", "q75", "max"))
