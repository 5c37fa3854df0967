"""Edge cases of the exact semantics on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.functions import bin_by_cuts, clean_variety, encode_type, keyed_uniform, parse_log_time
from cuvee.operators import cleaning, profile
from cuvee.operators.quantiles import exact_quantiles
from cuvee.plans.monitoring import monitor_matrix
from cuvee.plans.wine_backfill import fit_cuts
from cuvee.sources import keyed_table


def values(spark, xs, name="x"):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], f"{name} double")


def test_interpolated_quartile(spark):
    out = exact_quantiles(values(spark, [1, 2, 3, 4]), "x", [0.25]).collect()
    assert out[0]["value"] == pytest.approx(1.75)


def test_quantiles_read_their_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def watch(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    df = values(spark, list(range(100)) * 3).mapInPandas(watch, "x double")
    out = {r["q"]: r["value"] for r in exact_quantiles(df, "x", [0.25, 0.5], resolve_limit=20, grid_size=8).collect()}
    assert out == {q: pytest.approx(float(np.quantile(list(range(100)) * 3, q))) for q in (0.25, 0.5)}
    assert seen.value == 300


def test_value_on_fence_is_dropped_by_filter_but_inside_box(spark):
    df = values(spark, list(range(1, 9)) + [13])
    kept, fences = cleaning.iqr_outlier_filter(df, ["x"])
    f = fences.collect()[0]
    assert (f["q1"], f["q3"]) == (3.0, 7.0)
    assert kept.count() == 8
    box = profile.box_summary(df, ["x"]).collect()[0]
    assert box["outliers"] == 0 and box["upper_whisker"] == 13.0


def test_zero_iqr_removes_every_row(spark):
    kept, _ = cleaning.iqr_outlier_filter(values(spark, [5, 5, 5, 5, 9]), ["x"])
    assert kept.count() == 0
    kept, _ = cleaning.iqr_outlier_filter(values(spark, [5, 5, 5, 5, 9]), ["x"], skip_zero_iqr=True)
    assert kept.count() == 5


def _bins(spark, xs):
    df = values(spark, xs)
    cuts = [r["cut"] for r in fit_cuts(df, ["x"]).orderBy("q").collect()]
    got = [r["b"] for r in df.select(bin_by_cuts("x", cuts).alias("b")).collect()]
    return cuts, got


def test_value_on_a_cut_takes_the_lower_bin(spark):
    cuts, got = _bins(spark, range(1, 12))
    assert cuts == [5.0, 7.0, 9.0]
    assert got == [1, 1, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_equal_cuts_leave_a_bin_empty(spark):
    cuts, got = _bins(spark, [1] * 7 + [2, 2, 3, 3])
    assert cuts == [1.0, 1.0, 2.0]
    assert sorted(set(got)) == [1, 3, 4]


def test_null_stays_null_in_bins(spark):
    df = values(spark, [None, 2.0])
    assert [r[0] for r in df.select(bin_by_cuts("x", [1.0, 2.0, 3.0])).collect()] == [None, 2]


def test_missing_values_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert cleaning.drop_null_rows(df, ["x"]).count() == 1


def test_default_category_code(spark):
    df = spark.createDataFrame([("red",), ("white",), ("Red",), (None,)], "t string")
    assert [r[0] for r in df.select(encode_type("t")).collect()] == [1, 2, 2, 2]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in profile.correlation_matrix(df, ["x", "y"]).collect()}
    assert got[("x", "y")] is None and got[("x", "x")] is None and got[("y", "y")] == 1.0


def test_correlation_pairwise_complete(spark):
    rows = [(1.0, 2.0, 1.0), (2.0, 4.1, None), (3.0, 5.9, 3.0), (None, 8.0, 4.0), (5.0, 9.7, 4.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    pairs = [(a, b) for a, b, _ in rows if a is not None and b is not None]
    n = len(pairs)
    ma, mb = sum(p[0] for p in pairs) / n, sum(p[1] for p in pairs) / n
    sxy = sum((a - ma) * (b - mb) for a, b in pairs)
    sxx = sum((a - ma) ** 2 for a, _ in pairs)
    syy = sum((b - mb) ** 2 for _, b in pairs)
    assert got[("a", "b")] == pytest.approx(sxy / math.sqrt(sxx * syy))
    assert got[("a", "b")] == got[("b", "a")]


def test_upsert_later_batch_wins_and_replay_changes_nothing(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    b0 = [(1, "a", t0, "b0"), (2, "b", t0, "b0")]
    b1 = [(2, "c", t1, "b1"), (3, "d", t1, "b1")]
    schema = "k long, v string, at timestamp, batch string"
    path = str(tmp_path / "table")
    keyed_table.write_batches(spark.createDataFrame(b0 + b1, schema), path, ["k"], "at", "batch")
    keyed_table.write_batches(spark.createDataFrame(b1, schema), path, ["k"], "at", "batch")
    cur = keyed_table.read_current(spark, path, ["k"], "at", "batch", ["k", "v"])
    assert sorted(tuple(r) for r in cur.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_conflicting_latest_rows_fail(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, "a", t), (7, "b", t), (8, "c", t), (8, "c", t)], "k long, v string, at timestamp")
    with pytest.raises(keyed_table.KeyConflict, match="7"):
        keyed_table.current_rows(df, ["k"], "at")


def test_monitor_gate_needs_enough_classes(spark):
    df = spark.createDataFrame([("m", 3, 5), ("m", 4, 5)], "model_name string, label long, prediction long")
    assert monitor_matrix(df, ["model_name"], min_classes=2).count() == 0
    assert monitor_matrix(df, ["model_name"], min_classes=1).count() == 9


def test_month_first_time_sorts_across_years(spark):
    df = spark.createDataFrame([("12/31/2023, 23:59:59",), ("01/01/2024, 00:00:01",), ("2024-01-01",)], "d string")
    got = [r[0] for r in df.select(parse_log_time("d")).collect()]
    assert got[2] is None and got[1] > got[0]


def test_variety_cleaning(spark):
    # Spellings made up for the test.
    df = spark.createDataFrame([(" Iris-setosa",), ("VERSICOLOR ",), ("virgínica",)], "v string")
    assert [r[0] for r in df.select(clean_variety("v")).collect()] == ["Setosa", "Versicolor", "Virgínica"]


def test_keyed_uniform_matches_formula(spark):
    import hashlib

    got = spark.range(5).select(keyed_uniform("id", "split").alias("u")).collect()
    for i, r in enumerate(got):
        want = int(hashlib.md5(f"42:split:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r["u"] == pytest.approx(want, abs=0)


def test_top_value_tie_goes_to_first_in_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("B",), (None,)], "t string")
    row = profile.describe_categorical(df, ["t"]).collect()[0]
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)


def test_histogram_constant_column_and_top_value(spark):
    const = profile.histogram(values(spark, [2.0, 2.0, 2.0]), ["x"], bins=4).orderBy("bin").collect()
    assert [r["n"] for r in const] == [3, 0, 0, 0]
    spread = profile.histogram(values(spark, [0.0, 1.0, 2.0, 4.0]), ["x"], bins=4).orderBy("bin").collect()
    assert [r["n"] for r in spread] == [1, 1, 1, 1] and spread[-1]["upper"] == 4.0


def test_upsert_replays_in_any_order_change_nothing(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(200):
        day = int(rng.integers(1, 6))
        rows.append((int(rng.integers(0, 40)), f"v{i}", dt.datetime(2024, 1, day, int(rng.integers(0, 24)), i % 60,
                                                                    tzinfo=dt.timezone.utc), f"b{day}"))
    schema = "k long, v string, at timestamp, batch string"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "t")
    keyed_table.write_batches(df, path, ["k"], "at", "batch")
    first = sorted(tuple(r) for r in keyed_table.read_current(spark, path, ["k"], "at", "batch", ["k", "v"]).collect())
    for b in ["b3", "b1", "b5", "b3"]:
        keyed_table.write_batches(df.filter(F.col("batch") == b), path, ["k"], "at", "batch")
    again = sorted(tuple(r) for r in keyed_table.read_current(spark, path, ["k"], "at", "batch", ["k", "v"]).collect())
    assert first == again
    latest = {}
    for k, v, at, _ in rows:
        if k not in latest or at > latest[k][1]:
            latest[k] = (v, at)
    assert first == sorted((k, v) for k, (v, _) in latest.items())


def test_pair_density_bins_each_value_once(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 2.0, 5), (0.0, 0.0, None, 2.0, 5), (4.0, 8.0, 3.0, 2.0, 5), (4.0, 8.0, 3.0, 2.0, None)],
                               "a double, b double, c double, d double, grade int")
    cells = profile.pair_density(df, ["a", "b", "c", "d"], "grade", bins=4)
    got = {(r["column_a"] + r["column_b"], r["grade"], r["bin_a"], r["bin_b"]): r["n"] for r in cells.collect()}
    assert got == {("ab", 5, 1, 1): 2, ("ab", 5, 4, 4): 1, ("ac", 5, 1, 1): 1, ("ac", 5, 4, 4): 1, ("ad", 5, 1, 1): 2, ("ad", 5, 4, 1): 1,
                   ("bc", 5, 1, 1): 1, ("bc", 5, 4, 4): 1, ("bd", 5, 1, 1): 2, ("bd", 5, 4, 1): 1, ("cd", 5, 1, 1): 1, ("cd", 5, 4, 1): 1}
    assert 0 < cells._jdf.queryExecution().optimizedPlan().toString().count("FLOOR(") <= 4
