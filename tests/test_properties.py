"""Properties: results do not depend on partitioning, and distributed operators agree with
brute-force versions on random inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuvee.operators.keys import dense_row_key
from cuvee.operators.quantiles import approx_column_quantiles, exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.sampled_from([1, 3, 7]))
def test_exact_quantiles_match_numpy_in_both_paths(spark, xs, limit):
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    for resolve_limit in (10**6, limit):
        got = {r["q"]: r["value"] for r in exact_quantiles(df, "v", probs, resolve_limit=resolve_limit,
                                                           grid_size=8, accuracy=40).collect()}
        for q in probs:
            assert got[q] == pytest.approx(float(np.quantile(xs, q)), abs=1e-9)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_are_gap_free_and_partition_independent(spark, partitions):
    rng = np.random.default_rng(5)
    rows = [(int(a), float(b)) for a, b in zip(rng.integers(0, 20, 300), rng.normal(size=300))]
    rows += [(None, 1.0), (3, float("nan")), (3, float("nan"))]
    df = spark.createDataFrame(rows, "a long, b double").repartition(partitions)
    keyed = dense_row_key(df, ["a", "b"], num_partitions=partitions).orderBy("key").collect()
    assert [r["key"] for r in keyed] == list(range(len(rows)))
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0,
                                        np.isnan(r[1]), 0 if np.isnan(r[1]) else r[1]))
    assert [(r["a"], r["b"]) for r in keyed][:1] == [order[0]]
    got = [(r["a"], None if np.isnan(r["b"]) else r["b"]) for r in keyed]
    want = [(a, None if np.isnan(b) else b) for a, b in order]
    assert got == want


def test_approx_cuts_within_rank_error(spark):
    rng = np.random.default_rng(2)
    xs = np.round(rng.gamma(2.0, 3.0, size=20000), 2)
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    n = len(xs)
    for r in approx_column_quantiles(df, ["v"], [0.4, 0.6, 0.8], rank_error=0.001).collect():
        below = (xs < r["cut"]).sum()
        at_most = (xs <= r["cut"]).sum()
        assert below <= (r["q"] + 0.001) * n and at_most >= (r["q"] - 0.001) * n


def test_splits_are_disjoint_complete_and_order_free(spark):
    from cuvee.plans.readings import assign_split

    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in assign_split(df, "k").collect()}
    b = {r["k"]: r["split"] for r in assign_split(df.repartition(7).orderBy(F.rand(3)), "k").collect()}
    assert a == b and set(a.values()) == {"train", "test"} and len(a) == 2000
    share = sum(v == "test" for v in a.values()) / 2000
    assert 0.15 < share < 0.25
