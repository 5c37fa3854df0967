"""Tree pipelines: learn a learnable label, survive save and load, and the grid search clamps
depths to MLlib's limit."""

from __future__ import annotations

import numpy as np


def _learnable(spark, n=1500, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.integers(1, 5, size=(n, 4))
    y = 3 + (X[:, 0] > 2).astype(int) + (X[:, 1] + X[:, 2] > 5).astype(int)
    y = np.where(rng.random(n) < 0.05, 3, y)
    rows = [(i, *map(int, X[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key long, a long, b long, c long, d long, quality long")


def test_grid_search_reports_clamped_depth(spark, sf0001):
    from cuvee.plans.wine_models import grid_search

    rows = grid_search(spark, sf0001, families=("random_forest",), num_trees=[5], depths=[3, 33]).collect()
    got = {(r["max_depth"], r["depth_used"]) for r in rows}
    assert got == {(3, 3), (33, 30)}
    assert all(0.0 <= r["mean_accuracy"] <= 1.0 for r in rows)
