"""The backfill's tables change only when a run has written all of them."""

from __future__ import annotations

import pytest

from cuvee.plans import wine_backfill


def test_failed_rerun_leaves_the_tables_of_the_last_run(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    first = wine_backfill.run_wine_backfill(spark, data_dir)
    before = wine_backfill.load_backfill(spark, data_dir)

    def write_only_samples(tables, path):
        tables.samples.limit(1).write.parquet(f"{path}/wine_samples")
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(wine_backfill, "write_backfill", write_only_samples)
        with pytest.raises(OSError):
            wine_backfill.run_wine_backfill(spark, data_dir)
    assert wine_backfill.ensure_backfill(spark, data_dir) == first

    second = wine_backfill.run_wine_backfill(spark, data_dir)
    assert second != first and wine_backfill.ensure_backfill(spark, data_dir) == second
    after = wine_backfill.load_backfill(spark, data_dir)
    assert before.features.exceptAll(after.features).count() == 0 == after.features.exceptAll(before.features).count()
