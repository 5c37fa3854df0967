"""Values known at scoring time, drift of requests, and new lab files in the feature table."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cuvee.operators.as_of import join_as_of
from cuvee.plans import lab_refresh, monitoring, readings, wine_backfill
from cuvee.schemas import UPLOAD_HEADER, WINE_FEATURES
from cuvee.sources import store
from cuvee.sources.keyed_table import KeyConflict, current_rows
from cuvee.sources.tables import rules


def test_as_of_join_equals_a_lookup(spark):
    rng = random.Random(4)
    moment = lambda: dt.datetime(2025, rng.randint(1, 12), rng.randint(1, 3), rng.randint(0, 1))
    right = [(rng.choice([1, 1, 1, 2, 3, None]), moment(), rng.choice([None, 1.0, 2.0]), rng.choice(["a", "b", None])) for _ in range(300)]
    left = [(i, rng.choice([1, 1, 2, 3, 4, None]), None if rng.random() < 0.05 else moment()) for i in range(400)]
    got = join_as_of(spark.createDataFrame(left, "id int, k int, at timestamp"),
                     spark.createDataFrame(right, "k int, since timestamp, x double, y string"), "k", "at", "since", ["x", "y"], "later")
    low = lambda v: (v is not None, v)
    want = {}
    for i, k, at in left:
        own = [r for r in right if r[0] == k and None not in (k, at)]
        best = max((r for r in own if r[1] < at), key=lambda r: (r[1], low(r[2]) if r[2] else (False, 0), low(r[3]) if r[3] else (False, "")), default=None)
        want[i] = (k, at, *(best[1:] if best else (None,) * 3), any(r[1] >= at for r in own))
    assert {r["id"]: tuple(r)[1:] for r in got.collect()} == want and got.count() == len(left)


def test_features_at_scoring_keeps_every_log_row(spark, sf0001):
    rows = monitoring.features_at_scoring(spark, sf0001)
    assert rows.count() == monitoring.prediction_log_normalize(spark, sf0001).count()
    assert rows.where("received_at >= scored_at").count() == 0 and rows.where("received_at is not null").count() > 0


def test_request_drift_by_hand(spark, sf0001, monkeypatch):
    features = spark.createDataFrame([(i, *([1 + i % 2] + [1] * 10), 5) for i in range(4)], wine_backfill.FEATURE_COLUMNS)
    cuts = spark.createDataFrame([(c, q, q) for c in WINE_FEATURES[1:] for q in (0.4, 0.6, 0.8)], "column_name string, q double, cut double")
    monkeypatch.setattr(monitoring, "load_backfill", lambda *_: wine_backfill.BackfillTables(None, features, cuts))
    columns = ["requested_at", *WINE_FEATURES]
    may, june = dt.datetime(2026, 5, 31, 23), dt.datetime(2026, 6, 1)
    asked = [(may, "red", *[0.1] * 10), (may, "white", *[0.1] * 10), (june, "red", 0.9, float("nan"), None, *[0.5] * 7)]
    monkeypatch.setattr(monitoring, "read_table", lambda *_: spark.createDataFrame(
        asked, "requested_at timestamp, type string, " + ", ".join(f"{c} double" for c in columns[2:])))
    got = {(r["month"].month, r["feature"]): (r["requests"], r["drift"]) for r in monitoring.request_drift(spark, sf0001).collect()}
    assert len(got) == 22 and all(got[5, f] == (2, 0.0) for f in WINE_FEATURES)
    assert got[6, "type"] == (1, 0.5) and got[6, WINE_FEATURES[1]] == (1, 1.0)
    assert got[6, WINE_FEATURES[2]] == got[6, WINE_FEATURES[3]] == (0, None)


def test_refresh_adds_new_samples_once(spark, sf0001):
    """The uploaded files are made up for the test."""
    base = wine_backfill.load_backfill(spark, sf0001)
    sample = base.samples.join(base.features.select("key", "type", "quality"), "key").orderBy("key").first()
    line = lambda wine, change=0.0: ",".join(map(str, [("white", "red")[wine["type"] == 1], wine["fixed_acid"] + change, *wine[2:12], wine["quality"]]))
    body = lambda *lines: "\n".join([UPLOAD_HEADER, *lines])
    good = [(10, body(line(sample), line(sample, 0.001), line(sample, 0.002))), (11, body(line(sample, 0.002), line(sample, 0.003))), (12, body(line(sample, 0.004), "red,1"))]
    uploads = spark.createDataFrame(good, "upload_id bigint, body string")
    suite = rules(spark, sf0001, "wine_ranges")
    last = base.features.agg(F.max("key")).collect()[0][0]
    new = lambda frame: sorted((r["key"] - last, r["upload_id"], r["line_no"]) for r in frame.where("upload_id is not null").collect())
    first = new(lab_refresh.refresh_features(spark, sf0001, uploads.where("upload_id = 10"), suite))
    assert first == [(1, 10, 2), (2, 10, 3)]
    for _ in range(2):
        whole = lab_refresh.refresh_features(spark, sf0001, uploads, suite)
        assert new(whole) == [*first, (3, 11, 2)] and whole.count() == last + 4
    refused = spark.read.parquet(f"{wine_backfill.backfill_folder(spark, sf0001)}/refused_uploads").collect()
    assert [tuple(r) for r in refused] == [(12, "malformed lines")]


def test_deliveries_that_differ_in_the_file_conflict(spark):
    at = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(1, at, "a.csv"), (1, at, "b.csv"), (2, at, "a.csv"), (2, at, "a.csv")], "reading_id int, received_at timestamp, source_file string")
    assert "source_file" in readings.DELIVERY_COLUMNS
    with pytest.raises(KeyConflict, match=": 1$"):
        current_rows(rows, ["reading_id"], "received_at", ["reading_id"])


def test_appended_tables_stay_when_the_input_changes(spark, tmp_path):
    assert store.lasting_dir(spark, "log", f"{tmp_path}/a/") == store.lasting_dir(spark, "log", f"{tmp_path}/a") != store.lasting_dir(spark, "log", f"{tmp_path}/b")
