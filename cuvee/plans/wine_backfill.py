"""The wine backfill: clean every raw reading once, key the survivors, fit the bin cut points
and write the two feature tables that training and scoring read.

Steps, in this order: drop rows with a missing value; keep the first delivery of each distinct
sample; drop rows on or beyond any 1.5 x IQR fence (fences fitted on the deduplicated rows,
before any removal); number the survivors 0..n-1 in arrival order; fit q40, q60 and q80 per
measurement on the survivors; replace each measurement by its right-closed bin 1..4 and the
type by its code. The fitted cuts are saved with the tables so that later scoring reuses them
instead of refitting.

Every run writes its tables into a new folder and names it in the completion marker last, so
readers see the tables of one whole run, also while another one writes or after it has failed.
Folders of earlier runs stay for whoever still reads them.

Outputs (in the job store, per input fingerprint and run):

* ``wine_samples``  key and the 11 cleaned, unbinned measurements
* ``wine_quality``  key, type code, the 10 bins and quality (total_sd is left out)
* ``cuts``          column_name, q, cut
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import bin_by_cuts, encode_type
from cuvee.operators import cleaning, profile
from cuvee.operators.keys import dense_row_key
from cuvee.operators.quantiles import column_quantiles
from cuvee.plans.readings import SAMPLE_COLUMNS, assign_split
from cuvee.schemas import WINE_BINNED, WINE_FEATURES, WINE_MEASURES
from cuvee.session import materialize
from cuvee.sources import store
from cuvee.sources.tables import table_path, wine_readings

# Probabilities of the cut points: bins x <= q40, (q40, q60], (q60, q80], > q80.
CUT_PROBS = [0.4, 0.6, 0.8]
CUT_DECIMALS = 9

FEATURE_COLUMNS = ["key"] + WINE_FEATURES + ["quality"]


@dataclass
class BackfillTables:
    samples: DataFrame
    features: DataFrame
    cuts: DataFrame


def fit_cuts(df: DataFrame, columns=WINE_BINNED, probs=CUT_PROBS) -> DataFrame:
    """Exact cut points per column, rounded to 9 decimals: ``(column_name, q, cut)``."""
    return (column_quantiles(df, columns, probs)
            .select("column_name", "q", F.round("value", CUT_DECIMALS).alias("cut")))


def cuts_by_column(cuts: DataFrame) -> dict[str, list[float]]:
    """Collect a cuts table (a few values per column) into ordered lists."""
    out: dict[str, list[tuple[float, float]]] = {}
    for r in cuts.collect():
        out.setdefault(r["column_name"], []).append((r["q"], r["cut"]))
    return {c: [cut for _, cut in sorted(v)] for c, v in out.items()}


def encode_features(df: DataFrame, cuts: dict[str, list[float]], type_col: str = "type") -> DataFrame:
    """Type text -> code (exactly 'red' is 1, else 2) and each binned measurement -> its bin
    (1 + cuts strictly below the value; NULL stays NULL). Other columns are kept."""
    binned = {c: bin_by_cuts(F.col(c), cuts[c]) for c in WINE_BINNED}
    return df.withColumns({type_col: encode_type(F.col(type_col)), **binned})


def clean_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps 1-3 of the backfill. Returns (survivors, fences)."""
    complete = cleaning.drop_null_rows(readings, SAMPLE_COLUMNS)
    samples = materialize(
        cleaning.drop_duplicate_samples(complete, SAMPLE_COLUMNS, ["received_at", "reading_id"]))
    kept, fences = cleaning.iqr_outlier_filter(samples, WINE_MEASURES)
    return kept, fences


def compute_backfill(spark: SparkSession, data_dir: str) -> BackfillTables:
    readings = wine_readings(spark, data_dir)
    kept, _ = clean_readings(readings)
    order = ["received_at", "reading_id"] + SAMPLE_COLUMNS
    keyed = materialize(dense_row_key(kept, order))
    cuts = materialize(fit_cuts(keyed))
    samples = keyed.select("key", *WINE_MEASURES)
    features = encode_features(keyed, cuts_by_column(cuts)).select(
        *[F.col(c).cast("bigint").alias(c) for c in FEATURE_COLUMNS])
    return BackfillTables(samples, features, cuts)


def _fingerprint(data_dir: str) -> str:
    return store.input_fingerprint([table_path(data_dir, "wine_readings")], "backfill-v2")


def backfill_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder of these inputs, the same for all runs."""
    return store.artifact_dir(spark, "wine_backfill", _fingerprint(data_dir))


def write_backfill(tables: BackfillTables, path: str) -> dict:
    tables.samples.write.mode("overwrite").parquet(os.path.join(path, "wine_samples"))
    tables.features.write.mode("overwrite").parquet(os.path.join(path, "wine_quality"))
    tables.cuts.write.mode("overwrite").parquet(os.path.join(path, "cuts"))
    return {"tables": ["wine_samples", "wine_quality", "cuts"]}


def run_wine_backfill(spark: SparkSession, data_dir: str) -> str:
    """Run the backfill and return the folder of its three tables, which replace those of earlier runs."""
    path = backfill_folder(spark, data_dir)
    run = f"run-{uuid.uuid4().hex}"
    info = write_backfill(compute_backfill(spark, data_dir), os.path.join(path, run))
    store.mark_complete(path, {**info, "run": run})
    return os.path.join(path, run)


def ensure_backfill(spark: SparkSession, data_dir: str) -> str:
    """Folder of the backfill tables for these inputs, running the backfill only if missing."""
    path = backfill_folder(spark, data_dir)
    if not store.is_complete(path):
        return run_wine_backfill(spark, data_dir)
    return os.path.join(path, store.read_marker(path)["run"])


def load_backfill(spark: SparkSession, data_dir: str) -> BackfillTables:
    path = ensure_backfill(spark, data_dir)
    return BackfillTables(spark.read.parquet(os.path.join(path, "wine_samples")),
                          spark.read.parquet(os.path.join(path, "wine_quality")),
                          spark.read.parquet(os.path.join(path, "cuts")))


def split_features(features: DataFrame, test_share: float = 0.2) -> DataFrame:
    """The feature table with the keyed 80/20 ``split`` column."""
    return assign_split(features, "key", test_share)


# ---- jobs ---------------------------------------------------------------------------------

def wine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill (replacing earlier output) and return the wine_quality feature rows."""
    path = run_wine_backfill(spark, data_dir)
    return spark.read.parquet(os.path.join(path, "wine_quality")).select(*FEATURE_COLUMNS)


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """q40, q60, q80 of every measurement over all raw readings, saved for later runs."""
    path = store.artifact_dir(spark, "quantile_cuts", store.input_fingerprint(
        [table_path(data_dir, "wine_readings")], "quantile-cuts-v1"))
    if not store.is_complete(path):
        fit_cuts(wine_readings(spark, data_dir), WINE_MEASURES).write.mode("overwrite").parquet(
            os.path.join(path, "cuts"))
        store.mark_complete(path)
    return spark.read.parquet(os.path.join(path, "cuts")).select("column_name", "q", "cut")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin and encode the current readings with the backfill's saved cuts and type mapping."""
    from cuvee.plans.readings import current_readings

    cuts = cuts_by_column(load_backfill(spark, data_dir).cuts)
    current = current_readings(spark, data_dir)
    return (encode_features(current, cuts)
            .select("reading_id", *[F.col(c).cast("bigint").alias(c) for c in WINE_FEATURES],
                    F.col("quality").cast("bigint").alias("quality")))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max and sample std of each cleaned measurement in wine_samples, saved as the
    statistics table that drives the wine generator."""
    path = ensure_backfill(spark, data_dir)
    stats_path = os.path.join(path, "feature_statistics")
    if not store.exists(spark, os.path.join(stats_path, "_SUCCESS")):
        samples = spark.read.parquet(os.path.join(path, "wine_samples"))
        profile.column_statistics(samples, WINE_MEASURES).write.mode("overwrite").parquet(stats_path)
    return spark.read.parquet(stats_path).select("column_name", "mean", "minimum", "maximum", "std_dev")


def training_snapshot(spark: SparkSession, data_dir: str, snapshot_id: int = 1) -> DataFrame:
    """Store the keyed 80/20 assignment of the feature table as snapshot ``snapshot_id``,
    partitioned by snapshot and split; rewriting a snapshot replaces only its partitions."""
    features = load_backfill(spark, data_dir).features
    snap = split_features(features).select("key", "split", F.lit(snapshot_id).cast("int").alias("snapshot_id"))
    path = os.path.join(store.store_root(spark), "training_snapshots", _fingerprint(data_dir))
    (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id", "split").parquet(path))
    return (spark.read.parquet(path).filter(F.col("snapshot_id") == snapshot_id)
            .select("key", "split", F.col("snapshot_id").cast("int").alias("snapshot_id")))


def learn_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn inclusive range rules from the training samples' own min and max per measurement,
    save them in the expectation-rules layout, and check the test samples against them."""
    from cuvee.operators.validation import check_ranges

    samples = split_features(load_backfill(spark, data_dir).samples)
    train = samples.filter(F.col("split") == "train")
    test = samples.filter(F.col("split") == "test")
    bounds = profile.numeric_moments(train, WINE_MEASURES).select(
        "column_name", F.col("min").alias("min_value"), F.col("max").alias("max_value"))
    rules = bounds.select(F.lit("wine_learned").alias("suite_name"), "column_name", "min_value",
                          "max_value", F.lit("STRICT").alias("policy"))
    rules_path = os.path.join(ensure_backfill(spark, data_dir), "learned_rules")
    rules.write.mode("overwrite").parquet(rules_path)
    report = check_ranges(test, spark.read.parquet(rules_path))
    return report.select("column_name", "min_value", "max_value", "checked", "failed")
