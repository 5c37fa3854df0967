"""Monitoring jobs over the prediction logs: accuracy, confusion matrices, reports, the
dashboard's latest rows and the merge of stored history with a new batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.functions import nan_to_null
from cuvee.operators import evaluation
from cuvee.operators.as_of import join_as_of
from cuvee.plans.wine_backfill import cuts_by_column, encode_features, load_backfill
from cuvee.schemas import WINE_BINNED, WINE_FEATURES, WINE_MEASURES
from cuvee.sources import store
from cuvee.sources.prediction_log import IRIS_LOG_COLUMNS, normalize_log
from cuvee.sources.tables import read_table, table_path, wine_readings

# Parameters of the history merge: stored history ends before HISTORY_END, the new batch starts
# at BATCH_START, a week earlier, so the two overlap.
HISTORY_END = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
BATCH_START = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)
LOG_KEY = ["model_name", "model_version", "reading_id", "scored_at"]


def _logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw log rows (a write that landed twice counts once)."""
    return read_table(spark, data_dir, "wine_predictions").dropDuplicates()


def prediction_log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean log rows: real timestamps from the month-first text, copies removed."""
    return normalize_log(read_table(spark, data_dir, "wine_predictions"))


def _clean_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_log_normalize(spark, data_dir).filter(F.col("scored_at").isNotNull())


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct logged predictions per model and version (known labels only)."""
    return evaluation.accuracy(_logged(spark, data_dir), ["model_name", "model_version"]).select(
        "model_name", "model_version", "n", "correct", "accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by true and predicted grade per model over its full class grid."""
    return evaluation.confusion_counts(_logged(spark, data_dir), ["model_name"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with macro and weighted means."""
    conf = evaluation.confusion_counts(_logged(spark, data_dir), ["model_name"])
    return evaluation.classification_report(conf, ["model_name"])


def monitor_matrix(log: DataFrame, group_cols, min_classes: int = 2) -> DataFrame:
    """The monitor's confusion matrix with named axes, for groups with at least
    ``min_classes`` distinct predictions."""
    gated = evaluation.confusion_from_counts(evaluation.cell_counts(log, group_cols), group_cols, min_classes=min_classes)
    return gated.select(*group_cols, "label", "prediction",
                        F.concat(F.lit("True Quality: "), F.col("label").cast("string")).alias("true_name"),
                        F.concat(F.lit("Pred Quality: "), F.col("prediction").cast("string")).alias("pred_name"),
                        "n")


def monitor_report(spark: SparkSession, data_dir: str, min_classes: int = 2) -> DataFrame:
    """Confusion matrix of the whole log per model, once it predicts enough distinct grades,
    written as the monitor table that the dashboard reads."""
    path = monitor_table(spark, data_dir)
    monitor_matrix(_logged(spark, data_dir), ["model_name"], min_classes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monitor_table(spark: SparkSession, data_dir: str) -> str:
    """Folder of the monitor table of this prediction log."""
    log = store.input_fingerprint([table_path(data_dir, "wine_predictions")], "monitor-v1", spark)
    return f"{store.artifact_dir(spark, 'monitor_report', log)}/confusion_matrix"


def confusion_matrix_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide matrix per model: one row per true grade ('True Quality: q'), one column per
    predicted grade ('Pred Quality: q') over all grades seen in the log."""
    conf = evaluation.confusion_counts(_logged(spark, data_dir), ["model_name"])
    grades = sorted(r[0] for r in conf.select("prediction").distinct().collect())
    names = [f"Pred Quality: {g}" for g in grades]
    wide = (conf.withColumn("pred_name", F.concat(F.lit("Pred Quality: "), F.col("prediction").cast("string")))
            .groupBy("model_name", "label").pivot("pred_name", names).agg(F.sum("n")))
    return wide.select("model_name", F.concat(F.lit("True Quality: "), F.col("label").cast("string")).alias("true_name"),
                       *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n) for n in names])


def iris_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the whole iris log, only when exactly three species were predicted."""
    log = read_table(spark, data_dir, "iris_predictions").dropDuplicates()
    known = log.filter(F.col("label").isNotNull())
    conf = evaluation.confusion_counts(known, [])
    return evaluation.gate_on_predicted_classes(known, conf, [], exact_classes=3).select(
        "label", "prediction", "n")


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the most recent logged row by real time (ties by version, reading, prediction,
    then label with NULL lowest). A grouped struct max, so no window or sort of the log."""
    rows = _clean_timed(spark, data_dir)
    top = F.max(F.struct("scored_at", "model_version", "reading_id", "prediction", "label")).alias("t")
    return rows.groupBy("model_name").agg(top).select("model_name", "t.*")


def recent_predictions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` most recent rows of the whole log, ranked 1..n (a top-k, not a full sort)."""
    rows = _clean_timed(spark, data_dir)
    order = [F.desc("scored_at"), F.asc_nulls_first("model_name"), F.asc_nulls_first("model_version"),
             F.asc_nulls_first("reading_id"), F.asc_nulls_first("prediction"), F.asc_nulls_first("label")]
    top = rows.orderBy(*order).limit(n)
    # At most n rows: numbering them needs no partitioning.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "scored_at", "model_name", "model_version", "reading_id", "prediction", "label")


def merge_history(history: DataFrame, new: DataFrame, key=LOG_KEY) -> DataFrame:
    """History rows whose key is absent from the new batch, plus the new batch, each distinct
    row once: the overlap between the two is never counted twice."""
    return history.join(new.select(*key).distinct(), list(key), "left_anti").select(*new.columns) \
        .unionByName(new).dropDuplicates()


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history (before 2026-04-01) merged with a new batch that starts a week earlier."""
    rows = _clean_timed(spark, data_dir)
    history = rows.filter(F.col("scored_at") < F.lit(HISTORY_END))
    new = rows.filter(F.col("scored_at") >= F.lit(BATCH_START))
    return merge_history(history, new).select(
        "scored_at", "model_name", "model_version", "reading_id", "prediction", "label")


def monitor_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (UTC) accuracy per model over predictions with a known label."""
    rows = _clean_timed(spark, data_dir).withColumn("day", F.to_date("scored_at"))
    return (rows.groupBy("day", "model_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled"),
                 F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("correct"))
            .withColumn("accuracy", F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")))
            .select("day", "model_name", "rows", "labelled", "correct", "accuracy"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: log rows, distinct predicted grades and distinct wines scored."""
    log = read_table(spark, data_dir, "wine_predictions")
    return log.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("prediction").alias("distinct_predictions"),
        F.count_distinct("reading_id").alias("distinct_readings"))


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with the true grade of the wine it scored (latest delivery,
    largest grade among tied deliveries); unknown outcomes stay NULL."""
    log = read_table(spark, data_dir, "wine_predictions")
    readings = read_table(spark, data_dir, "wine_readings")
    outcome = readings.groupBy("reading_id").agg(
        F.max(F.struct("received_at", "quality")).alias("o")).select("reading_id", F.col("o.quality").alias("outcome"))
    return log.join(outcome, "reading_id", "left").select(
        "datetime", "model_name", "model_version", "reading_id", "prediction", "label", "outcome")


def iris_prediction_log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean iris log rows: real timestamps from the month-first text, copies removed."""
    return normalize_log(read_table(spark, data_dir, "iris_predictions"), IRIS_LOG_COLUMNS)


def iris_recent_predictions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` most recent clean rows of the iris log, ranked 1..n, for the iris dashboard."""
    rows = iris_prediction_log_normalize(spark, data_dir).filter(F.col("scored_at").isNotNull())
    order = [F.desc("scored_at"), F.asc_nulls_first("model_version"), F.asc_nulls_first("prediction"),
             F.asc_nulls_first("label")]
    top = rows.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "scored_at", "model_version", "prediction", "label")


def features_at_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with the wine's measurements as they were known when it was scored,
    and whether a later delivery followed."""
    return join_as_of(prediction_log_normalize(spark, data_dir), wine_readings(spark, data_dir), "reading_id",
                      "scored_at", "received_at", ["type", *WINE_MEASURES, "quality"], later="corrected_later")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wines that users ask about are from the training wines, per month and feature:
    half the sum of the differences between the shares of each bin (0 for equal distributions, 1
    for disjoint ones). The shares are saved."""
    tables = load_backfill(spark, data_dir)
    requests = read_table(spark, data_dir, "wine_requests").withColumns({c: nan_to_null(c) for c in WINE_BINNED})
    encoded = encode_features(requests, cuts_by_column(tables.cuts))
    bins = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.lit(v).alias("value"), F.col(f"{f}_{v}").alias("n"))
                               for f in WINE_FEATURES for v in ((1, 2) if f == "type" else (1, 2, 3, 4)))))
    counts = [F.count(F.when(F.col(f) == v, 1)).alias(f"{f}_{v}") for f in WINE_FEATURES for v in (1, 2, 3, 4)]

    def shares(rows: DataFrame, groups: list[str]) -> DataFrame:
        """One row per group, feature and value: the columns are counted in one aggregate."""
        cells = rows.groupBy(*groups).agg(*counts).select(*groups, bins.alias("b")).select(*groups, "b.*")
        total = F.sum("n").over(Window.partitionBy(*groups, "feature"))
        return cells.withColumns({"total": total, "share": F.when(total > 0, F.col("n") / total)})

    asked = shares(encoded.withColumn("month", F.trunc("requested_at", "month")), ["month"])
    trained = shares(tables.features, []).select("feature", "value", F.col("share").alias("training_share"))
    path = f"{store.lasting_dir(spark, 'request_shares', data_dir)}/shares"
    asked.join(trained, ["feature", "value"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("month", "feature").agg(
        F.max("total").alias("requests"), (F.sum(F.abs(F.col("share") - F.col("training_share"))) / 2).alias("drift"))
