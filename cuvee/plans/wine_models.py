"""Wine classifiers: training, registry, holdout evaluation, batch scoring, the daily
generated rows and request scoring.

Models are fitted on the training split of the backfilled feature table (keyed draw, 20% test)
over type and the 10 bins; the key travels with each row and is never a feature. Each fitted
model is saved in the job store with its name, version, holdout accuracy and input schema, once
per input fingerprint, and every scoring job loads the saved model once per run.
"""

from __future__ import annotations

import datetime as dt
import functools
import json

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import evaluation, trees
from cuvee.operators.neighbors import approx_knn_predict, knn_predict
from cuvee.operators.synthetic import synthesize_from_stats
from cuvee.plans import wine_backfill as bf
from cuvee.plans.monitoring import monitor_matrix
from cuvee.schemas import IRIS_MEASURES, WINE_FEATURES, WINE_MEASURES
from cuvee.sources import store
from cuvee.sources.tables import read_table, table_path

MODEL_VERSION = 1
KNN_NEIGHBOURS = 4
SWEEP_KS = [2, 4, 6, 8, 10, 12]

# How each model is fitted on the training rows.
FITTERS = {
    "gradient_boosting": lambda train: trees.fit_classifier(
        trees.distinct_rows(train, WINE_FEATURES, "quality"), WINE_FEATURES, "quality",
        trees.gradient_boosting(num_stages=85, max_depth=10, learning_rate=0.1, seed=25)),
    "random_forest": lambda train: trees.fit_classifier(
        train, WINE_FEATURES, "quality", trees.random_forest(num_trees=139, max_depth=13, seed=38)),
}


def predict(model: PipelineModel, df: DataFrame, output_col: str = "prediction") -> DataFrame:
    return trees.predict(model, df, output_col=output_col)


def predict_complete(model: PipelineModel, df: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Predictions for the rows with all features, NULL for the others."""
    complete = functools.reduce(Column.__and__, (F.col(c).isNotNull() for c in WINE_FEATURES))
    scored = predict(model, df.where(complete), output_col)
    return scored.unionByName(df.where(~complete).withColumn(output_col, F.lit(None).cast("bigint")))


def _fp(data_dir: str) -> str:
    return store.input_fingerprint([table_path(data_dir, "wine_readings")], "models-v3")


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{store.store_root(spark)}/models/{name}/v{MODEL_VERSION}/{_fp(data_dir)}"


def split_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features = bf.split_features(bf.load_backfill(spark, data_dir).features)
    return (features.filter(F.col("split") == "train").drop("split"),
            features.filter(F.col("split") == "test").drop("split"))


def train_and_register(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fit model ``name`` on the training rows, save it, check that the reloaded model
    predicts like the fitted one, and record its holdout accuracy and input schema."""
    train, test = split_tables(spark, data_dir)
    model = FITTERS[name](train)
    path = model_dir(spark, data_dir, name)
    model.write().overwrite().save(f"{path}/model")
    reloaded = PipelineModel.load(f"{path}/model")
    scored = predict(reloaded, test).cache()
    fitted = predict(model, test).select("key", F.col("prediction").alias("fitted"))
    mismatches = scored.join(fitted, "key").filter(~F.col("prediction").eqNullSafe(F.col("fitted"))).count()
    if mismatches:
        raise RuntimeError(f"{name}: reloaded model disagrees on {mismatches} rows")
    acc = scored.agg(F.avg((F.col("prediction") == F.col("quality")).cast("double"))).collect()[0][0]
    scored.unpersist()
    meta = {"name": name, "version": MODEL_VERSION, "accuracy": acc,
            "input_schema": json.loads(train.select(*WINE_FEATURES).schema.json()),
            "label": "quality", "trained_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    store.mark_complete(path, meta, spark)
    return path


def ensure_model(spark: SparkSession, data_dir: str, name: str) -> str:
    path = model_dir(spark, data_dir, name)
    if not store.is_complete(path, spark):
        train_and_register(spark, data_dir, name)
    return path


def load_model(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    return PipelineModel.load(f"{ensure_model(spark, data_dir, name)}/model")


def holdout_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Test rows scored by the saved (reloaded) model: key, label, prediction."""
    _, test = split_tables(spark, data_dir)
    model = load_model(spark, data_dir, name)
    return predict(model, test).select("key", F.col("quality").alias("label"), "prediction")


def knn_holdout(spark: SparkSession, data_dir: str, k: int = KNN_NEIGHBOURS) -> DataFrame:
    train, test = split_tables(spark, data_dir)
    scored = knn_predict(test, train, WINE_FEATURES, "quality", "key", [k])
    return scored.select("key", F.col("quality").alias("label"), "prediction")


# ---- jobs ---------------------------------------------------------------------------------

def random_forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest (139 trees, depth 13, seed 38); predict the test rows with the
    reloaded model."""
    train_and_register(spark, data_dir, "random_forest")
    return holdout_predictions(spark, data_dir, "random_forest")


def gradient_boosting_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted trees (85 stages, depth 10, learning rate 0.1, seed 25); predict
    the test rows with the reloaded model."""
    train_and_register(spark, data_dir, "gradient_boosting")
    return holdout_predictions(spark, data_dir, "gradient_boosting")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority grade of the 4 nearest training rows for each test row."""
    return knn_holdout(spark, data_dir, KNN_NEIGHBOURS)


def approx_knn_classify(spark: SparkSession, data_dir: str, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """Approximate 4-NN grade of each test row: an inverted-file search over k-means cells of
    the training vectors, for training sets too large for an exact distance join."""
    train, test = split_tables(spark, data_dir)
    scored = approx_knn_predict(test, train, WINE_FEATURES, "quality", "key", k)
    return scored.select("key", F.col("quality").alias("label"), "prediction")


def knn_k_sweep(spark: SparkSession, data_dir: str, ks=SWEEP_KS) -> DataFrame:
    """Train and test accuracy and their sum for each k (one neighbour search at the largest
    k serves every k; training rows count themselves as neighbours). The result is saved."""
    path = _sweep_path(spark, data_dir)
    _sweep(spark, data_dir, ks).write.mode("overwrite").parquet(f"{path}/sweep")
    store.mark_complete(path, {"ks": list(ks)}, spark)
    return spark.read.parquet(f"{path}/sweep")


def _sweep_path(spark: SparkSession, data_dir: str) -> str:
    return store.artifact_dir(spark, "knn_k_sweep", _fp(data_dir))


def _sweep(spark: SparkSession, data_dir: str, ks: list[int]) -> DataFrame:
    train, test = split_tables(spark, data_dir)
    both = (train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))))
    scored = knn_predict(both, train, WINE_FEATURES, "quality", "key", ks)
    aggs = []
    for k in ks:
        hit = (F.col(f"prediction_{k}") == F.col("quality")).cast("double")
        aggs += [F.avg(F.when(F.col("split") == "train", hit)).alias(f"tr{k}"),
                 F.avg(F.when(F.col("split") == "test", hit)).alias(f"te{k}")]
    wide = scored.agg(*aggs)
    structs = [F.struct(F.lit(k).cast("int").alias("k"), F.col(f"tr{k}").alias("train_accuracy"),
                        F.col(f"te{k}").alias("test_accuracy"),
                        (F.col(f"tr{k}") + F.col(f"te{k}")).alias("total")) for k in ks]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the swept k by test accuracy (then k) and mark the best one. A saved sweep of the
    same readings is used again."""
    path = _sweep_path(spark, data_dir)
    saved = store.is_complete(path, spark) and store.read_marker(path, spark)["ks"] == SWEEP_KS
    sweep = (spark.read.parquet(f"{path}/sweep") if saved else knn_k_sweep(spark, data_dir)).collect()
    ordered = sorted(sweep, key=lambda r: (-r["test_accuracy"], r["k"]))
    rows = [(r["k"], r["test_accuracy"], i + 1, i == 0) for i, r in enumerate(ordered)]
    return spark.createDataFrame(rows, "k int, test_accuracy double, rank int, best boolean")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved boosting model once and predict every row of the feature table."""
    model = load_model(spark, data_dir, "gradient_boosting")
    features = bf.load_backfill(spark, data_dir).features
    return predict(model, features).select("key", "prediction")


def wine_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and register the boosting, forest and 4-NN models on the keyed split, and
    store the split as training snapshot 1."""
    bf.training_snapshot(spark, data_dir, 1)
    rows = []
    for name in ["gradient_boosting", "random_forest"]:
        path = ensure_model(spark, data_dir, name)
        rows.append((name, store.read_marker(path, spark)))
    knn = knn_holdout(spark, data_dir).cache()
    acc = knn.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.count(F.lit(1))).collect()[0]
    train, _ = split_tables(spark, data_dir)
    knn_path = f"{store.store_root(spark)}/models/knn/v{MODEL_VERSION}/{_fp(data_dir)}"
    train.write.mode("overwrite").parquet(f"{knn_path}/training_rows")
    store.mark_complete(knn_path, {"name": "knn", "version": MODEL_VERSION, "k": KNN_NEIGHBOURS,
                                   "accuracy": acc[0], "input_schema": json.loads(
                                       train.select(*WINE_FEATURES).schema.json())}, spark)
    test_rows = acc[1]
    out = [(name, MODEL_VERSION, test_rows, meta["accuracy"]) for name, meta in rows]
    out.append(("knn", MODEL_VERSION, test_rows, acc[0]))
    return spark.createDataFrame(out, "model_name string, model_version int, test_rows bigint, accuracy double")


def _log_predictions(spark: SparkSession, data_dir: str, scored: DataFrame, run_id: str, model_name: str) -> None:
    """Append scored rows (key, prediction, label) to the prediction log, stamped with run time,
    model name and version; a replayed run id replaces its own rows. Then write the 4 most recent
    log rows and the confusion matrix of the whole log once at least 2 grades were predicted."""
    now, folder = dt.datetime.now(dt.timezone.utc), store.lasting_dir(spark, "wine_monitor", data_dir)
    (scored.withColumns({"scored_at": F.lit(now), "model_name": F.lit(model_name), "model_version": F.lit(MODEL_VERSION),
                         "run_id": F.lit(run_id)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{folder}/prediction_log"))
    log = spark.read.parquet(f"{folder}/prediction_log")
    (log.orderBy(F.desc("scored_at"), F.asc("model_name"), F.asc("key")).limit(4)
     .write.mode("overwrite").parquet(f"{folder}/recent"))
    monitor_matrix(log, ["model_name"], min_classes=2).write.mode("overwrite").parquet(f"{folder}/confusion_matrix")


def wine_batch_inference(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         model_name: str = "gradient_boosting") -> DataFrame:
    """Daily scoring run: predict every backfilled row with the registered model (loaded once), log
    the predictions with their true grades and refresh the monitor outputs."""
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H%M%S")
    features = bf.load_backfill(spark, data_dir).features
    scored = predict(load_model(spark, data_dir, model_name), features).select("key", "prediction", F.col("quality").alias("label"))
    _log_predictions(spark, data_dir, scored, run_id, model_name)
    return scored


ADDED_COLUMNS = ", ".join(["key bigint", "row_id bigint", *(f"{c} bigint" for c in WINE_FEATURES), "quality bigint",
                           "label_source string", "run_id string"])


def additions_path(spark: SparkSession, data_dir: str, branch: str = "main") -> str:
    """Rows appended to a branch of wine_quality after the backfill, partitioned by run id."""
    return f"{store.store_root(spark)}/wine_quality_additions/{_fp(data_dir)}/{branch}"


def _added_rows(spark: SparkSession, data_dir: str, branch: str = "main") -> DataFrame:
    path = additions_path(spark, data_dir, branch)
    if not store.exists(spark, path):
        return spark.createDataFrame([], ADDED_COLUMNS)
    return spark.read.schema(ADDED_COLUMNS).parquet(path)


def wine_quality(spark: SparkSession, data_dir: str, branch: str = "main") -> DataFrame:
    """The whole feature table: the backfilled rows, graded in the lab, and all rows that later runs
    appended to the branch. ``run_id`` is NULL in backfilled rows."""
    backfilled = bf.load_backfill(spark, data_dir).features.withColumn("label_source", F.lit("lab"))
    return backfilled.unionByName(_added_rows(spark, data_dir, branch).drop("row_id"), allowMissingColumns=True)


def _next_key(spark: SparkSession, data_dir: str, run_id: str) -> int:
    """1 + the largest key of the table without the rows that ``run_id`` is about to replace."""
    others = wine_quality(spark, data_dir).filter(~F.col("run_id").eqNullSafe(F.lit(run_id)))
    return others.agg(F.coalesce(F.max("key"), F.lit(-1))).collect()[0][0] + 1


def _append_rows(rows: DataFrame, spark: SparkSession, data_dir: str, run_id: str, branch: str = "main") -> DataFrame:
    """Append the rows under ``run_id``, replacing those of an earlier run of that id."""
    (rows.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(additions_path(spark, data_dir, branch)))
    return _added_rows(spark, data_dir, branch).filter(F.col("run_id") == run_id).drop("run_id")


def prepare_generated(raw: DataFrame, cuts: dict, first_key: int) -> DataFrame:
    """Generated wines -> feature rows: bins from the saved cuts, type code, total_sd dropped,
    key = first_key + row_id."""
    encoded = bf.encode_features(raw, cuts)
    return encoded.select((F.lit(first_key) + F.col("row_id")).cast("bigint").alias("key"), "row_id",
                          *[F.col(c).cast("bigint").alias(c) for c in WINE_FEATURES])


def synthesize_wines(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """``n`` wines drawn from the stored statistics of the cleaned samples."""
    stats = bf.feature_statistics(spark, data_dir)
    return synthesize_from_stats(spark, stats, WINE_MEASURES, n)


def pseudo_label(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """Prepare generated wines with the saved transforms, label each with the majority grade of
    its 4 nearest wine_quality rows, mark the label as model-made and append the rows to
    wine_quality."""
    tables = bf.load_backfill(spark, data_dir)
    cuts = bf.cuts_by_column(tables.cuts)
    first = _next_key(spark, data_dir, "pseudo-label")
    rows = prepare_generated(synthesize_wines(spark, data_dir, n), cuts, first)
    labelled = knn_predict(rows, tables.features, WINE_FEATURES, "quality", "key", [KNN_NEIGHBOURS],
                           prediction_prefix="quality")
    out = labelled.select("key", "row_id", *WINE_FEATURES, F.col("quality").cast("bigint").alias("quality"),
                          F.lit("model").alias("label_source"))
    return _append_rows(out, spark, data_dir, "pseudo-label")


def wine_daily_features(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        n: int = 10_000) -> DataFrame:
    """Daily run: generate ``n`` wines from the stored statistics, bin and encode them with the
    saved cuts, label them with the registered boosting model and append them to wine_quality
    with the next free keys; a rerun of the same run id replaces its rows."""
    run_id = run_id or dt.date.today().isoformat()
    tables = bf.load_backfill(spark, data_dir)
    cuts = bf.cuts_by_column(tables.cuts)
    first = _next_key(spark, data_dir, f"daily-{run_id}")
    raw = synthesize_from_stats(spark, bf.feature_statistics(spark, data_dir), WINE_MEASURES, n)
    rows = prepare_generated(raw, cuts, first)
    model = load_model(spark, data_dir, "gradient_boosting")
    labelled = predict(model, rows, output_col="quality")
    out = labelled.select("key", "row_id", *WINE_FEATURES, "quality", F.lit("model").alias("label_source"))
    return _append_rows(out, spark, data_dir, f"daily-{run_id}").drop("row_id")


def score_requests(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Raw requests -> saved type code and bins -> majority grade of the 4 nearest wine_quality
    rows (NULL when any bin is NULL). total_sd is ignored."""
    tables = bf.load_backfill(spark, data_dir)
    cuts = bf.cuts_by_column(tables.cuts)
    encoded = bf.encode_features(requests, cuts).select(
        "request_id", *[F.col(c).cast("bigint").alias(c) for c in WINE_FEATURES])
    return knn_predict(encoded, tables.features, WINE_FEATURES, "quality", "key", [KNN_NEIGHBOURS])


def score_wine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw request typed into the form."""
    return score_requests(spark, data_dir, read_table(spark, data_dir, "wine_requests")).select(
        "request_id", *WINE_FEATURES, "prediction")


def wine_daily_cycle(spark: SparkSession, data_dir: str, run_id: str | None = None, n: int = 10_000) -> DataFrame:
    """One whole day on a branch of the feature table of its own: append ``n`` generated wines that
    the forest graded, score the entire table with the boosting model, log the scores of the new
    wines and refresh the monitor. Wines with a missing bin get neither grade nor prediction."""
    run_id = f"cycle-{run_id or dt.date.today().isoformat()}"
    tables = bf.load_backfill(spark, data_dir)
    first = tables.features.agg(F.coalesce(F.max("key"), F.lit(-1))).collect()[0][0] + 1
    raw = synthesize_from_stats(spark, bf.feature_statistics(spark, data_dir), WINE_MEASURES, n)
    rows = prepare_generated(raw, bf.cuts_by_column(tables.cuts), first)
    graded = predict_complete(load_model(spark, data_dir, "random_forest"), rows, "quality")
    _append_rows(graded.select("key", "row_id", *WINE_FEATURES, "quality", F.lit("model").alias("label_source")),
                 spark, data_dir, run_id, branch=run_id)
    table = wine_quality(spark, data_dir, branch=run_id)
    scored = predict_complete(load_model(spark, data_dir, "gradient_boosting"), table).select(
        "key", "label_source", F.col("quality").alias("label"), "prediction")
    _log_predictions(spark, data_dir, scored.where("label_source = 'model'").select("key", "prediction", "label"),
                     run_id, "gradient_boosting")
    return scored


def model_holdouts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Label and prediction of every holdout row, by model; wine grades as numbers, iris varieties
    as text."""
    from cuvee.plans.iris import iris_training

    return {**{name: holdout_predictions(spark, data_dir, name) for name in FITTERS},
            "knn": knn_holdout(spark, data_dir), "iris_model": iris_training(spark, data_dir)}


def _holdout_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows per model, label and prediction."""
    rows = [df.select(F.lit(name).alias("model_name"), F.col("label").cast("string").alias("label"),
                      F.col("prediction").cast("string").alias("prediction"))
            for name, df in model_holdouts(spark, data_dir).items()]
    return evaluation.cell_counts(functools.reduce(DataFrame.unionByName, rows), ["model_name"])


def model_scoreboard(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Holdout accuracy, name, version and input schema of every model, appended to the
    scoreboard table; a repeated ``run_id`` replaces its own rows."""
    wine = ",".join(f"{c}:bigint" for c in WINE_FEATURES)
    schemas = {**dict.fromkeys([*FITTERS, "knn"], wine), "iris_model": ",".join(f"{c}:double" for c in IRIS_MEASURES)}
    counts = _holdout_cells(spark, data_dir).groupBy("model_name").agg(
        F.sum("n").alias("test_rows"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"))
    board = (spark.createDataFrame(list(schemas.items()), "model_name string, input_schema string").join(counts, "model_name", "left")
             .select(F.lit(run_id).cast("int").alias("run_id"), "model_name", F.lit(MODEL_VERSION).alias("model_version"),
                     F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
                     (F.col("correct") / F.col("test_rows")).alias("accuracy"), "input_schema"))
    path = store.lasting_dir(spark, "model_scoreboard", data_dir)
    (board.withColumn("run", F.col("run_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(path))
    return spark.read.parquet(path).filter(F.col("run") == run_id).drop("run")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of every class of every model on its holdout rows, with
    plain and weighted means. The confusion matrices are saved with the models."""
    cells = evaluation.confusion_from_counts(_holdout_cells(spark, data_dir), ["model_name"])
    (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_name")
     .parquet(f"{store.store_root(spark)}/models/confusion_matrices/{_fp(data_dir)}"))
    counts = cells.select("model_name", F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted")))).alias("c"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("hits"))
    totals = counts.groupBy("model_name", F.col("c.class").alias("class")).agg(
        F.sum("c.support").alias("support"), F.sum("c.predicted").alias("predicted"),
        (F.sum("hits") / 2).cast("bigint").alias("correct"))  # each cell stands in both halves
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    per_class = (totals.withColumn("precision", share(F.col("correct"), F.col("predicted")))
                 .withColumn("recall", share(F.col("correct"), F.col("support")))
                 .withColumn("f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
    columns = ["model_name", "class", "precision", "recall", "f1", "support", "predicted", "correct"]
    sums = [F.sum(c).cast("bigint").alias(c) for c in columns[5:]]
    means = {"macro avg": F.avg, "weighted avg": lambda c: F.sum(F.col(c) * F.col("support")) / F.sum("support")}
    averages = [per_class.groupBy("model_name").agg(*(mean(c).alias(c) for c in columns[2:5]), *sums)
                .withColumn("class", F.lit(name)).select(columns) for name, mean in means.items()]
    return functools.reduce(DataFrame.unionByName, averages, per_class.select(columns))


# Grid of the cross-validated search: tree counts 25, 45, ..., 145 and depths 3, 13, ..., 53.
GRID_TREES = list(range(25, 146, 20))
GRID_DEPTHS = list(range(3, 54, 10))


def grid_search(spark: SparkSession, data_dir: str, families=("random_forest", "gradient_boosting"),
                num_trees=GRID_TREES, depths=GRID_DEPTHS, folds: int = 3) -> DataFrame:
    """Cross-validated grid search over tree count and depth on the training rows.

    Folds are keyed draws, ``fold = floor(folds * u(key, 'fold'))``, so they do not depend on
    partitioning. For each family, grid point and fold the model is fitted on the other folds
    and scored on this one; ``mean_accuracy`` is the mean over folds and ``depth_used`` the
    depth MLlib actually grows (at most 30). The best point per family is logged.

    Columns: family, num_trees, max_depth, depth_used, mean_accuracy.
    """
    import logging

    from cuvee.functions import keyed_uniform

    train, _ = split_tables(spark, data_dir)
    folded = train.withColumn("fold", F.floor(F.lit(float(folds)) * keyed_uniform("key", "fold")).cast("int"))
    folded = folded.persist()
    rows = []
    for family in families:
        for trees_n in num_trees:
            for depth in depths:
                accs = []
                for f in range(folds):
                    fit_rows = folded.filter(F.col("fold") != f)
                    held = folded.filter(F.col("fold") == f)
                    if family == "random_forest":
                        model = trees.fit_classifier(fit_rows, WINE_FEATURES, "quality", trees.random_forest(
                            num_trees=trees_n, max_depth=depth, seed=38))
                    else:
                        model = trees.fit_classifier(trees.distinct_rows(fit_rows, WINE_FEATURES, "quality"), WINE_FEATURES,
                                                     "quality", trees.gradient_boosting(trees_n, depth))
                    acc = predict(model, held).agg(
                        F.avg((F.col("prediction") == F.col("quality")).cast("double"))).collect()[0][0]
                    accs.append(acc)
                rows.append((family, trees_n, depth, trees.clamp_depth(depth), sum(accs) / len(accs)))
    folded.unpersist()
    for family in families:
        best = max((r for r in rows if r[0] == family), key=lambda r: r[4])
        logging.getLogger(__name__).info("best %s: %d trees, depth %d, accuracy %.4f", family, best[1],
                                         best[2], best[4])
    return spark.createDataFrame(rows, "family string, num_trees int, max_depth int, depth_used int, "
                                       "mean_accuracy double")
