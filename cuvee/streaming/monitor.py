"""The prediction monitor as a stream: normalised log rows and confusion counts per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.evaluation import confusion_from_counts
from cuvee.schemas import WINE_PREDICTIONS_SCHEMA
from cuvee.sources.prediction_log import WINE_LOG_COLUMNS
from cuvee.functions import parse_log_time
from cuvee.streaming.common import drop_copies, file_stream, run_available, write_batch


COUNTS_SCHEMA = "model_name string, label bigint, prediction bigint, n bigint, batch_id int"


def run_prediction_monitor_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                  checkpoint: str, min_classes: int = 2) -> DataFrame:
    """Read the prediction log as it arrives; count each distinct row once, also when copies
    arrive in different micro-batches (the checkpointed state keeps a hash of each row seen); append the normalised rows to a log table and the batch's cell counts
    to a counts table. The matrix is the sum of the counts over the full class grid, for models
    with at least ``min_classes`` distinct predictions."""
    log = drop_copies(file_stream(spark, source_dir, WINE_PREDICTIONS_SCHEMA))
    log_path, counts_path = f"{out_dir}/log", f"{out_dir}/cell_counts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.withColumn("scored_at", parse_log_time("datetime")).select(*WINE_LOG_COLUMNS),
                    log_path, batch_id)
        counts = (batch.filter(F.col("label").isNotNull())
                  .groupBy("model_name", "label", "prediction").agg(F.count(F.lit(1)).alias("n")))
        write_batch(counts, counts_path, batch_id)
        batch.unpersist()

    run_available(log, on_batch, checkpoint, name="prediction_monitor")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).groupBy("model_name", "label", "prediction").agg(
        F.sum("n").alias("n"))
    return confusion_from_counts(counts, ["model_name"], min_classes=min_classes)
