"""Scoring wine requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.neighbors import KnnModel
from cuvee.plans.wine_backfill import cuts_by_column, encode_features
from cuvee.schemas import WINE_FEATURES, WINE_REQUESTS_SCHEMA
from cuvee.streaming.common import file_stream, run_available, write_batch

SCORED_COLUMNS = ["request_id"] + WINE_FEATURES + ["prediction"]


def run_request_scoring_stream(spark: SparkSession, source_dir: str, features: DataFrame,
                               cuts: DataFrame, out_dir: str, checkpoint: str, k: int = 4) -> DataFrame:
    """Score each arriving request: saved type code and bins, then the majority grade of its k
    nearest feature rows (NULL when a bin is NULL). The cuts and the neighbour model are loaded
    once when the stream starts, not per batch or request; each batch's scores replace their
    own partition, so every request is scored exactly once across restarts."""
    cut_lists = cuts_by_column(cuts)
    model = KnnModel(features, WINE_FEATURES, "quality", "key", [k])
    table = f"{out_dir}/scores"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        encoded = encode_features(batch, cut_lists).select(
            "request_id", *[F.col(c).cast("bigint").alias(c) for c in WINE_FEATURES])
        write_batch(model.predict(encoded).select(*SCORED_COLUMNS), table, batch_id)

    run_available(file_stream(spark, source_dir, WINE_REQUESTS_SCHEMA), on_batch, checkpoint,
                  name="request_scoring")
    schema = ("request_id bigint, " + ", ".join(f"{c} bigint" for c in WINE_FEATURES)
              + ", prediction bigint, batch_id int")
    return spark.read.schema(schema).parquet(table).select(*SCORED_COLUMNS)
