"""Running per-measurement statistics of arriving wine readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.schemas import WINE_MEASURES, WINE_READINGS_SCHEMA
from cuvee.sources.tables import rename_measures
from cuvee.streaming.common import file_stream, run_available

STAT_COLUMNS = ["column_name", "count", "mean", "minimum", "maximum", "std_dev"]


def _stacked(wide: DataFrame) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"lo{i}").alias("minimum"),
                        F.col(f"hi{i}").alias("maximum"), F.col(f"s{i}").alias("std_dev"))
               for i, c in enumerate(WINE_MEASURES)]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def run_feature_statistics_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                  checkpoint: str) -> DataFrame:
    """Keep count, mean, min, max and sample std of every measurement up to date.

    The aggregation is Spark's stateful streaming aggregation: the state holds each
    measurement's mergeable buffer (count, mean, sum of squared deviations, min, max), so a
    micro-batch folds in only its own rows, and the checkpointed state makes a restart resume
    without counting a row twice. After every micro-batch the statistics table is rewritten.
    """
    readings = rename_measures(file_stream(spark, source_dir, WINE_READINGS_SCHEMA))
    aggs = []
    for i, c in enumerate(WINE_MEASURES):
        v = F.col(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}"), F.stddev_samp(v).alias(f"s{i}")]
    running = readings.agg(*aggs)
    target = f"{out_dir}/statistics"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _stacked(batch).write.mode("overwrite").parquet(target)

    run_available(running, on_batch, checkpoint, output_mode="complete", name="feature_statistics")
    return spark.read.parquet(target).select(*STAT_COLUMNS)
