"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``source_dir``, oldest first, ``files_per_batch`` per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def drop_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once, also when its copies arrive in different micro-batches. A stream keeps
    a 128-bit hash of every row in its state, not the row."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    hashes = {f"_row_hash_{seed}": F.xxhash64(F.lit(seed), *columns, *(c.isNull() for c in columns)) for seed in (1, 2)}
    return rows.withColumns(hashes).dropDuplicates(list(hashes)).drop(*hashes)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything that has arrived, in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or ''} failed: {error}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows into partition ``batch_id`` of the table at ``path``,
    replacing that partition if the batch is replayed."""
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
