"""Bounds on memory: small batches of texts, tables written once for several readers, and joins
that broadcast a side only after its rows were counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.session import materialize, scratch_folder

MAX_BROADCAST_ROWS = 1_000_000
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def long_texts(spark: SparkSession) -> None:
    """Hand rows to Python workers a few MB at a time, as texts and what is made of them are many
    times larger than other rows. A smaller setting of the session stays."""
    if int(spark.conf.get(BATCH_SETTING).removesuffix("b")) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def counted(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, written once, with a broadcast hint if it has at most ``max_rows`` rows. Give it
    narrow rows: numbers and short names. A larger side takes part in an ordinary join."""
    written = materialize(df)
    return F.broadcast(written) if written.count() <= max_rows else written


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a compressed table in the shared folder. For wide rows; it cuts the lineage."""
    folder = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
