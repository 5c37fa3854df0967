"""The corpus pipeline: from raw documents to token files.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, data_dir) that works
on all documents which the stage before it kept, and returns documents with their columns
unchanged; the last returns where each document lies in the token files. Mixing returns a
document once per epoch in which it appears. ``run`` writes the result of every stage as Parquet
into the shared folder and reads it again for the next one, so a lost executor never costs more
than one stage.

Odd rows: null and empty texts fail the quality rules; copies of a row with one ``doc_id`` are
treated alike by every stage; an empty table passes through as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.llm import decontamination, jaccard_join, mixing, quality, token_files
from cuvee.llm.bounded import counted, written


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(counted(ids), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.with_quality(docs, into="_quality").where("_quality.kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = jaccard_join.similar_groups(docs)
    return _without(docs, groups.where("component_id != doc_id").select("doc_id").distinct())


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.contained_items(docs, items).select("doc_id").distinct())


def mix_to_target(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix to the target weights: overrepresented groups are cut, and documents of the others
    appear in up to two epochs, one row each."""
    return mixing.by_epoch(mixing.mix_corpus(docs)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; return each document's place, length and checksum."""
    return token_files.token_report(spark, docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing to target weights", mix_to_target),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
