"""Removal of lines that several documents share, such as menus, notices and footers.

Every text is split into lines; a line's key is the line without white space at its ends and
with A-Z in lower case. Keys are hashed to 128 bits and the documents of each hash counted. A
repeated line stays in the document with the smallest ``doc_id`` that has it and goes from all
others; what is left of a text is put together in the old order.

Only hashes and positions are shuffled until the repeated lines are known. Lines that more than
one in ``FREQUENT`` of all places hold number less than ``FREQUENT`` by arithmetic, so they are
broadcast; no task ever gathers the places of a very common line. The other lines are joined by
hash.

Defined results for odd input: a null or empty text is one empty line and stays as it is; short
keys are never dropped; copies of a line within one document count once and go or stay together;
documents without ``doc_id`` are not counted, but lose lines that others share; rows that repeat
a ``doc_id`` count as one document; texts of any length are cut as a whole; an empty table gives
an empty result. Other columns keep their names and values, but for columns named like the
added ones, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.ascii_text import WHITE_SPACE, ascii_lower
from cuvee.llm.bounded import written

MIN_DOCUMENTS = 2
MIN_LENGTH = 10
FREQUENT = 1000

HASH = ["low", "high"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_places(rows: DataFrame, min_length: int) -> DataFrame:
    """One row per line with a key of ``min_length`` and more characters: document, position and
    the key's hash."""
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    return (rows.select("id", "mark", F.posexplode(_lines(F.col("doc.text"))).alias("position", "line"))
            .select("id", "mark", "position", key.alias("key")).where(F.char_length("key") >= min_length)
            .select("id", "mark", "position", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high")))


def repeated_places(places: DataFrame, min_documents: int) -> DataFrame:
    """The places that are to go: all of a repeated line but those in its first document."""
    lines = written(places.groupBy(*HASH).agg(F.count_distinct("id").alias("documents"), F.min("id").alias("first"))
                    .where(F.col("documents") >= min_documents), "repeated-lines")
    often = F.col("documents") * FREQUENT > places.count()
    frequent = F.broadcast(lines.where(often).drop("documents"))  # fewer than FREQUENT rows
    held = places.join(frequent, HASH).unionByName(
        places.join(frequent, HASH, "left_anti").join(lines.where(~often).drop("documents"), HASH))
    return held.where(~F.col("id").eqNullSafe(F.col("first"))).select("id", "mark", "position")


def _without(lines: Column, dropped: Column) -> Column:
    """The lines without those at the ``dropped`` positions (ascending): the runs between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    runs = F.arrays_zip(starts.alias("start"), F.concat(dropped, F.array(F.size(lines))).alias("end"))
    return F.flatten(F.transform(runs, lambda r: F.slice(lines, r["start"] + 1, r["end"] - r["start"])))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and two columns more: ``n_lines``
    (before) and ``n_dropped``."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"))
    places = written(line_places(rows, min_length), "lines")
    dropped = (repeated_places(places, min_documents).groupBy("id", "mark")
               .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
               .withColumnsRenamed({"id": "_id", "mark": "_mark"}))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
    lines, gone = _lines(F.col("doc.text")), F.col("dropped")
    added = F.struct(F.when(gone.isNull(), F.col("doc.text")).otherwise(F.array_join(_without(lines, gone), "\n")).alias("text"),
                     F.size(lines).cast("bigint").alias("n_lines"),
                     F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_dropped"))
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return rows.join(dropped, same, "left").select("doc", added.alias("added")).select(
        *(F.col("added" if c.lower() == "text" else "doc")[c].alias(c) for c in kept), "added.n_lines", "added.n_dropped")


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them went and the hash of the text that stays."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
