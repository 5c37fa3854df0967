"""Benchmark items that occur in documents, found by MinHash sketches and verified exactly.

An item counts as contained when a document has at least 80 % of the item's distinct five-word
shingles. Items are partitioned by size. An item's sketch is its smallest hashes, one more than
the shingles that a document may lack at the upper size of the partition. So a document that
contains the item shares at least one hash of the sketch, however long the document is, and
the search misses nothing. Candidates are then verified on the shingles themselves.

Defined results for odd input: texts without words contain nothing and are contained in
nothing; shorter texts than five words form one shingle; repeated rows give one result; other
columns are ignored; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.bounded import counted

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, make) -> Column:
    """``make(word, ...)`` of every five consecutive words, of all words if there are fewer."""
    n = F.size(words)
    return (F.when(n >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.greatest(n - SHINGLE_WORDS, F.lit(0))),
        lambda i: make(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))))
        .when(n > 0, F.array(make(*(F.get(words, F.lit(k)) for k in range(SHINGLE_WORDS))))))


def sketches(items: DataFrame) -> DataFrame:
    """``item`` and ``hash`` of each item's sketch; ``items`` has the hashes of its shingles."""
    n = F.size("hashes")
    upper = F.pow(2, F.ceil(F.log2(n)))  # largest size of the item's partition
    may_lack = F.floor(upper * (100 - CONTAINED_PERCENT) / 100)
    return items.where(n > 0).select("item", F.explode(
        F.slice(F.array_sort("hashes"), F.lit(1), (may_lack + 1).cast("int"))).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles`` of the item and the ``containment`` of every item
    in every document that contains it."""
    text = lambda *parts: F.concat_ws(" ", *parts)
    split = items.select("item_id", words(F.col("text")).alias("words")).distinct()
    # Equal ids may carry different texts, so the items get a key of their own.
    item_table = counted(split.where(F.size("words") > 0).select(
        F.xxhash64("item_id", "words").alias("item"), "item_id",
        F.array_distinct(shingles(F.col("words"), F.xxhash64)).alias("hashes"),
        F.array_distinct(shingles(F.col("words"), text)).alias("item_shingles")), 100_000)
    hashes = (docs.select("doc_id", words(F.col("text")).alias("words"))
              .select("doc_id", F.explode(shingles(F.col("words"), F.xxhash64)).alias("hash")))
    candidates = hashes.join(counted(sketches(item_table)), "hash").select(F.col("doc_id").alias("_doc"), "item").distinct()
    found = (docs.select("doc_id", "text").join(counted(candidates), F.col("doc_id").eqNullSafe(F.col("_doc")))
             .join(item_table, "item")
             .withColumn("words", words(F.col("text")))  # split once, not for every shingle
             .withColumn("doc_shingles", shingles(F.col("words"), text))
             .withColumn("n_shingles", F.size("item_shingles").cast("bigint"))
             .withColumn("shared", F.size(F.array_intersect("item_shingles", "doc_shingles"))))
    # Filtering before the aggregation would move the condition, and with it the splitting of the
    # text, into the making of every single shingle.
    return (found.groupBy("doc_id", "item_id", "n_shingles").agg(F.max("shared").alias("shared"))
            .where(F.col("shared") * 100 >= F.col("n_shingles") * CONTAINED_PERCENT)
            .select("doc_id", "item_id", "n_shingles", (F.col("shared") / F.col("n_shingles")).alias("containment")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item inside any document."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
