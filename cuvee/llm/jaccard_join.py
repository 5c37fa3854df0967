"""Exact Jaccard join of documents on their word shingles, and the groups it links.

Two documents link when their sets of five-word shingles have a similarity of 80 % or more.
Such sets share a shingle among the first fifth of each, in any order common to all. The order
used has frequent shingles last, so the passages that many documents share hardly matter.

1. Copies within a task are linked at once; one of them stands for all.
2. Sets that share such a shingle are compared with the most typical set among them. That
   joins groups of near copies without comparing all their pairs.
3. Where sets of different groups still share a shingle, a signature tree finds the pairs that
   may be similar. Large groups are cut into blocks, and every pair of blocks has its tree.

Every candidate pair is verified on the whole sets before it links anything.

Defined results for odd input: null texts and texts without words have no shingles and are
linked with nothing; a shorter text is one shingle; rows with equal ``doc_id`` are one document;
rows without ``doc_id`` are linked with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.bounded import counted, long_texts, written
from cuvee.llm.components import connected_components
from cuvee.llm.shingle_hashes import shingle_sets
from cuvee.llm.signature_tree import bitmap, similar_candidates
from cuvee.session import materialize

SIMILAR_PERCENT = 80
# A shingle is frequent if it is in one of so many documents. There are at most that many times
# the mean size of a set of those, whatever the size of the corpus.
FREQUENT_ONE_IN = 20_000
COUNTED_TOGETHER = 4_000_000
BLOCK = 500


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The frequent shingles, the most frequent last. Tasks pass on what is frequent in a stretch
    of their documents; an estimate is enough, since any common order is right."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(2, len(sets) // (2 * FREQUENT_ONE_IN))
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

        sets, size = [], 0
        for batch in batches:
            for shingles in shingle_sets(_texts(batch.column(0))):
                sets.append(shingles)
                size += len(shingles)
                if size > COUNTED_TOGETHER:
                    yield counts()
                    sets, size = [], 0
        if sets:
            yield counts()

    least = max(10, docs.count() // FREQUENT_ONE_IN)
    found = (docs.select("text").mapInArrow(count, "shingle bigint, n bigint")
             .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).orderBy("n", "shingle"))
    return np.array([r["shingle"] for r in found.collect()], np.int64).view(np.uint64)


def prefix_length(n: int) -> int:
    """Shingles of a set of ``n`` of which any similar set must have one."""
    return n - (n * SIMILAR_PERCENT + 99) // 100 + 1


def shingle_prefixes(docs: DataFrame) -> DataFrame:
    """Per document the size ``n`` of its set and either an equal document of the same task
    (``same_as``) or the first shingles of its set and its bitmap."""
    frequent = frequent_shingles(docs)
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]

    def prefix(shingles: np.ndarray) -> np.ndarray:
        wanted = prefix_length(len(shingles))
        at = np.minimum(np.searchsorted(known, shingles), max(0, len(known) - 1))
        often = known[at] == shingles if len(known) else np.zeros(len(shingles), bool)
        rare = shingles[~often][:wanted]
        return np.concatenate([rare, frequent[np.sort(by_hash[at[often]])[:wanted - len(rare)]]]) if len(rare) < wanted else rare

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(_texts(batch.column(1)))):
                row = {"doc_id": doc_id, "n": len(shingles)}
                if len(shingles) and doc_id is not None:
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    if digest in first:
                        row["same_as"] = first[digest]
                    else:
                        first[digest] = doc_id
                        row |= {"prefix": prefix(shingles).view(np.int64), "bitmap": bitmap(shingles)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n", pa.int64()), ("same_as", pa.int64()), ("prefix", pa.list_(pa.int64())), ("bitmap", pa.binary())]))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        prepare, "doc_id bigint, n bigint, same_as bigint, prefix array<bigint>, bitmap binary")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def check(a: np.ndarray, b: np.ndarray) -> bool:
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)
        return pa.array([check(a, b) for a, b in zip(shingle_sets(_texts(left)), shingle_sets(_texts(right)))], pa.bool_())

    pairs = materialize(pairs)
    ids = counted(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    texts = docs.select("doc_id", "text").join(ids, "doc_id")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("text_a", "text_b")).select("a", "b")


def shared_shingles(prefixes: DataFrame) -> DataFrame:
    """The sets that share a shingle, once for all shingles which the same sets share: ``group``
    and its ``members``, and for each of them ``id``, ``n`` and the number of those ``shingles``."""
    together = Window.partitionBy("shingle")
    return (prefixes.select(F.col("doc_id").alias("id"), "n", F.explode("prefix").alias("shingle"))
            .withColumns({"members": F.count(F.lit(1)).over(together), "group": F.bit_xor(F.xxhash64("id")).over(together)})
            .where("members > 1").groupBy("group", "members", "id", "n").agg(F.count(F.lit(1)).alias("shingles")))


def _typical_pairs(shared: DataFrame) -> DataFrame:
    """Every set with the most typical one among those that share a shingle with it: the one with
    the largest part of its shingles shared."""
    typical = shared.groupBy("id").agg((F.sum("shingles") / F.max("n")).alias("part"))
    best = F.max(F.struct("part", (-F.col("id")).alias("id"), "n")).over(Window.partitionBy("group", "members"))
    return (shared.join(typical, "id").withColumn("best", best)
            .where(100 * F.least("n", "best.n") >= SIMILAR_PERCENT * F.greatest("n", "best.n"))
            .select(F.col("id").alias("a"), (-F.col("best.id")).alias("b")).where("a != b").distinct())


def _tree_pairs(shared: DataFrame, components: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs of different components that share a shingle and that a signature tree keeps."""
    together = Window.partitionBy("group", "members")
    open_groups = (shared.join(components, "id", "left").withColumn("part", F.coalesce("component", "id"))
                   .withColumns({"least": F.min("part").over(together), "most": F.max("part").over(together)})
                   .where("least != most"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (open_groups.join(prefixes.select(F.col("doc_id").alias("id"), "bitmap"), "id")
             .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
             .select("group", "members", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "n", "part", "bitmap"))

    def search(group: pa.Table) -> pa.Table:
        ids, sizes, parts = (group.column(c).to_numpy() for c in ("id", "n", "part"))
        a, b = similar_candidates(group.column("bitmap").to_pylist(), sizes, parts, SIMILAR_PERCENT)
        return pa.table({"a": np.maximum(ids[a], ids[b]), "b": np.minimum(ids[a], ids[b])})

    return dealt.groupBy("group", "members", "i", "j").applyInArrow(search, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach."""
    long_texts(docs.sparkSession)
    prefixes = written(shingle_prefixes(docs), "shingle-prefixes")
    first = prefixes.where("prefix is not null")
    shared = written(shared_shingles(first), "shared-shingles")

    copies = prefixes.where("same_as is not null").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))
    components = connected_components(copies.union(verified(_typical_pairs(shared), docs)))
    more = verified(_tree_pairs(shared, components, first), docs)
    components = connected_components(components.toDF("a", "b").union(more))
    return (prefixes.select("doc_id", F.col("n").alias("n_shingles"))
            .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).distinct())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
