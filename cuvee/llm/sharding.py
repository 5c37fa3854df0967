"""Contiguous shards with the smallest possible largest shard.

Documents with equal texts form one atomic group. The groups stand in the order of their
smallest ``doc_id``; a shard is a run of neighbouring groups. The capacity of a shard is found
by binary search: a capacity is feasible when filling shards greedily, each up to that
capacity, uses at most the wanted number of shards. The cuts are those of the greedy filling
at the smallest feasible capacity.

The running sizes of all groups stay in Spark. The driver holds a bounded index of them: the
first and last group end of each stretch of equal length. Greedy filling over the index bounds
the capacity from both sides (an end that surely exists, or one that perhaps exists), which
leaves narrow windows in which a cut can still fall. Those are indexed again, more finely,
until every group end in question is known.

Defined results for odd input: a null text has no bytes and belongs to the group of the empty
text; an empty table gives an empty result; a null ``doc_id`` sorts first; repeated rows are
kept, each with its own slot; with fewer groups than shards the last shards stay empty.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.operators.keys import running_total
from cuvee.session import materialize

# Group ends that the driver holds at a time.
INDEX_SIZE = 50_000


def _fill(capacity: int, shards: int, total: int, advance: Callable[[int], int]) -> list[int]:
    """Ends of greedily filled shards, at most ``shards`` of them; ``advance(limit)`` is the
    furthest group end up to ``limit``."""
    ends, at = [], 0
    while at < total and len(ends) < shards:
        at = max(at, advance(min(total, at + capacity)))
        ends.append(at)
    return ends


def _smallest(low: int, high: int, feasible: Callable[[int], bool]) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def smallest_capacity_cuts(groups: DataFrame, shards: int, index_size: int = INDEX_SIZE) -> list[int]:
    """Ends (in running size) of the shards of the smallest feasible capacity. ``groups`` has
    the running size ``_end`` of each group; its rows may come in any order."""
    total = groups.agg(F.max("_end")).collect()[0][0] or 0
    if not total:
        return []
    low, high, windows, step = -(-total // shards), total, [(0, total)], 2 * total
    while True:
        # At least twice as fine as before, so the search ends however small the index is.
        step = max(1, min(step // 2, sum(b - a + 1 for a, b in windows) // index_size))
        inside = functools.reduce(Column.__or__, (F.col("_end").between(a, b) for a, b in windows))
        stretches = (groups.where(inside).groupBy(F.floor(F.col("_end") / step))
                     .agg(F.min("_end").alias("first"), F.max("_end").alias("last")).collect())
        firsts, lasts = [0, *sorted(r["first"] for r in stretches)], [0, *sorted(r["last"] for r in stretches)]

        def surely(limit: int) -> int:
            i = bisect.bisect_right(firsts, limit) - 1
            return lasts[i] if lasts[i] <= limit else firsts[i]

        def perhaps(limit: int) -> int:
            return min(limit, lasts[bisect.bisect_right(firsts, limit) - 1])

        def fits(advance: Callable[[int], int]) -> Callable[[int], bool]:
            return lambda capacity: _fill(capacity, shards, total, advance)[-1] >= total

        high = _smallest(low, high, fits(surely))
        if step == 1:  # every group end in question is known
            return _fill(high, shards, total, surely)
        low = _smallest(low, high, fits(perhaps))
        early, late = _fill(low, shards, total, surely), _fill(high, shards, total, perhaps)
        windows = [(a, b) for a, b in itertools.zip_longest(early, late, fillvalue=total)] + [(total, total)]


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes + 1), ``text_crc32``, ``shard``
    and ``slot``, the gap-free position within the shard by ``doc_id``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("_text")))
    groups = rows.groupBy("_text").agg(F.sum("size").alias("_size"), F.min("doc_id").alias("_first"))
    placed = running_total(groups, ["_first", "_text"], "_size", "_start")
    placed = materialize(placed.withColumn("_end", F.col("_start") + F.col("_size")))
    cuts = smallest_capacity_cuts(placed, shards)
    shard = F.lit(0)
    for cut in cuts[:-1]:
        shard += (F.col("_start") >= cut).cast("int")
    sharded = rows.join(placed.select("_text", shard.alias("shard")), "_text").drop("_text")
    return _with_slots(sharded)


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard by ``doc_id``: rows before it in its shard come from the
    counts of earlier ranges plus the position within its own range."""
    n = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(sharded.repartitionByRange(n, "shard", "doc_id", "text_crc32")
                         .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("shard", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_pid").orderBy("doc_id", "text_crc32")
    return (ranged.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "_pid"])  # shards x partitions rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_row")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, copies of a text kept together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
