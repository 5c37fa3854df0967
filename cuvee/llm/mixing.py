"""Mixing documents to target weights over a tree of groups.

The token budget goes down a tree, for example domain, language, source. Siblings share their
parent's budget by weight. A group that cannot fill its share, even by repeating its documents
for the allowed number of epochs, takes all it has and its siblings share the rest; only when
they are all exhausted does their parent fall short, and then the parent's siblings step in.

Each leaf then takes whole epochs while they fit its budget, and of the next epoch the longest
prefix that fits. An epoch's order is a seeded hash of ``doc_id``. The end of the prefix is
found from sums over hash ranges, so only one range of a leaf is ever ordered row by row.

Defined results for odd input: null group names are groups like any other; a group without
weight gets 1, one with weight 0 nothing; documents without words cost nothing; rows with equal
``doc_id`` are taken together or not at all; an empty table gives an empty result; columns of
the documents keep their names and values.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.bounded import counted
from cuvee.session import materialize

RANGES = 4096
LONG_TEXT = 5_000

Weights = Mapping[str, Mapping[str, float]]

# Of the corpus's tokens: two parts ordinary texts to one part long ones, and English as much as
# the other languages together. Sources share equally.
TARGET = {"domain": {"ordinary": 2.0, "long": 1.0}, "lang": {"en": 3.0}}


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return functools.reduce(Column.__and__, (left[k].eqNullSafe(right[f"_{k}"]) for k in keys))


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join that matches null group names with each other."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(right, _same(left, right, keys)).drop(*(f"_{k}" for k in keys))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, budget: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` to the leaves (the level columns and their ``tokens``)."""
    level_weight = lambda level: F.coalesce(
        F.create_map(*(F.lit(x) for kv in weights[level].items() for x in kv))[F.coalesce(F.col(level).cast("string"), F.lit(""))]
        if weights.get(level) else F.lit(1.0), F.lit(1.0))
    usable = functools.reduce(Column.__and__, (level_weight(level) > 0 for level in levels))
    nodes = leaves.withColumn("capacity", F.when(usable, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    shares = None
    for depth in range(1, len(levels) + 1):
        own, parent = levels[:depth], levels[:depth - 1]
        level = nodes.groupBy(*own).agg(F.sum("capacity").alias("_capacity"))
        level = _join(level, shares, parent) if parent else level.withColumn("_parent", F.lit(float(budget)))
        weight = F.greatest(level_weight(own[-1]), F.lit(1e-9))
        # Groups exhaust in the order of capacity per weight. Up to the first that does not, each
        # takes its capacity; from there on the rest is shared at one rate.
        order = Window.partitionBy(*parent, "_parent").orderBy(F.col("_capacity") / F.col("_weight"), own[-1])
        taken = F.coalesce(F.sum("_capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        siblings = Window.partitionBy(*parent, "_parent")
        shares = (level.withColumn("_weight", weight)
                  .withColumn("_rate", (F.col("_parent") - taken) / left)
                  .withColumn("_full", F.col("_capacity") <= F.col("_weight") * F.col("_rate") * (1 + 1e-12))
                  .withColumn("_rate", F.max(F.when(~F.col("_full"), F.col("_rate"))).over(siblings))
                  .select(*own, F.when(F.col("_full"), F.col("_capacity"))
                          .otherwise(F.greatest(F.col("_weight") * F.col("_rate"), F.lit(0.0))).alias("_parent")))
    return _join(leaves, shares.withColumnRenamed("_parent", "budget"), levels)


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Weights, share: float = 1.0, max_epochs: int = 1,
        seed: int = 17) -> DataFrame:
    """The selected documents with all their columns and the ``_epochs`` each appears in.
    ``levels`` gives the groups from the root down; ``weights`` are by level and group. The
    budget is ``share`` of the words of ``docs``."""
    names = [f"_level_{name}" for name in levels]
    weights = {n: weights.get(name, {}) for n, name in zip(names, levels)}
    tokens = F.coalesce(F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")), F.lit(0)).cast("bigint")
    group = [column.cast("string").alias(n) for n, column in zip(names, levels.values())]
    sizes = materialize(docs.select("doc_id", *group, tokens.alias("tokens")))
    total = sizes.agg(F.sum("tokens")).collect()[0][0] or 0
    leaves = leaf_budgets(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights, share * total, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs))).otherwise(1)
    leaves = counted(leaves.withColumn("whole", whole.cast("int"))
                     .select(*names, "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")))

    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    ordered = _join(sizes, leaves, names).where("rest > 0").withColumn("order", order)
    in_range = F.shiftrightunsigned("order", 64 - RANGES.bit_length() + 1)
    ranges = ordered.groupBy(*names, "rest", in_range.alias("range")).agg(
        F.sum("tokens").alias("n"), F.max("order").alias("last"), F.min("order").alias("first"))
    along = Window.partitionBy(*names).orderBy("first")
    ranges = ranges.withColumn("upto", F.sum("n").over(along))
    split = counted(ranges.where("upto > rest").groupBy(*names).agg(
        F.min(F.struct("first", "last", (F.col("rest") - F.col("upto") + F.col("n")).alias("room"))).alias("split"))
        .select(*names, "split.*"))
    within = Window.partitionBy(*names).orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    last = (_join(ordered, split, names).where(F.col("order").between(F.col("first"), F.col("last")))
            .withColumn("upto", F.sum("tokens").over(within))
            .groupBy(*names).agg(F.max(F.when(F.col("upto") <= F.col("room"), F.col("order"))).alias("inside"),
                                 (F.min("first") - 1).alias("before"))
            .select(*names, F.coalesce("inside", "before").alias("cut")))
    cuts = leaves.withColumnsRenamed({n: f"_{n}" for n in names})
    cuts = cuts.join(last, functools.reduce(Column.__and__, (cuts[f"_{n}"].eqNullSafe(last[n]) for n in names)), "left")
    cuts = counted(cuts.select(*(F.col(f"_{n}").alias(n) for n in names), "whole", "rest", "cut"))

    # More leading underscores than any column of the documents has
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    whole, rest, cut = own = [f"{mark}{c}" for c in ("whole", "rest", "cut")]
    chosen = _join(docs.select("*", *group), cuts.withColumnsRenamed(dict(zip(("whole", "rest", "cut"), own))), names)
    partly = (F.col(rest) > 0) & (F.col(cut).isNull() | (F.xxhash64(F.lit(seed), F.col(whole), F.col("doc_id")) <= F.col(cut)))
    epochs = F.least(F.col(whole) + F.coalesce(partly, F.lit(False)).cast("int"), F.lit(max_epochs))
    return chosen.withColumn("_epochs", epochs).where("_epochs > 0").drop(*names, *own)


def text_domain() -> Column:
    return F.when(F.length("text") >= LONG_TEXT, "long").otherwise("ordinary")


def corpus_levels() -> dict[str, Column]:
    return {"domain": text_domain(), "lang": F.col("lang"), "source": F.col("source")}


def mix_corpus(docs: DataFrame) -> DataFrame:
    """The corpus mixed to the target weights at its own size, with up to two epochs."""
    return mix(docs, corpus_levels(), TARGET, max_epochs=2)


def by_epoch(mixed: DataFrame) -> DataFrame:
    """One row per document and epoch, numbered from 0 in ``epoch``."""
    return mixed.select("*", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch")).drop("_epochs")


def share_report(docs: DataFrame, mixed: DataFrame, levels: Mapping[str, Column], weights: Weights) -> DataFrame:
    """Each group's share of the words in ``docs`` and in ``mixed`` (one row per epoch), and the
    ``target`` share that the weights give it among the groups of ``docs``."""
    names = list(levels)
    n_words = F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))

    def words(df: DataFrame) -> DataFrame:
        return df.select(*(c.cast("string").alias(n) for n, c in levels.items()), n_words.alias("tokens")).where("tokens > 0")

    both = words(docs).withColumn("mixed", F.lit(0)).unionByName(words(mixed).withColumn("mixed", F.lit(1)))
    sums = both.groupBy(*names).agg(*(F.coalesce(F.sum(F.when(F.col("mixed") == i, F.col("tokens"))), F.lit(0)).alias(name)
                                      for i, name in enumerate(("tokens", "reached"))))
    # With a budget of one word no group is exhausted, so the budgets are the shares.
    shares = materialize(leaf_budgets(sums, names, {n: weights.get(n, {}) for n in names}, 1.0, 1))
    total = shares.agg(F.sum("tokens").alias("_all"), F.sum("reached").alias("_mixed"))
    return shares.crossJoin(F.broadcast(total)).select(
        *names, (F.col("tokens") / F.col("_all")).alias("before"), (F.col("reached") / F.col("_mixed")).alias("reached"),
        F.col("budget").alias("target"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed to the target weights: one row per document and epoch."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return by_epoch(mix_corpus(docs)).select("doc_id", text_domain().alias("domain"), "lang", "source", "epoch")
