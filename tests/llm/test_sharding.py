"""Shards against a brute-force search over all capacities."""

import random

import pytest
from pyspark.sql import functions as F

from cuvee.llm.sharding import balanced_shards, smallest_capacity_cuts


def brute_force_capacity(sizes, shards):
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("seed,index_size", [(1, 50_000), (2, 10), (3, 4), (4, 25)])
def test_cuts_reach_the_smallest_capacity(spark, seed, index_size):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 5, 40, 300]) for _ in range(300)] + [2500] * (seed % 2)
    rng.shuffle(sizes)
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    cuts = smallest_capacity_cuts(spark.createDataFrame([(e,) for e in ends], "_end long"), 5, index_size)
    assert set(cuts) <= set(ends) and cuts[-1] == ends[-1] and len(cuts) <= 5
    assert max(b - a for a, b in zip([0, *cuts], cuts)) == brute_force_capacity(sizes, 5)


def test_copies_stay_together_and_slots_have_no_gaps(spark):
    rows = [(i, ["same text", None, "", f"text {i}", "é" * (i % 7)][i % 5], "x") for i in range(200)]
    rows.append(rows[3])
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 4).collect()
    assert len(got) == 201
    by_id, texts = {r["doc_id"]: r for r in got}, {}
    for doc_id, text, _ in rows:
        assert by_id[doc_id]["size"] == len((text or "").encode()) + 1
        texts.setdefault(text or "", set()).add(by_id[doc_id]["shard"])
    assert all(len(shards) == 1 for shards in texts.values())
    for shard in {r["shard"] for r in got}:
        slots = sorted((r["slot"], r["doc_id"]) for r in got if r["shard"] == shard)
        assert [s for s, _ in slots] == list(range(len(slots)))
        assert [d for _, d in slots] == sorted(d for _, d in slots)


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
