import random
import re

import numpy as np
import pytest

from cuvee.llm import jaccard_join
from cuvee.llm.components import connected_components
from cuvee.llm.jaccard_join import similar_groups
from cuvee.llm.shingle_hashes import shingle_sets
from cuvee.llm.signature_tree import bitmap, similar_candidates
from odd_texts import SCHEMA, make_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_hashed_sets_have_the_sizes_and_overlaps_of_word_sets():
    texts = [t for _, t, *_ in make_documents(90)]
    hashed, plain = list(shingle_sets([(t or "").encode() for t in texts])), [shingles(t) for t in texts]
    assert [len(h) for h in hashed] == [len(p) for p in plain]
    for a in range(0, 90, 7):
        assert [len(np.intersect1d(hashed[a], h)) for h in hashed] == [len(plain[a] & p) for p in plain]


def test_tree_keeps_every_similar_pair():
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(3000)]
    sets = []
    for i in range(150):
        start, size = rng.randrange(2000), rng.choice([1, 30, 300, 320, 900])
        sets.append(np.array(sorted({*base[start // 40 * 40:][:size]} | {rng.getrandbits(64) for _ in range(size // 20)}), np.uint64))
    a, b = similar_candidates([bitmap(s) for s in sets], np.array([len(s) for s in sets]), np.arange(len(sets)), 80)
    kept = {frozenset(x) for x in zip(a.tolist(), b.tolist())}
    alike = {frozenset((i, j)) for i in range(150) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert alike <= kept and len(kept) < 150 * 149 / 4


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 240)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert got == {i: c for i, c in components(ids, [x for x in links if x[0] != x[1]]).items()}


@pytest.mark.parametrize("one_in,block", [(20_000, 500), (20, 3)])
def test_groups_against_all_pairs(spark, monkeypatch, one_in, block):
    monkeypatch.setattr(jaccard_join, "FREQUENT_ONE_IN", one_in)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = make_documents(260, seed=block)
    words = rows[8][1].split()  # a chain: each copy is near the one before it only
    for i in range(12):
        words = words[3:] + [f"more{i}", f"and{i}", "more"]
        rows.append((1000 - i, " ".join(words), "en", "s"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(
        spark.createDataFrame(rows + rows[20:23], SCHEMA).repartition(5)).collect()}
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert got == {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
