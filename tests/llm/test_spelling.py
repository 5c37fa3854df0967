"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from cuvee.llm.spelling import PositionIndex, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(texts, min_length, min_count, ratio):
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in Counter(run.translate(LOWER) for run in runs).items() if len(w) >= min_length and n >= min_count}
    rows = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_error(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= ratio * n else None
        rows[word] = [word, form, word, n, len(near), counts.get(form)]
    for row in rows.values():
        while rows[row[2]][1]:
            row[2] = rows[row[2]][1]
    return sorted(map(tuple, rows.values()))


def made_up_texts(seed):
    """Words of a small alphabet, so that many are near each other; frequencies differ widely."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(300)] + ["aaaaaaa", "aaaaaaaa", "ÉaaaaaA"]
    texts = [" ".join(rng.choice([w, w.upper(), w]) for w in rng.choices(words, [4 ** rng.randint(0, 6) for _ in words], k=80)) for _ in range(60)]
    return texts + [None, "", "12 ...", "bbbbbbba,bbbbbbba;bbbbbbba", "a" * 3000 + " " + "a" * 3000, "a" * 2999 + "b " + "a" * 2999 + "b",
                    "ccccccc " * 2 + "ccccccb " * 8 + "cccccbb " * 40]


@pytest.mark.parametrize("crowded", [20_000, 5])
def test_equals_all_pairs(spark, crowded):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = sorted(tuple(r) for r in spelling_variants(docs, min_length=6, ratio=3, crowded=crowded).collect())
    assert got == expected(texts, 6, 2, 3)
    assert any(row[2] != (row[1] or row[0]) for row in got)  # some roots are further than the form


def test_index_finds_each_pair_by_its_first_difference():
    words = ["abcdefg", "abcdefh", "xbcdefg", "abbcdefg", "abcdefgg", "bcdefgh"]
    index = PositionIndex(words, 7)
    near = lambda word, high: {words[i] for i in range(len(words)) if index.near(word, high) >> i & 1}
    assert near("abcdefg", 7) == {"abcdefh", "xbcdefg", "abbcdefg", "abcdefgg"}
    assert near("abcdefg", 2) == {"xbcdefg", "abbcdefg"}
    assert near("abbcdefg", 7) == {"abcdefg"}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
