"""Spelling variants: each word with the far more frequent word that it is one letter away from.

Two words are near when one inserted, deleted or replaced letter turns one into the other. A
word's form is its most frequent near word, if that is ``RATIO`` times as frequent as the word;
its root is found by following forms.

Near words are searched with bit-sliced position indexes. An index holds, for every position and
letter, the set of words with that letter there, as one long integer. Reading a word letter by
letter, a few operations on these integers follow all words of the index at once: those without
an error so far, and those with one replaced, one missing or one extra letter, whose positions
are then shifted by one.

No index holds the whole vocabulary. Two near words, the shorter of m letters, agree on the first
m // 2 letters or on the last m - m // 2, so Spark gathers the words that share such a half, and
each pair is found in one index only, told apart by the position of its first difference. A half
shared by more than ``CROWDED`` words is split further by that position: an index then holds
words that agree but for one letter, or two in the longer word, whose number the alphabet bounds.

Defined results for odd input: null and empty texts have no words; repeated documents count
again; words of any length take part; equally frequent near words go by code points; an empty
table gives an empty result; other columns of the documents are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.ascii_text import ascii_lower
from cuvee.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
CROWDED = 20_000

SET = ["size", "low", "high", "shared"]


class PositionIndex:
    """Sets of words by position and letter; bit i of a set stands for ``words[i]``."""

    def __init__(self, words: Sequence[str], size: int):
        self.all = (1 << len(words)) - 1
        self.at: list[defaultdict[str, int]] = [defaultdict(int) for _ in range(size + 3)]
        self.longer = 0
        for i, word in enumerate(words):
            bit = 1 << i
            if len(word) > size:
                self.longer |= bit
            for letters, letter in zip(self.at, word):
                letters[letter] |= bit
        self.size = size
        self.at = [dict(letters) for letters in self.at]

    def near(self, word: str, high: int) -> int:
        """The words one letter away whose first difference is at position ``high`` at most. For
        a word of ``size`` + 1 letters, only words of ``size`` letters are searched."""
        exact, replaced, extra, missing, late = self.all, 0, 0, 0, 0
        before: dict[str, int] = {}
        for i, letter in enumerate(word):
            here = self.at[i].get(letter, 0)
            if len(word) > self.size:
                missing = missing & before.get(letter, 0) | exact
                before = self.at[i]
            else:
                replaced = replaced & here | exact & ~here
                extra = (extra | exact) & self.at[i + 1].get(letter, 0)
            exact &= here
            if i == high:
                late = exact
        if len(word) > self.size:
            return missing & ~self.longer & ~late
        return (replaced & ~self.longer | (extra | exact) & self.longer) & ~late


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each set of words (``words``: most frequent first)."""
    for batch in batches:
        for row in range(batch.num_rows):
            size, high, members = (batch.column(name)[row] for name in ("size", "high", "words"))
            words, counts = (members.values.field(name).to_pylist() for name in ("word", "rank"))
            index, found = PositionIndex(words, size.as_py()), []
            for word in words:
                near = index.near(word, high.as_py())
                if near:
                    best = (near & -near).bit_length() - 1
                    found.append((word, near.bit_count(), counts[best], words[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "n_near", "rank", "near"])


def _shared(word: Column, size: Column, low: Column, high: Column) -> Column:
    """What near words agree on whose first difference lies between ``low`` and ``high``."""
    tail = F.greatest(size - 1 - high, F.lit(0))
    return F.concat(F.substring(word, F.lit(1), low), F.lit(" "),
                    F.substring(word, F.char_length(word) - tail + 1, tail))


def word_sets(words: DataFrame, min_length: int, crowded: int) -> DataFrame:
    """The words gathered by what near words share: ``size`` (letters of the shorter word of a
    pair), ``low`` and ``high`` (where the first difference lies), ``shared`` and ``words``."""
    word, size, low, high = (F.col(c) for c in ("word", "size", "low", "high"))
    half = F.floor(size / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(0).alias("low"), (half - 1).alias("high")),
                               F.struct(half.alias("low"), size.alias("high"))))
    keyed = materialize(
        words.select("word", "n", F.explode(F.array(F.char_length(word), F.char_length(word) - 1)).alias("size"))
        .where(size >= min_length).select("*", halves.alias("part")).select("word", "n", "size", "part.*")
        .withColumn("shared", _shared(word, size, low, high)))
    sizes = keyed.groupBy(*SET).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    member = F.struct((-F.col("n")).alias("rank"), "word")
    gather = lambda rows: rows.groupBy(*SET).agg(F.array_sort(F.collect_list(member)).alias("words")).where(F.size("words") > 1)
    split = (keyed.join(sizes.where(F.col("members") > crowded), SET)
             .select("word", "n", "size", F.explode(F.sequence(low, high)).alias("low"))
             .withColumn("high", low).withColumn("shared", _shared(word, size, low, low)))
    return gather(keyed.join(sizes.where(F.col("members") <= crowded).drop("members"), SET)).unionByName(gather(split))


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of letters, A-Z in lower case, and how often they occur."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run")).groupBy(ascii_lower(F.col("run")).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``, the last word reached by following ``form``. Each turn doubles how far every
    word looks ahead; frequencies rise along the way, so there is an end."""
    ahead = materialize(words.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        step = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(ahead.join(step, "root").select("word", F.col("next").alias("root"),
                                                              (F.col("next") != F.col("root")).alias("moved")))
        ahead = further.drop("moved")
        if not further.where("moved").take(1):
            return words.join(ahead, "word")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: float = RATIO, crowded: int = CROWDED) -> DataFrame:
    """One row per word of the documents: ``word``, ``form``, ``root``, ``n``, ``n_near`` (its
    near words) and ``form_n`` (how often the form occurs)."""
    words = materialize(count_words(docs, min_length, min_count))
    near = (word_sets(words, min_length, crowded)
            .mapInArrow(_search, "word string, n_near bigint, rank bigint, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best")))
    far_more = -F.col("best.rank") >= ratio * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", F.when(far_more, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(far_more, -F.col("best.rank")).alias("form_n")))
    return follow_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")
