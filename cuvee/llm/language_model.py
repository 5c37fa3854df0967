"""A character n-gram model with modified Kneser-Ney smoothing, counted by Spark.

Characters are folded into 32 symbols (letters without accents and case, one symbol for all
digits, a few classes of marks), so a language has at most 32^4 four-grams whatever the size
of the corpus. That bound is what allows the counts to reach the driver and the model to
reach every task: at most about 8 MB per language. The counts cover every text whole, and
copies of a text count once.

A model holds, per order, the sorted keys of the n-grams seen with their log probabilities,
and of the contexts seen with their back-off weights. Unseen n-grams back off.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS, ORDER = 32, 4
SPACE, DIGIT, POINT, MARK, OTHER_LETTER, ALPHABET = 0, 27, 28, 29, 30, 31
FOLDED = 0x3000
OTHER_LANGUAGE = "other"
# Characters of one vectorised step; a longer text is a step of its own.
STEP = 1 << 18


@functools.cache
def _folding() -> np.ndarray:
    """Symbol of each code point below ``FOLDED``; those above are letters of other scripts."""
    def symbol(c: str) -> int:
        base = unicodedata.normalize("NFD", c)[0].lower()
        if "a" <= base <= "z":
            return ord(base) - 96
        if c.isspace():
            return SPACE
        if c.isdigit():
            return DIGIT
        if c.isalpha():
            return ALPHABET if base < "ɐ" else OTHER_LETTER
        return POINT if c in ".,;:!?'\"()-" else MARK
    return np.array([symbol(chr(i)) for i in range(FOLDED)] + [OTHER_LETTER], np.uint8)


def grams_of(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Four-gram keys of all characters of the texts, and where each text starts among them.
    The first characters see spaces before the text."""
    points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    starts = np.cumsum([0, *(len(p) for p in points)])
    padded = np.zeros(starts[-1] + (ORDER - 1) * len(points), np.uint32)
    inside = np.ones(len(padded), bool)
    for i, p in enumerate(points):
        at = starts[i] + (ORDER - 1) * (i + 1)
        inside[at - ORDER + 1:at] = False
        padded[at:at + len(p)] = _folding()[np.minimum(p, FOLDED)]
    keys = padded.copy()
    for back in range(1, ORDER):
        keys[back:] += padded[:-back] << np.uint32(5 * back)
    return keys[inside], starts


def steps(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``STEP`` characters."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > STEP:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


class Level(NamedTuple):
    """N-grams of one order: sorted keys with log probabilities, sorted contexts with weights."""

    keys: np.ndarray
    log_probs: np.ndarray
    contexts: np.ndarray
    log_backoffs: np.ndarray


class Model(NamedTuple):
    levels: tuple[Level, ...]  # longest n-grams first
    spread: float  # of the surprisal of a character of the counted corpus


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discount of counts 0, 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.1), k - 0.1) for k, x in enumerate(d, 1))])


def fit(keys: np.ndarray, counts: np.ndarray) -> Model:
    """Interpolated modified Kneser-Ney over the counted four-grams of one language."""
    full = np.zeros(SYMBOLS ** ORDER)
    full[keys] = counts
    tables = [full.reshape((SYMBOLS,) * ORDER)]
    while tables[-1].ndim > 1:  # shorter n-grams count how many symbols they follow
        tables.append((tables[-1] > 0).sum(axis=0).astype(float))
    lower, levels = np.full((), 1 / SYMBOLS), []
    for table in reversed(tables):
        discounts = _discounts(table)[np.minimum(table, 3).astype(int)]
        total = table.sum(axis=-1, keepdims=True)
        backoff = np.where(total > 0, discounts.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        probs = (table - discounts) / np.maximum(total, 1) + backoff * lower
        seen, context = np.flatnonzero(table), np.flatnonzero(total)
        levels.insert(0, Level(seen.astype(np.uint32), np.log(probs.ravel()[seen]).astype(np.float32),
                               context.astype(np.uint32), np.log(backoff.ravel()[context]).astype(np.float32)))
        lower = probs
    surprisal = -np.log(lower.ravel()[keys])
    mean = np.average(surprisal, weights=counts)
    return Model(tuple(levels), float(np.average((surprisal - mean) ** 2, weights=counts)) ** 0.5)


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(sorted_keys, wanted)
    at[at == len(sorted_keys)] = 0
    return at, sorted_keys[at] == wanted


def log_probs(model: Model, keys: np.ndarray) -> np.ndarray:
    """Log probability of the last symbol of each four-gram after the three before it."""
    out, left, keys = np.zeros(len(keys), np.float32), np.arange(len(keys)), keys.astype(np.uint32)
    for i, level in enumerate(model.levels):
        at, hit = _find(level.keys, keys)
        out[left[hit]] += level.log_probs[at[hit]]
        left, keys = left[~hit], keys[~hit]
        if not len(keys):
            return out
        at, known = _find(level.contexts, keys >> np.uint32(5))
        out[left[known]] += level.log_backoffs[at[known]]
        keys = keys & np.uint32(SYMBOLS ** (ORDER - i - 1) - 1)
    out[left] -= np.log(SYMBOLS)
    return out


def text_means(model: Model, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean surprisal of the characters of each text (NaN without characters), and their number."""
    means, sizes = [np.empty(0)], [np.empty(0, int)]
    for a, b in steps(texts):
        keys, starts = grams_of(texts[a:b])
        n = np.diff(starts)
        sums = np.diff(np.append(0.0, np.cumsum(-log_probs(model, keys), dtype=float))[starts])
        means.append(np.where(n > 0, sums / np.maximum(n, 1), np.nan))
        sizes.append(n)
    return np.concatenate(means), np.concatenate(sizes)


def language_group(languages: Sequence[str]) -> Column:
    return F.when(F.col("lang").isin(*languages), F.col("lang")).otherwise(OTHER_LANGUAGE)


def count_grams(docs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Occurrences of each four-gram per language over the distinct texts: ``language``, ``key``, ``n``.
    Each task adds up its own rows first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            for name in set(names):
                own = texts.filter(pa.array([x == name for x in names])).to_pylist()
                for a, b in steps(own):
                    n = np.bincount(grams_of(own[a:b])[0], minlength=SYMBOLS ** ORDER)
                    sums[name] = sums[name] + n if name in sums else n
        for name, n in sums.items():
            keys = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys), pa.array(n[keys])],
                                             ["language", "key", "n"])

    return (docs.where("text is not null").select(language_group(languages).alias("language"), F.col("text")).distinct()
            .mapInArrow(count, "language string, key bigint, n bigint")
            .groupBy("language", "key").agg(F.sum("n").alias("n")))


def fit_models(docs: DataFrame, languages: Sequence[str]) -> dict[str, Model]:
    """One model per language, and one for the texts of all other languages together."""
    counted = count_grams(docs, languages).toPandas()
    return {name: fit(own["key"].to_numpy(), own["n"].to_numpy()) for name, own in counted.groupby("language")}


def median_means(docs: DataFrame, models: dict[str, Model], languages: Sequence[str]) -> dict[str, float]:
    """Median over the distinct texts of each language of their mean surprisal."""
    @F.arrow_udf("double")
    def mean(texts: pa.Array, names: pa.Array) -> pa.Array:
        texts, names, out = texts.to_pylist(), names.to_pylist(), np.full(len(texts), np.nan)
        for name in set(names):
            own = [i for i, x in enumerate(names) if x == name]
            out[own] = text_means(models[name], [texts[i] for i in own])[0]
        return pa.array(out, from_pandas=True)

    language = language_group(languages)
    means = docs.where("text != ''").select(language.alias("language"), F.xxhash64("text").alias("text"),
                                            mean(F.col("text"), language).alias("mean"))
    medians = (means.groupBy("language", "text").agg(F.first("mean").alias("mean"))
               .groupBy("language").agg(F.percentile_approx("mean", 0.5).alias("median")))
    return {r["language"]: r["median"] for r in medians.collect()}
