"""Quality rules: plain text statistics, and perplexity bands of a character n-gram model.

A language's model gives the mean surprisal of a text's characters. A text passes when its mean
lies in a band around the median text of the language: below it are texts of a few endlessly
repeated strings, above it texts that hardly look like the language. The band widens for
short texts, whose means scatter more. Copies of a text count once, both in the model and in the
median, so a text does not become the norm by being repeated.

Defined results for odd input: a null text counts as empty, has no words and fails the base
rules; texts in a null or unlisted language share one model; repeated rows are judged each;
other columns pass through unchanged; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import language_model as lm
from cuvee.llm.bounded import long_texts

LANGUAGES = ("en", "de", "fr", "es")
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
# Band of the log perplexity around the language's median: fixed part below and above, plus the
# standard errors that the mean of a text of this length may be off.
BELOW, ABOVE, STANDARD_ERRORS = 0.05, 0.05, 2.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at the six ASCII white-space characters only
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            j = first.setdefault(window, i)
            if j != i:
                covered[i:i + WINDOW] = covered[j:j + WINDOW] = b"\1" * WINDOW
        repeated = sum(covered)
    return (len(words), len(text) - len(data) + sum(map(len, words)),
            len(data) - len(data.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated)


def with_quality(docs: DataFrame, languages: Sequence[str] = LANGUAGES, into: str = "quality") -> DataFrame:
    """Add a column with the text statistics, ``log_perplexity`` per character (null without
    characters), ``base_failed`` and ``kept``. It replaces a column of its name. The models are fitted
    on ``docs`` first."""
    long_texts(docs.sparkSession)
    models = lm.fit_models(docs, languages)
    medians = lm.median_means(docs, models, languages)
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)

    @F.arrow_udf(f"struct<{fields}, log_perplexity: double, in_band: boolean>")
    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        langs = [x if x in languages else lm.OTHER_LANGUAGE for x in langs.to_pylist()]
        means, in_band = np.full(len(texts), np.nan), np.ones(len(texts), bool)
        for name in set(langs):
            own = np.array([i for i, x in enumerate(langs) if x == name])
            if name not in medians:  # no characters to judge
                continue
            mean, n = lm.text_means(models[name], [texts[i] for i in own])
            slack = STANDARD_ERRORS * models[name].spread / np.sqrt(np.maximum(n, 1))
            means[own] = mean
            in_band[own] = (mean >= medians[name] - BELOW - slack) & (mean <= medians[name] + ABOVE + slack)
        counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays(
            [*(pa.array(c) for c in counts.T.copy()), pa.array(means, from_pandas=True), pa.array(in_band)],
            [*COUNTS, "log_perplexity", "in_band"])

    q = F.col(into)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    return (docs.withColumn(into, judge(F.col("text"), F.col("lang")))
            .withColumn(into, q.withField("base_failed", failed).withField("kept", ~failed & q["in_band"])))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = with_quality(docs.select("doc_id", "text", "lang"))
    return judged.select("doc_id", *(F.col("quality")[c].alias(c) for c in (*COUNTS, "base_failed", "kept", "log_perplexity")))
