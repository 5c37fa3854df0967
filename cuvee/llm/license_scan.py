"""Licence detection with ordered signature rules.

A text is lower-cased (A-Z only) and reduced to its words, joined by one space, or by a line break
where a sentence ends, for the rules that stay within a sentence. A rule's
regular expression runs only where the rule's keyword occurs. Detections are taken by
priority, then length; one that lies within the span of an already accepted detection is
suppressed. Base phrases are always reported, also within stronger detections.

Defined results for odd input: null and empty texts have no words and no detections; repeated
rows are scanned each; other columns pass through unchanged. Memory per task is a small
multiple of the longest text.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.license_rules import BASE_PHRASES, signature_rules, whole_words

DETECTION = "array<struct<label:string,priority:int,first_word:bigint,n_words:bigint>>"
SCAN = f"struct<n_words:bigint,base:{DETECTION},detections:{DETECTION}>"

# A-Z become a-z, marks that end sentences a full stop, white space a space, other marks a comma.
_MARKED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                else 46 if b in b".!?" else 32 if b in b" \t\n\v\f\r" else 44 for b in range(256))
_WITHOUT_MARKS = bytes.maketrans(b".,", b"  ")
# White space after the mark ends a sentence, but not in "v. 2".
_SENTENCE_END = re.compile(rb"(?<![ ,]v)\.[.,]* ")


@functools.cache
def _rules():
    """The rules by keyword, and the base phrases; compiled once per Python worker."""
    by_keyword: dict[bytes, list] = {}
    for rule in signature_rules():
        by_keyword.setdefault(rule.keyword, []).append(rule)
    base = [(phrase.encode(), label, whole_words(phrase)) for phrase, label in BASE_PHRASES.items()]
    return by_keyword, base


def scan_text(text: bytes | None) -> dict:
    """Word count, base places and surviving detections of one text."""
    marked = _SENTENCE_END.sub(b"\n", (text or b"").translate(_MARKED)).translate(_WITHOUT_MARKS)
    sentences = b"\n".join(filter(None, (b" ".join(part.split()) for part in marked.split(b"\n"))))
    joined = sentences.replace(b"\n", b" ")
    words = joined.split()
    by_keyword, base_phrases = _rules()

    @functools.cache
    def word_starts() -> list[int]:
        return list(itertools.accumulate((len(word) + 1 for word in words), initial=0))

    def place(match, label: str, priority: int) -> dict:
        return {"label": label, "priority": priority, "first_word": bisect.bisect_left(word_starts(), match.start()),
                "n_words": match.group().count(b" ") + 1}

    base = [place(m, label, 100) for phrase, label, pattern in base_phrases if phrase in joined
            for m in pattern.finditer(joined)]
    found = [(rule, m) for keyword, rules in by_keyword.items() if keyword in joined
             for rule in rules for m in rule.pattern.finditer(sentences if rule.in_sentence else joined)]
    found.sort(key=lambda x: (-x[0].priority, x[1].start() - x[1].end(), x[1].start(), x[0].label))
    # An accepted span covers a later one when it starts no later and ends no earlier. The
    # furthest end by start is kept sorted, so long licence texts stay fast.
    kept, covered = [], _Spans()
    for rule, m in found:
        if covered.add(m.start(), m.end()):
            kept.append(place(m, rule.label, rule.priority))
    return {"n_words": len(words), "base": base, "detections": sorted(kept, key=lambda d: (d["first_word"], d["label"]))}


class _Spans:
    """Accepted spans, none within another, so starts and ends rise together."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Accept the span unless an accepted one contains it."""
        i = bisect.bisect_right(self.starts, start)
        if i and self.ends[i - 1] >= end:
            return False
        j = i  # spans that the new one contains no longer decide anything
        while j < len(self.ends) and self.ends[j] <= end:
            j += 1
        if i and self.starts[i - 1] == start:
            i -= 1
        self.starts[i:j], self.ends[i:j] = [start], [end]
        return True


def with_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """Add a column with the word count, the base places and the detections of each text. It replaces a
    column of its name."""

    @F.arrow_udf(SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), *((name, pa.list_(pa.struct([
            ("label", pa.string()), ("priority", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int64())])))
            for name in ("base", "detections"))])
        return pa.array([scan_text(x.as_buffer().to_pybytes() if x.is_valid else None)
                         for x in texts.cast(pa.binary())], kind)

    return docs.withColumn(into, scan(F.col(text)))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases. ``score`` is the
    share of the words that accepted detections and base phrases cover."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = with_licenses(docs.select("doc_id", "text")).select("doc_id", "licenses.*")
    starts, labels = F.col("base.first_word"), lambda *kinds: F.array_join(F.array_sort(F.array_distinct(F.concat(*kinds))), ",")
    covered = F.aggregate(F.concat("base", "detections"), F.lit(0).cast("bigint"), lambda n, d: n + d["n_words"])
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base.label").alias("base_labels"), labels("base.label", "detections.label").alias("labels"),
        F.when(F.col("n_words") > 0, F.least(F.lit(1.0), covered / F.col("n_words"))).otherwise(0.0).alias("score"))
