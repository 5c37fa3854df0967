import random
import re
from collections import Counter

import numpy as np

from cuvee.llm import language_model as lm
from cuvee.llm.quality import quality_report, with_quality
from odd_texts import SCHEMA, make_documents


def test_counts_against_plain_python(spark, tmp_path):
    rows = make_documents(80)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in quality_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_model_is_a_distribution():
    text = "the cat sat on the mat and the dog ran to the cat " * 20
    keys, n = np.unique(lm.grams_of([text])[0], return_counts=True)
    model = lm.fit(keys, n)
    for context in ("the", " ca", "zqx", "t o"):
        base = int(lm.grams_of([context])[0][-1]) & (lm.SYMBOLS ** 3 - 1)
        after = np.uint32(base * lm.SYMBOLS) + np.arange(lm.SYMBOLS, dtype=np.uint32)
        assert abs(np.exp(lm.log_probs(model, after).astype(float)).sum() - 1) < 1e-4


def test_keys_do_not_cross_texts():
    keys, starts = lm.grams_of(["ab", "", "a"])
    assert starts.tolist() == [0, 2, 2, 3] and keys[0] == keys[2] == 1


def test_gibberish_and_repetition_leave_the_band(spark):
    rows = make_documents(400)
    good = [r for r in rows if r[1] and len(r[1]) > 400 and len(set(r[1].split())) > 40]
    odd = [(9001, " ".join(f"{i * 7919:x}#qzx{i}kw" for i in range(200)), "en", "s")]
    docs = spark.createDataFrame([(a, b, "en", d) for a, b, _, d in good] + odd, SCHEMA)
    kept = {r["doc_id"]: r["quality"]["in_band"] for r in with_quality(docs).collect()}
    assert not kept[9001] and sum(kept.values()) >= 0.9 * len(good)


def test_copies_do_not_move_the_band(spark):
    """A third of the rows are copies of one text; the other texts pass as they do without it."""
    rng = random.Random(3)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=300)), "en", "s") for i in range(200)]
    copied = " ".join(rng.choices(words, k=900))
    docs = spark.createDataFrame(rows + [(1000 + i, copied, "en", "s") for i in range(100)], SCHEMA)
    kept = {r["doc_id"] for r in with_quality(docs).where("quality.in_band").select("doc_id").collect()}
    assert sum(i < 1000 for i in kept) >= 0.95 * len(rows)


def test_empty_table(spark):
    assert with_quality(spark.createDataFrame([], SCHEMA)).count() == 0
