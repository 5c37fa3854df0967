"""Repeated lines against a plain pass over all lines."""

import random

from cuvee.llm.line_dedup import drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_documents, min_length):
    key = lambda line: line.strip("\t\n\x0b\x0c\r ").translate(LOWER)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders.setdefault(key(line), set()).add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_length or len(holders.get(key(line), ())) < min_documents
                or min(holders[key(line)]) == doc_id]
        result.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    pool = ["All rights reserved.", " all RIGHTS reserved.\t", "ÉCOLE élémentaire", "éCOLE Élémentaire", "École élémentaire",
            "short", "", "\x0bNine char\r", "Ten chars!", " Menu | Home | About", "Menu | Home | About"]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.6 else f"own line {rng.random()}" for _ in range(rng.randint(1, 9))))
            for i in range(150)]
    return rows + [(500, None), (501, ""), (502, "\n\n"), (None, "Menu | Home | About\nx"), rows[3], (3, "Ten chars!\nnew"),
                   (503, "\n".join(["a very common line"] * 3000 + ["end"])), (504, "a very common line")]


def test_equals_a_plain_pass(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for min_documents, min_length in [(2, 10), (4, 3)]:
        got = [tuple(r) for r in drop_repeated_lines(docs, min_documents, min_length).select("doc_id", "text", "n_lines", "n_dropped").collect()]
        assert sorted(got, key=repr) == expected(rows, min_documents, min_length)


def test_other_columns_and_empty_table(spark):
    schema = "doc_id long, text string, id string, mark int, n_lines string, position int, doc string"
    docs = spark.createDataFrame([(1, "a line that repeats", "i", 7, "old", 3, "d"), (2, "A line that repeats\nb", None, 8, "old", 4, None)], schema)
    got = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert (got[2]["text"], got[2]["n_lines"], got[2]["n_dropped"], got[2]["mark"], got[2]["position"]) == ("b", 2, 1, 8, 4)
    assert (got[1]["text"], got[1]["id"], got[1]["doc"], got[1]["n_dropped"]) == ("a line that repeats", "i", "d", 0)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
