import re

from cuvee.llm.decontamination import contained_items
from odd_texts import SCHEMA, make_documents


def shingles(text):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_against_all_pairs(spark):
    rows = make_documents(150)
    items = [(i, (text or "")[20:20 + 60 * (1 + i % 9)]) for i, (_, text, *_) in enumerate(rows) if i % 3 == 0]
    items += [(900, None), (901, ""), (902, rows[30][1]), (902, rows[31][1]), (903, "one two"), (903, "one two")]
    words = rows[7][1].split()
    items.append((904, " ".join(words[100:140] + ["changed"] + words[141:180])))  # 5 of 76 shingles differ
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "item")
    got = {(r["doc_id"], r["item_id"], round(r["containment"], 6)) for r in contained_items(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected, best = set(), {}
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    for item_id, text in items:
        item = shingles(text)
        for doc_id, doc in sets.items():
            if item and len(item & doc) * 100 >= 80 * len(item):
                expected.add((doc_id, item_id, round(len(item & doc) / len(item), 6)))
    assert got == expected and (7, 904) in {x[:2] for x in got}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(make_documents(20), SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert contained_items(docs, items).count() == 0
    assert contained_items(docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).count() == 0
