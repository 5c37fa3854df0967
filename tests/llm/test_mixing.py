import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cuvee.llm.mixing import TARGET, leaf_budgets, mix, share_report


def shares(budget, nodes):
    """Budgets of siblings {name: (weight, capacity)} by repeatedly handing out what is left."""
    got, open_nodes = {n: 0.0 for n in nodes}, {n for n, (w, c) in nodes.items() if w > 0 and c > 0}
    while budget > 1e-9 and open_nodes:
        total = sum(nodes[n][0] for n in open_nodes)
        step = min(budget / total, min((nodes[n][1] - got[n]) / nodes[n][0] for n in open_nodes))
        for n in open_nodes:
            got[n] += step * nodes[n][0]
        budget -= step * total
        open_nodes = {n for n in open_nodes if nodes[n][1] - got[n] > 1e-9}
    return got


@pytest.mark.parametrize("budget", [50, 400, 900, 5000])
def test_budgets_against_a_simulation(spark, budget):
    leaves = [("a", "x", 100), ("a", "y", 10), ("a", None, 300), ("b", "x", 50), ("b", "z", 5), (None, "x", 400), ("c", "x", 70)]
    weights = {"top": {"a": 3.0, "c": 0.0}, "low": {"x": 2.0}}
    tops = {t: (weights["top"].get(t, 1.0), 2 * sum(n for u, _, n in leaves if u == t)) for t, *_ in leaves}
    expected = {}
    for top, own in shares(budget, tops).items():
        below = {low: (weights["low"].get(low, 1.0), 2 * n) for t, low, n in leaves if t == top}
        expected |= {(top, low): b for low, b in shares(own, below).items()}
    got = leaf_budgets(spark.createDataFrame(leaves, "top string, low string, tokens long"), ["top", "low"], weights, budget, 2)
    assert {(r["top"], r["low"]): pytest.approx(r["budget"], abs=1e-3) for r in got.collect()} == expected


@pytest.mark.parametrize("share,max_epochs", [(0.5, 1), (1.0, 2)])
def test_prefixes_fill_the_budgets(spark, share, max_epochs):
    rows = [(i, "w " * (1 + i * 7 % 13), "big" if i % 3 else f"s{i % 4}", 1) for i in range(600)]
    docs = spark.createDataFrame(rows + [(9000, None, None, 2), (9001, "", "big", 2)], "doc_id long, text string, source string, rest int")
    mixed = mix(docs, {"source": F.col("source")}, {}, share=share, max_epochs=max_epochs)
    assert mixed.columns == [*docs.columns, "_epochs"]
    got = mixed.collect()
    tokens = {}
    for _, text, source, _ in rows:
        tokens[source] = tokens.get(source, 0) + text.count("w")
    expected = shares(share * sum(tokens.values()), {s: (1.0, n * max_epochs) for s, n in tokens.items()})
    for source, budget in expected.items():
        taken = sum(r["text"].count("w") * r["_epochs"] for r in got if r["source"] == source and r["text"])
        assert budget - 13 <= taken <= budget + 1e-6
    assert {r["doc_id"]: r["_epochs"] for r in got} == {r["doc_id"]: r["_epochs"] for r in mix(
        docs.repartition(7), {"source": F.col("source")}, {}, share=share, max_epochs=max_epochs).collect()}


def test_pipeline_stage_reaches_the_target_shares(spark):
    """English has 60 % of the words and is cut to half; the other languages fill their shares."""
    langs = ["en"] * 9 + ["de", "fr", "es"] * 2
    rows = [(i, "w " * 60, langs[i % 15], "s") for i in range(3000)]
    rows += [(5000 + i, "w " * 3000, langs[i % 15], "s") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_to_target(spark, docs, "")
    assert mixed.columns == docs.columns
    levels = {"lang": F.col("lang")}
    got = {r["lang"]: r for r in share_report(docs, mixed, levels, TARGET).collect()}
    assert got["en"]["before"] == pytest.approx(0.6) and got["en"]["target"] == pytest.approx(0.5)
    for r in got.values():
        assert r["reached"] == pytest.approx(r["target"], abs=0.02)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs, {"source": F.col("source")}, {}).count() == 0


def test_columns_named_like_working_columns_stay(spark):
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 2], i, -i) for i in range(20)],
                                 "doc_id long, text string, source string, _rest long, __cut long")
    got = mix(docs, {"source": F.col("source")}, {}, share=1.0).collect()
    assert len(got) == 20 and all((r["_rest"], r["__cut"]) == (r["doc_id"], -r["doc_id"]) for r in got)
