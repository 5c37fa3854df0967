import os

import pytest

import corpus_pipeline
from odd_texts import SCHEMA, make_documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_act(spark, tmp_path):
    rows = make_documents(300)
    benchmark = " ".join(rows[40][1].split()[:60])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), [len(rows)]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept.append(docs.select("doc_id").distinct().count())
        if i == 2:
            assert not [r for r in docs.collect() if benchmark in r["text"]]
    assert all(a > b for a, b in zip(kept, kept[1:])) and kept[-1] > 0
    assert corpus_pipeline.write_tokens(spark, docs, str(tmp_path)).count() == docs.count()
