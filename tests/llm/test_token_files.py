import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuvee.llm.token_files import Encoder, pack, token_report, unpack
from odd_texts import SCHEMA, make_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_pack_round_trip(ranks):
    ranks = np.array(ranks, np.uint32)
    assert np.array_equal(unpack(*pack(ranks), len(ranks)), ranks)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as f:
        return Encoder(f.read())


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\xa0", "\x1c", "a", "the", "é", "Straße", "x²", "²", "ª", "'s", "'", ",", "12", "漢", "<|endoftext|>", "​"])).map("".join))
def test_pieces_give_the_ids_of_whole_texts(encoder, text):
    assert encoder(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_against_the_tokenizer(spark):
    rows = make_documents(60)
    got = {r["doc_id"]: r for r in token_report(spark, spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"]) == (start, len(ids))
        assert got[doc_id]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark):
    assert token_report(spark, spark.createDataFrame([], SCHEMA)).count() == 0
