"""Tests that BPE encoding and decoding match the tokenizers library."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.bpe import BytePairTokenizer, decode, encode
from holdfast.operators.frames import create_local_df
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    assert_rows_preserved,
    collect_column_by_id,
    make_edge_case_documents,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aab'sStT.,!09 \n\t\x1c\x85 ​̧́éΣİßǅ한가🙂",
    "<|endoftext|>",
    "<|EndOfText|>",
]


@cache
def both(name: str) -> tuple[BytePairTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return BytePairTokenizer.from_file(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=500, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@example(text="a" * 1001 + " " + "ab" * 500 + " " + "!" * 333)
def test_encode_and_decode_match_reference(name, text):
    tokenizer, reference = both(name)
    ids = np.frombuffer(tokenizer.encode(text.encode()), "<u4").tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids
    assert tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        reference.decode(ids, skip_special_tokens=False)
    ]


def test_handles_edge_case_rows(spark):
    (tokenizer, reference), docs = both(WORD_LEVEL), make_edge_case_documents(
        spark, ["Token_Ids", "decoded"]
    )
    encoded = encode(docs, tokenizer, with_decoded=True)
    for row in assert_rows_preserved(
        encoded, docs, ["n_tokens", "token_ids", "decoded"]
    ):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["token_ids"]) == (len(ids), ids)
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert "Exchange" not in get_physical_plan(encoded)
    assert encode(docs.limit(0), tokenizer).count() == 0


def test_byte_level_tokenizer_round_trips_text(spark):
    tokenizer = both(BYTE_LEVEL)[0]
    docs = make_edge_case_documents(spark, [])
    assert collect_column_by_id(
        decode(encode(docs, tokenizer), tokenizer), "decoded"
    ) == [text or "" for text in collect_column_by_id(docs, "text")]


def test_decode_skips_null_and_unknown_ids(spark):
    ids = create_local_df(
        spark,
        [(0, None), (1, []), (2, [64, None, -1, 10**6, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_column_by_id(decode(ids, both(BYTE_LEVEL)[0]), "decoded") == [
        "",
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        BytePairTokenizer(
            {"model": {"type": "WordPiece"}, "added_tokens": [], "decoder": None}
        )
