"""Test the text queries on the smallest dataset against reference SQL, the tokenizers library and the labels."""

from __future__ import annotations

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from holdfast.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.common_lines_dropped, queries_sql.LINE_DEDUP_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DEDUP_SQL),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES_SQL),
        (queries.quality_verdicts, queries_sql.TEXT_STATISTICS_SQL),
    ],
    ids=["lines", "near duplicates", "unigram scores", "statistics"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    expected = run_sql(sql, small_dir)
    assert_same_rows(
        query(spark, small_dir).toArrow().select(expected.column_names), expected
    )


def test_token_digests(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY_FILE)
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in hash_inputs))
        )
    assert sorted(queries.token_digests(spark, small_dir).collect()) == expected


@pytest.mark.parametrize(
    ("query", "label", "cutoff"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, tmp_path, query, label, cutoff
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 5 == 0)
    flipped_labels = labels[label].where(~is_held_out, 1 - labels[label])
    labels.assign(**{label: flipped_labels}).to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{data_dir}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )

    scored, scored_flipped = (
        query(spark, str(path)).toPandas().set_index("doc_id").sort_index()
        for path in (data_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(scored, scored_flipped, atol=1e-5)
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= cutoff)).all()
    )
    joined = labels.join(scored, "doc_id")
    assert (joined.held_out == is_held_out).all()
    assert (joined.predicted == joined[label])[is_held_out].mean() >= 0.95


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_dir, texts
):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = [
        normalise(item)
        for item in pd.read_parquet(f"{small_dir}/benchmark.parquet").text
    ]
    expected = {
        doc_id: any(item in normalise(text) for item in benchmark_items)
        for doc_id, text in texts.items()
    }
    flagged_df = queries.benchmark_contamination(spark, small_dir)
    assert (
        any(expected.values())
        and dict(flagged_df.select("doc_id", "contaminated").collect()) == expected
    )
