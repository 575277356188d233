"""Tests that each pipeline stage removes exactly the expected documents. The corpus is synthetic."""

from __future__ import annotations

import corpus_pipeline
from holdfast.operators.frames import create_local_df
from tests.llm.corpora import replace_random_words, generate_text
from tests.llm.test_toxicity import generate_toxic_text, make_labelled_corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long, predicted string, n_dropped string"
BOILERPLATE_LINE = "Sign up for our newsletter!"


def write_tables(
    spark, data_dir, texts: list, labels: list[int], benchmark_items: list[str]
) -> None:
    rows = [
        (doc_id, text, None, len(text or ""), "given", "given")
        for doc_id, text in enumerate(texts)
    ]
    create_local_df(spark, rows + rows[-1:], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, enumerate(labels), "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    (texts, labels), benchmark_item = make_labelled_corpus(range(300)), generate_text(
        9000, 25, 25
    )
    texts += [f"{generate_text(seed)}\n{BOILERPLATE_LINE}" for seed in range(300, 310)]
    texts += [
        BOILERPLATE_LINE,
        generate_toxic_text(311),
        texts[1],
        replace_random_words(texts[2], 0, 1),
        f"{generate_text(314)} {benchmark_item}",
    ]
    texts += [None, "", generate_text(317, 20_000)]
    write_tables(spark, tmp_path, texts, labels, [benchmark_item])

    removed_ids, docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.schema == docs.schema
        removed_ids[name] = sorted(
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs = output_df
    assert removed_ids == {
        "toxicity": [*range(0, 300, 5), 311],
        "line_dedup": [310],
        "near_dedup": [312, 313, 317],
        "decontamination": [314],
    }
    assert docs.filter("doc_id = 300").first()[1:] == (
        generate_text(300),
        None,
        len(generate_text(300)),
        "given",
        "given",
    )

    token_counts = dict(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    )
    assert sorted(token_counts) == sorted(row.doc_id for row in docs.collect())
    assert [doc_id for doc_id, count in sorted(token_counts.items()) if count == 0] == [
        315,
        316,
    ]


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "decoded"]
        and result.count() == 0
    )
