"""Corpus pipeline: remove toxic documents, common lines, near-duplicates and benchmark leaks, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Nulls, empty texts and duplicate rows
are handled as in the underlying operators, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from holdfast.functions.sql import quote
from holdfast.llm.bpe import encode
from holdfast.llm.decontamination import decontaminate
from holdfast.llm.line_dedup import drop_common_lines
from holdfast.llm.near_dedup import MinHash, drop_near_duplicates
from holdfast.llm.queries import load_word_tokenizer, load_training_labels
from holdfast.llm.toxicity import fit_toxicity_distributed, score_toxicity
from holdfast.sources.tables import load_table, read_parquet
from holdfast.workspace import make_scratch_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on all labelled documents and keep the documents it predicts are non-toxic."""
    model = fit_toxicity_distributed(docs, load_training_labels(spark, sf_dir, "toxic"))
    return (
        score_toxicity(_pack_rows(docs), model, keep=["row"])
        .filter("predicted = 0")
        .select("row.*")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop any document that this leaves blank."""
    cleaned_df = drop_common_lines(_pack_rows(docs), min_documents=10, keep=["row"])
    cleaned_df = cleaned_df.filter(r"n_dropped = 0 OR text RLIKE r'\S'")
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that quote or paraphrase the benchmark."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``n_tokens``, ``token_ids`` and ``decoded`` (the text a model will see) for each ``doc_id``."""
    return encode(docs, load_word_tokenizer(), with_decoded=True, keep=["doc_id"])


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared scratch directory."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = read_parquet(spark, f"{scratch_dir}/{name}")
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operator outputs cannot overwrite input columns."""
    return docs.select("text", struct(*map(quote, docs.columns)).alias("row"))
