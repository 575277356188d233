"""Queries that apply the training-data operators to a data directory, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, size

from holdfast.llm.additive import score_texts
from holdfast.llm.bpe import BytePairTokenizer, encode
from holdfast.llm.chat import parse_turns, extract_loss_text
from holdfast.llm.context_tree import ContextTreeModel
from holdfast.llm.decontamination import flag_contamination
from holdfast.llm.line_dedup import drop_common_lines
from holdfast.llm.near_dedup import MinHash, cluster_near_duplicates
from holdfast.llm.quality_ranking import classify_quality
from holdfast.llm.quality_rules import apply_quality_rules
from holdfast.llm.toxicity import fit_toxicity_on_sample, score_toxicity
from holdfast.llm.unigram import UnigramModel
from holdfast.sources.tables import load_table

WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the lowercasing BPE tokenizer with end-of-word markers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return BytePairTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from the labels table as ``label``, excluding the 20% holdout set."""
    return (
        load_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, of=5))
        .select("doc_id", col(label_col).alias("label"))
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and digests of each one's turns and loss-masked text.

    A digest needs its whole input in one value, so unlike formatting, this audit collects each conversation into one row.
    """
    segments = formatted.select(
        "conv_id",
        "segment",
        length("formatted").alias("chars"),
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("masked"),
    )
    turns_text_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    conversations = segments.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("masked")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        expr(
            f"sort_array(collect_list(struct(segment, {turns_text_expr} AS listed, masked))) AS parts"
        ),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.listed, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.masked, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = _load_documents(spark, data_dir)
    encoded = encode(
        docs, load_word_tokenizer(), packed=True, with_decoded=True, keep=["doc_id"]
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a model trained on an 80% split."""
    labels = load_training_labels(spark, data_dir, "quality")
    return _with_holdout_flag(
        classify_quality(
            _load_documents(spark, data_dir), labels, cutoff=0.3, keep=["doc_id"]
        )
    )


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return per-document line counts and a digest of the cleaned text."""
    cleaned = drop_common_lines(
        _load_documents(spark, data_dir), min_documents=10, keep=["doc_id"]
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity of their three-word shingles."""
    return cluster_near_duplicates(
        _load_documents(spark, data_dir), MinHash(shingle_words=3, similarity=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context tree models trained on six of seven folds."""
    docs = _load_documents(spark, data_dir, reread=True).withColumn(
        "held_out", _in_fold(2, of=7)
    )
    train = docs.filter("NOT held_out")
    return score_texts(
        docs,
        [UnigramModel(train), ContextTreeModel(train)],
        keep=["doc_id", "held_out"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction from a model trained on an 80% split."""
    docs = _load_documents(spark, data_dir)
    model = fit_toxicity_on_sample(docs, load_training_labels(spark, data_dir, "toxic"))
    return _with_holdout_flag(score_toxicity(docs, model, cutoff=0.5, keep=["doc_id"]))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and filter result, using documents labelled good as the trusted set."""
    trusted = load_table(spark, data_dir, "labels").filter("quality = 1")
    return apply_quality_rules(
        _load_documents(spark, data_dir), trusted, keep=["doc_id"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase the benchmark and report the matching items."""
    docs = _load_documents(spark, data_dir, reread=True)
    return flag_contamination(
        docs, load_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )


def _with_holdout_flag(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def _load_documents(
    spark: SparkSession, data_dir: str, reread: bool = False
) -> DataFrame:
    return load_table(spark, data_dir, "documents", spread=True, reread=reread).select(
        "doc_id", "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
