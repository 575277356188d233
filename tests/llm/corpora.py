"""Small test corpora for the text operators. All text is synthetic."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.frames import create_local_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouä"]
_VOCABULARY = sorted(
    {
        "".join(np.random.default_rng(seed).choice(_SYLLABLES, 1 + seed % 3))
        for seed in range(6000)
    }
)
_ZIPF_WEIGHTS = np.random.default_rng(0).permutation(
    1 / np.arange(3, len(_VOCABULARY) + 3)
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  Words",
    "same same same same same",
    "ΟΔΟΣ İstanbul Straße é 日本語 🙂 joined wide\x1cbit\x85end",
    "nul\x00inside and\r\nCRLF\r\n",
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int = 120, words_per_line: int = 20) -> str:
    """Generate lines of words sampled from a Zipf distribution."""
    word_ids = np.random.default_rng(seed).choice(
        len(_VOCABULARY), num_words, p=_ZIPF_WEIGHTS / _ZIPF_WEIGHTS.sum()
    )
    lines = [
        word_ids[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(
        " ".join(_VOCABULARY[word_id] for word_id in line).capitalize() + "."
        for line in lines
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for i in np.random.default_rng(seed).choice(len(words), num_edits, replace=False):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with a zero-based ``doc_id``."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(num_partitions)


def make_edge_case_documents(
    spark: SparkSession, conflicting_cols: Sequence[str]
) -> DataFrame:
    """Create edge-case documents with extra columns, including ``conflicting_cols``, to test name collisions.

    The rows cover ``EDGE_CASE_TEXTS``, a very long text (ID 100), a duplicate row (ID 101) and a null ID.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(100, 60_000)),
        (101, generate_text(101)),
        (101, generate_text(101)),
        (None, generate_text(102)),
    ]
    extra_exprs = [
        f"if(doc_id = 1, NULL, 'given') AS `{name}`"
        for name in (*conflicting_cols, "row", "a.b")
    ]
    return create_local_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", *extra_exprs
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column ordered by ``doc_id``, with null IDs last."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def assert_rows_preserved(
    result: DataFrame, docs: DataFrame, output_cols: Sequence[str]
) -> list[dict]:
    """Assert that all input rows and passthrough columns are preserved, and return the rows ordered by ID.

    Each output column must appear exactly once and contain no nulls.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in output_cols
    ]
    assert result.columns == [*passthrough_cols, *output_cols]
    result_table, input_table = (
        df.toArrow().sort_by("doc_id") for df in (result, docs)
    )
    assert (
        result_table.select(passthrough_cols).to_pylist()
        == input_table.select(passthrough_cols).to_pylist()
    )
    assert not any(result_table[name].null_count for name in output_cols)
    return result_table.to_pylist()
