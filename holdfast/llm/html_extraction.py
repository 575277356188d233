"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from holdfast.llm.block_features import N_LINK_TYPES, extract_block_features
from holdfast.llm.crf import LinearChainCrf, fit_crf
from holdfast.llm.html_blocks import parse_page
from holdfast.llm.labelled import sample_by_hash
from holdfast.llm.tasks import Texts, add_columns, text_bytes

MAX_TRAINING_PAGES = 2_000


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCrf:
    """Train an extractor on pages with ``html`` and ``main_text`` (one block per line) columns.

    At most ``max_pages`` pages are sampled by hash. Rows with a null in either column are dropped, and a model
    trained on no pages extracts nothing.
    """

    def build_chains(htmls: Texts, main_texts: Texts) -> list:
        chains = []
        for html, main_text in zip(htmls, main_texts, strict=True):
            page = parse_page(html.decode(errors="replace"))
            lines = [
                " ".join(line.split())
                for line in main_text.decode(errors="replace").split("\n")
            ]
            chains.append(
                (
                    *extract_block_features(page),
                    _align_blocks([block.text for block in page.blocks], lines),
                )
            )
        return list(zip(*chains, strict=True))

    pages = labelled_df.select(
        "html", "main_text", xxhash64("html", "main_text").alias("place")
    ).dropna()
    sample_df = sample_by_hash(pages, max_pages, "place").repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    schema = "features array<array<string>>, links array<int>, labels array<boolean>"
    chains_df = add_columns(
        sample_df,
        build_chains,
        schema,
        ["place"],
        [text_bytes("html"), text_bytes("main_text")],
    )
    return fit_crf(chains_df.toArrow().sort_by("place"), N_LINK_TYPES)


def extract_main_text(
    pages: DataFrame, model: LinearChainCrf, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``text``, built from the ``html`` blocks that the model labels as main content, and its length ``n_chars``.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    joined with newlines. No shuffle is needed. Null or empty pages, and pages without main content, produce ''.
    Malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, and input columns with the same
    names as the outputs are overwritten.
    """

    def extract_batch(htmls: Texts) -> tuple:
        texts = []
        for html in htmls:
            page = parse_page(html.decode("utf-8-sig", errors="replace"))
            texts.append(
                "\n".join(
                    block.text
                    for block in compress(
                        page.blocks, model.decode(*extract_block_features(page))
                    )
                )
            )
        return texts, [len(text) for text in texts]

    return add_columns(
        pages, extract_batch, "text string, n_chars long", keep, [text_bytes("html")]
    )


def _align_blocks(blocks: list[str], lines: list[str]) -> list[bool]:
    """Label the blocks that belong to the main text. Among duplicates, prefer those in the longest matching runs."""
    labels = [False] * len(blocks)
    for start, _, size in SequenceMatcher(
        None, blocks, lines, autojunk=False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
