"""Quality filtering by heuristic rules and similarity to trusted text, using only built-in DataFrame functions.

Words are split on ASCII whitespace, and a null text has no words. Similarity is the importance weight
of Xie et al. (2023): a log-likelihood ratio between two multinomials over hashed unigrams and bigrams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from holdfast.functions.sql import literal, aliased_columns
from holdfast.llm.tasks import broadcast_if_small, passthrough_columns
from holdfast.workspace import materialise

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_OUTPUT_COLUMNS = (*STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio")
_TEXT_EXPR = "coalesce(text, '')"
_WORDS_EXPR = rf"array_remove(split({_TEXT_EXPR}, r'\s+'), '')"
_POSITION_BITS = 31
# Store weights as fixed-point integers so that sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. Raw counts are scaled to the trusted total, then ``smoothing`` is
    added to every bucket of both distributions, so sparse buckets get a log ratio near 0 instead of noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.08
    buckets: int = 1 << 16
    smoothing: float = 20.0


def apply_quality_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS`` and the ``base_failed``, ``kept`` and ``log_ratio`` columns.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in trigrams that occur
    more than once. ``base_failed`` flags documents with too few words or too many repeated words. ``log_ratio`` is
    the mean of log(trusted / raw probability) over a text's n-grams, where a text is trusted if its ``doc_id`` is in
    ``trusted_ids``. A document is kept if it passes the base rules and ``log_ratio`` is at least ``min_log_ratio``.

    ``log_ratio`` is 0 if the text has no words or there is no trusted text. Rows with a null id are never trusted
    but are scored normally. Duplicate rows are preserved, and output columns replace input columns of the same name.
    """
    bucket_weights = broadcast(bucket_log_ratios(docs, trusted_ids, rules))
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
    ngrams = _explode_ngram_buckets(
        docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text"),
        rules,
        "doc_id",
        "text_hash",
    )
    ratios = ngrams.join(bucket_weights, "bucket").groupBy("doc_id", "text_hash")
    ratios = ratios.agg(
        *aliased_columns(ratio=f"sum(weight) / count(*) / {_FIXED_POINT_SCALE}")
    )
    ratios = ratios.select(struct("doc_id", "text_hash").alias("identity"), "ratio")

    passthrough = passthrough_columns(docs, keep, _OUTPUT_COLUMNS)
    stats = docs.select(
        join_key,
        struct(*passthrough, lit(0).alias("kept")).alias("row"),
        F.expr(_statistics_expr()),
    )
    scored = stats.join(ratios.hint("merge"), "identity", "left").selectExpr(
        "*",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        "coalesce(ratio, 0D) AS log_ratio",
    )
    scored = scored.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
    )
    return scored.select(*(f"row.{name}" for name in passthrough), *_OUTPUT_COLUMNS)


def bucket_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``weight`` of each ``bucket`` in the corpus: log(trusted / raw probability) in millionths.

    Both multinomials are counted in a single pass, without sampling. The result has at most ``rules.buckets`` rows.
    """
    trusted = broadcast_if_small(
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    flagged_docs = docs.select("doc_id", "text").join(trusted, "doc_id", "left")
    counts = _explode_ngram_buckets(flagged_docs, rules, "is_trusted").groupBy("bucket")
    counts = counts.agg(*aliased_columns(raw="count(*)", target="count(is_trusted)"))
    expected_expr = "raw * (sum(target) OVER () / sum(raw) OVER ())"
    ratio_expr = f"(target + {literal(rules.smoothing)}) / ({expected_expr} + {literal(rules.smoothing)})"
    return materialise(
        counts.selectExpr(
            "bucket",
            f"bigint(round({_FIXED_POINT_SCALE} * ln({ratio_expr}))) AS weight",
        )
    )


def _explode_ngram_buckets(
    docs: DataFrame, rules: QualityRules, *keep: str
) -> DataFrame:
    """Explode each text into one row per unigram and per bigram, with the n-gram's hash ``bucket``.

    Avoids higher-order functions, because Spark interprets their lambdas instead of generating code.
    """
    bigrams_expr = "inline(arrays_zip(words, slice(array_prepend(words, ''), 1, size(words)))) AS (word, earlier)"
    buckets_expr = f"stack(2, pmod(hash(word), {rules.buckets}), pmod(hash(word, 0, earlier), {rules.buckets})) AS bucket"
    tokenized = docs.selectExpr(*keep, f"explode(array({_WORDS_EXPR})) AS words")
    return tokenized.selectExpr(*keep, bigrams_expr).selectExpr(*keep, buckets_expr)


def _statistics_expr() -> str:
    """Build SQL for the ``STATISTIC_COLUMNS``. As a generator it runs once per row, however its columns are used."""
    lines_expr = rf"filter(split({_TEXT_EXPR}, '\n'), line -> line RLIKE r'\S')"
    stat_exprs = (
        "size(words)",
        "length(array_join(words, ''))",
        f"regexp_count({_TEXT_EXPR}, '[#*$%&|<>]')",
        _bind_variables("size(lines) - size(array_distinct(lines))", lines=lines_expr),
        _repeated_words_expr(),
    )
    fields = ", ".join(
        f"bigint({expr}) AS {name}"
        for name, expr in zip(STATISTIC_COLUMNS, stat_exprs, strict=True)
    )
    return f"inline(transform(array({_WORDS_EXPR}), words -> struct({fields})))"


def _repeated_words_expr() -> str:
    """Build SQL that counts the elements of ``words`` covered by a repeated trigram.

    Each trigram is packed into one integer (hash in the high bits, position in the low bits) because integers sort
    quickly. Only trigrams whose hash matches a neighbour's after sorting are then built as strings and compared exactly.
    """
    position_mask = f"{(1 << _POSITION_BITS) - 1}L"
    hash_matches = f"zip_with(marks, slice(marks, 2, size(marks)), (a, b) -> if(b <= (a | {position_mask}), array(a, b), array()))"
    trigram_struct = (
        "struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram, at)"
    )
    is_repeat = " OR ".join(
        f"own.gram = get(grams, at + {offset}).gram" for offset in (-1, 1)
    )
    return _bind_variables(
        "aggregate(transform(starts, (own, at) -> least(3, get(starts, at + 1) - own)), 0L, (sum, new) -> sum + new)",
        pairs="zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))",
        hashes=f"zip_with(pairs, slice(words, 3, size(words)), (a, b) -> xxhash64(a, b) & ~{position_mask})",
        marks="sort_array(transform(slice(hashes, 1, greatest(size(words) - 2, 0)), (own, at) -> own | at))",
        suspects=f"transform(array_distinct(flatten({hash_matches})), own -> int(own & {position_mask}))",
        grams=f"sort_array(transform(suspects, at -> {trigram_struct}))",
        starts=f"sort_array(filter(grams, (own, at) -> {is_repeat}).at)",
    )


def _bind_variables(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL that evaluates each named binding once. A binding may reference earlier ones."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
