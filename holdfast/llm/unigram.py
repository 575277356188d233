"""Unigram language model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from holdfast.llm.additive import count_keys
from holdfast.llm.tasks import Texts
from holdfast.llm.words import split_words

_END_TOKEN = 0


class UnigramModel:
    """Unigram model with P(token) = (c + 1) / (N + V + 1).

    c is the token's training count, N the total number of training tokens and V the vocabulary size.

    Each text is split into words, which are ASCII-lowercased and compared by 64-bit hash, followed by an end
    token. A null or empty text contains only the end token. When used with ``score_texts``, the model adds
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N) and ``base_score`` (the text's
    log10 probability).
    """

    def __init__(self, train: DataFrame):
        self.keys_of = _tokenize
        self.counts = count_keys(train, self.keys_of)
        total_tokens, self.n_distinct = self.counts.agg(
            F.sum("count"), count("*")
        ).first()
        self.n_tokens = total_tokens or 0

    def with_values(self, keys_df: DataFrame) -> DataFrame:
        """Add a ``value`` column holding log10(c + 1), or null for tokens not seen in training."""
        joined_df = keys_df.join(
            self.counts.toDF("key", "seen").hint("merge"), "key", "left"
        )
        return joined_df.selectExpr("key", "uses", "log10(seen + 1) AS value")

    def columns(
        self, n_keys: Column, n_valued: Column, total: Column
    ) -> dict[str, Column]:
        """Return the per-text output column expressions, keyed by column name."""
        return {
            "n_tokens": n_keys,
            "n_known": n_valued,
            "train_tokens": lit(self.n_tokens).cast("long"),
            "base_score": total
            - n_keys * math.log10(self.n_tokens + self.n_distinct + 1),
        }


def _tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words([text.lower() for text in texts])
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(texts) + 1)
