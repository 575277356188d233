"""Deterministic random numbers derived only from a row's key and a seed.

Results are reproducible when a task is retried after an executor failure, and do not depend on how
the table is stored or partitioned.
"""

from __future__ import annotations

import math

import numpy as np

from holdfast.functions.sql import literal, quote

DEFAULT_SEED = 42

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def row_hash(key: str, seed: int, salt: str) -> str:
    """Return SQL for a uniformly distributed 64-bit hash of the key. Different salts give independent hashes."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {quote(key)})"


def random_bits(hashes: np.ndarray, draw_index: int | np.ndarray) -> np.ndarray:
    """Return the random 64-bit value at ``draw_index`` for each row hash. The arguments follow NumPy broadcasting."""
    step = (np.atleast_1d(draw_index).astype(np.uint64) + np.uint64(1)) * np.uint64(
        _GOLDEN
    )
    bits = hashes.astype(np.uint64) + step
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(_SECOND_MIX)
    return bits ^ (bits >> np.uint64(31))


def uniform(hashes: np.ndarray, draw_index: int | np.ndarray) -> np.ndarray:
    """The ``draw``-th uniform number of each row hash, strictly between 0 and 1."""
    return ((random_bits(hashes, draw_index) >> np.uint64(12)) + 0.5) / 2.0**52


def bootstrap_counts(hashes: np.ndarray, replicates: slice) -> np.ndarray:
    """Return Poisson bootstrap counts for a range of replicates, as a rows x replicates matrix.

    The counts are Poisson(1), the limit of sampling n of n rows with replacement, so each row can be
    sampled independently. Each count comes from a lookup table indexed by 16 random bits.
    """
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
    bucket_sizes = np.diff(np.rint(cdf * 2**16).astype(int), prepend=0)
    count_lookup = np.repeat(np.arange(len(bucket_sizes), dtype=np.uint8), bucket_sizes)
    first_draw, offset = divmod(replicates.start, 4)
    bits = random_bits(
        hashes[:, None], np.arange(first_draw, math.ceil(replicates.stop / 4))
    )
    return count_lookup[
        bits.view(np.uint16)[:, offset : offset + replicates.stop - replicates.start]
    ]
