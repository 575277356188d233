"""Array-backed count table for 128-bit keys, indexed by a minimal perfect hash function.

The hash is a cascade of bit arrays (BBHash; Limasset et al., 2017). Each key sets a bit at the first level where
it has no collision, and its slot is the rank of that bit: the number of set bits before it.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from holdfast.llm.words import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, each a row of two unsigned 64-bit integers, to unique slots from 0 to n - 1."""

    level_sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function. ``keys`` must be non-empty and contain no duplicates."""
        levels = []
        while len(keys):
            size = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
        return cls(np.array([len(level) for level in levels]), bits, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            positions = offset + _places(keys[pending], level, size)
            prefix_bits = self.bits[positions >> 6] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[positions[is_set] >> 6]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending, offset = pending[~is_set], offset + size
        return slots


@dataclass(frozen=True)
class CountTable:
    """Key-to-count lookup table using about 13 bytes per key.

    The second half of each key is stored as a fingerprint to reject unknown keys.
    """

    hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountTable:
        """Build a table from distinct keys and their counts. Counts saturate at 2^32 - 1."""
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return cls(
            perfect_hash,
            keys[slot_order, 1],
            np.minimum(counts[slot_order], _MAX_COUNT).astype(np.uint32),
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 for keys not in the table."""
        slots = self.hash.slots(keys)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == keys[:, 1]),
            self.counts[slots],
            0,
        )

    def to_bytes(self) -> bytes:
        """Serialise the table as an ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(
            archive,
            self.hash.level_sizes,
            self.hash.bits,
            self.hash.ranks,
            self.fingerprints,
            self.counts,
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> CountTable:
        """Deserialise a table written by ``to_bytes``."""
        *hash_arrays, fingerprints, counts = np.load(io.BytesIO(archive)).values()
        return cls(PerfectHash(*hash_arrays), fingerprints, counts)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
