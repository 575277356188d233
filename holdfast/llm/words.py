"""Finding and hashing the words of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_LETTER_OR_DIGIT = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of rows. An empty run sums to zero."""
    filled = bounds[1:] > bounds[:-1]
    sums = np.zeros(
        (len(filled), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as a little-endian integer. Nothing is copied."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """Spans of a padded buffer. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        hashes = mix64(self._load(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) >> 3
        owner = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        pieces = self._load(self.starts[owner] + offset, self.lengths[owner] - offset)
        hashes[long] += segment_sum(
            mix64(pieces + offset.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(further),
        )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sliding_uint64_view(self.data)[starts] << (
            64 - 8 * np.minimum(lengths, 8)
        ).astype(np.uint64)


def split_words(texts: Sequence[bytes]) -> WordSpans:
    """The runs of anything but ASCII white space."""
    data = _join_padded(texts)
    return _spans_from_mask(
        texts, data, np.frombuffer(data.translate(_IS_NOT_SPACE), bool)
    )


def split_terms(texts: Sequence[bytes]) -> WordSpans:
    """The lower-cased runs of letters and digits, so that case, spacing and punctuation do not matter.

    Beyond ASCII, all is a letter but the Latin-1 signs and the block of general punctuation.
    """
    texts = [text.decode(errors="replace").lower().encode() for text in texts]
    data = _join_padded(texts)
    raw = np.frombuffer(data, np.uint8)
    inside = np.frombuffer(data.translate(_IS_LETTER_OR_DIGIT), bool).copy()
    signs = np.flatnonzero(raw == 0xC2)
    marks = np.flatnonzero(raw == 0xE2)
    inside[signs[:, None] + np.arange(2)] = False
    inside[marks[raw[marks + 1] <= 0x81, None] + np.arange(3)] = False
    return _spans_from_mask(texts, data, inside)


def _join_padded(texts: Sequence[bytes]) -> bytes:
    return b" ".join([b"", *texts, b" " * 8])


def _spans_from_mask(
    texts: Sequence[bytes], data: bytes, inside: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = np.ascontiguousarray(edges[::2])
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, text_starts)
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Overlapping runs of at most ``width`` words that together cover every word of every text."""

    width: int
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, bounds: np.ndarray, width: int, stride: int) -> SlidingWindows:
        """A window every ``stride`` words. The last ends with its text, and a text without words has none."""
        words = np.diff(bounds)
        slack = np.maximum(words - width, 0)
        counts = np.where(words > 0, -(-slack // stride) + 1, 0)
        owners = np.repeat(np.arange(len(words)), counts)
        offsets = np.minimum(concat_ranges(0, counts) * stride, slack[owners])
        return cls(
            width, owners, bounds[owners] + offsets, np.minimum(words, width)[owners]
        )

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, chosen: slice | np.ndarray) -> SlidingWindows:
        return SlidingWindows(
            self.width, self.owners[chosen], self.starts[chosen], self.lengths[chosen]
        )

    @property
    def filled(self) -> np.ndarray:
        """Which places of each window hold a word."""
        return np.arange(self.width) < self.lengths[:, None]

    def of(self, values: np.ndarray, padding: int) -> np.ndarray:
        """One value per word, arranged as one row per window."""
        return np.where(
            self.filled,
            values.take(self.starts[:, None] + np.arange(self.width), mode="clip"),
            padding,
        )
