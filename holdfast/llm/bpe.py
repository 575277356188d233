"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from holdfast.functions.batches import to_list_array
from holdfast.llm.tasks import Texts, add_columns, broadcast_model

MAX_CACHED_CHUNKS = 450_000

# Default pre-tokenizer regex for byte-level vocabularies that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_MAX_CACHED_CHUNK_LENGTH = 32
_NO_SYMBOL = -1


class BytePairTokenizer:
    """A byte-level BPE tokenizer for the ``tokenizer.json`` format, with an optional end-of-word suffix.

    It does not insert special tokens, truncate or pad. Special tokens already in the text map to their own IDs.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")
        self._word_pattern = _word_pattern(
            _get_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._ignores_space = " " not in "".join(
            self._word_pattern.findall("a b 1 2 . , ")
        )
        steps = _get_steps(config["normalizer"], "normalizers")
        self._normalisers = [
            _build_normaliser(step)
            for step in steps
            if not (self._ignores_space and step == _COLLAPSE_WHITESPACE_STEP)
        ]
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        byte_to_char = _bytes_to_unicode()
        self._inner_ids = [vocab[char] for char in byte_to_char]
        self._final_ids = [
            vocab[char + (model.get("end_of_word_suffix") or "")]
            for char in byte_to_char
        ]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token)) if decoder else token.encode()
            for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._special_ids.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._separator = b"" if decoder else b" "

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Load a ``tokenizer.json`` file. Executors do not need access to it."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token IDs, packed as little-endian unsigned 32-bit integers."""
        encoded = []
        for part in self._special_pattern.split(text.decode(errors="replace")):
            if part in self._special_ids:
                encoded.append(struct.pack("<I", self._special_ids[part]))
                continue
            for normalise in self._normalisers:
                part = normalise(part)
            chunks = (
                part.replace("\n", " ").split(" ")
                if self._ignores_space
                else self._word_pattern.findall(part)
            )
            encoded += map(self._cache.__getitem__, chunks)
        return b"".join(encoded)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to a string, skipping null and unknown IDs.

        With a byte-level decoder the original bytes are restored; otherwise tokens are joined with spaces.
        """
        flat_ids = pc.list_flatten(ids)
        is_known = pc.fill_null(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
            ),
            False,
        )
        lengths = np.bincount(
            pc.list_parent_indices(ids).filter(is_known), minlength=len(ids)
        )
        joined = pc.binary_join(
            to_list_array(self._spellings.take(flat_ids.filter(is_known)), lengths),
            self._separator,
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_cache", "_ranks")
        }

    @cached_property
    def _cache(self) -> _ChunkCache:
        return _ChunkCache(self._encode_chunk)

    @cached_property
    def _ranks(self) -> list[dict[int, int]]:
        """Merge ranks, indexed by left and then right symbol. The extra last entry handles ``_NO_SYMBOL`` lookups."""
        ranks: list[dict[int, int]] = [{} for _ in range(len(self._spellings) + 1)]
        for rank, (left, right, _) in enumerate(self._merges):
            ranks[left][right] = rank
        return ranks

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk: a single word or, if the pre-tokenizer discards spaces, a space-delimited substring."""
        words = self._word_pattern.findall(chunk) if self._ignores_space else [chunk]
        return (
            self._encode_word(chunk)
            if words == [chunk]
            else b"".join(map(self._cache.__getitem__, words))
        )

    def _encode_word(self, word: str) -> bytes:
        """Apply the merges by rank, leftmost first, in O(n log n) for a word of n bytes.

        Symbols form a doubly linked list, and a heap holds the candidate merges of adjacent pairs. Entries
        invalidated by a merge are deleted lazily: they stay in the heap and are skipped when popped.
        """
        data = word.encode()
        ranks = self._ranks
        merges = self._merges
        size = len(data)
        symbols = [
            *map(self._inner_ids.__getitem__, data[:-1]),
            self._final_ids[data[-1]],
            _NO_SYMBOL,
        ]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_pos[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, (rank, before))
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, (rank, pos))
        ids = [symbol for symbol in symbols if symbol != _NO_SYMBOL]
        return struct.pack(f"<{len(ids)}I", *ids)


class _ChunkCache(dict):
    """Caches token IDs for short chunks. When full it evicts the newest half, as frequent chunks tend to appear early."""

    def __init__(self, encode_chunk: Callable[[str], bytes]):
        self._encode_chunk = encode_chunk

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encode_chunk(chunk)
        if len(self) >= MAX_CACHED_CHUNKS:
            for _ in range(MAX_CACHED_CHUNKS // 2):
                self.popitem()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = ids
        return ids


def encode(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    packed: bool = False,
    with_decoded: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` without a shuffle. Null or empty text produces no tokens.

    The IDs are an array or, if ``packed``, little-endian unsigned 32-bit integers (the training shard format).
    ``with_decoded`` also decodes the IDs into a ``decoded`` column in the same pass.
    Duplicate rows are preserved, and input columns that share a name with an output column are overwritten.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batch(texts: Texts) -> list:
        encoded = [broadcast_tokenizer.value.encode(text) for text in texts]
        token_counts = np.array([len(ids) // 4 for ids in encoded])
        token_ids = to_list_array(np.frombuffer(b"".join(encoded), "<i4"), token_counts)
        columns = [token_counts, encoded if packed else token_ids]
        return (
            [*columns, broadcast_tokenizer.value.decode(token_ids)]
            if with_decoded
            else columns
        )

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return add_columns(
        docs,
        encode_batch,
        f"{schema}, decoded string" if with_decoded else schema,
        keep,
    )


def decode(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode the ``token_ids`` array into ``decoded``, overwriting that column if present. A null array decodes to ''."""
    broadcast_tokenizer = broadcast_model(encoded.sparkSession, tokenizer)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_tokenizer.value.decode(ids), pa.string())

    return encoded.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def _get_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Replace" and "Regex" in step["pattern"]:
        return partial(regex.compile(step["pattern"]["Regex"]).sub, step["content"])
    if step["type"] == "Lowercase":
        # The format lowercases each character independently, so bypass Python's word-final sigma rule.
        return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"The normaliser {step['type']} is not supported.")


def _word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(
        "Only byte-level pre-tokenizers without a prefix space are supported."
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]
