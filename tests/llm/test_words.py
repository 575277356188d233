"""Test word splitting, hashing and sliding windows against plain Python."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.words import (
    SlidingWindows,
    lengths_to_offsets,
    split_terms,
    split_words,
)


@given(
    st.lists(st.text("ab \n\x00é", max_size=60).map(str.encode), min_size=1, max_size=5)
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_terms_ignore_case_spacing_and_punctuation():
    terms = split_terms(["“Über-All”… ¿QUÉ? x_1".encode(), "über all qué x 1".encode()])
    first, second = np.split(terms.hashes(), 2)
    assert terms.counts.tolist() == [5, 5] and (first == second).all()


@given(st.lists(st.integers(0, 40), min_size=1, max_size=5).filter(any))
def test_windows_cover_every_word_without_crossing_document_boundaries(lengths):
    windows = SlidingWindows.over(lengths_to_offsets(lengths), width=8, stride=5)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    assert set(windows.of(np.arange(len(doc_indices)), -1)[windows.filled]) == set(
        range(len(doc_indices))
    )
    assert (
        (windows.of(doc_indices, -1) == windows.owners[:, None]) == windows.filled
    ).all()
