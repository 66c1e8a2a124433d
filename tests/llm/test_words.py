"""Tests that word splitting in Arrow batches and column expressions matches the reference regex."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from neuraltable.llm.words import (
    Words,
    normalize_whitespace,
    text_slices,
    window_hashes,
    word_count,
)
from tests.llm.corpus import documents, words_of


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab\0é€ \t\n\x0b\x1c\xa0", max_size=40), min_size=1)
)
def test_words_match_reference_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=200), st.integers(1, 50))
def test_window_hashes_are_consistent_and_collision_free(words, width):
    hashes = window_hashes(Words.of(pa.array([" ".join(words)])).hashes(), width)
    pairs = {
        (tuple(words[i : i + width]), hashes[i]) for i in range(len(words) - width + 1)
    }
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({key for _, key in pairs})
    )


def test_slices_cover_all_rows():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (3, 3, 20, 0, 1)] + [None]}
    )
    slices = list(text_slices([batch, batch[:0]], 5))
    assert np.array_equal([len(batch_slice) for batch_slice in slices], [2, 1, 3])


def test_column_expressions_use_same_word_boundaries(spark):
    docs = documents(spark, [(1, " a\xa0b \x0b\nc\td  "), (2, None)]).orderBy("doc_id")
    actual = docs.select(word_count("text"), normalize_whitespace("text"))
    assert actual.collect() == [(3, "a\xa0b c d"), (0, "")]
