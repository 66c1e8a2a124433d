"""Tests for token alignment against a per-document reference implementation."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from neuraltable.llm import lockstep, token_alignment
from neuraltable.llm.encoders import Encoder
from neuraltable.llm.queries import BYTE_FILE, PIECE_FILE, tokenizer_file
from neuraltable.llm.token_alignment import (
    align_tokens,
    count_pairs,
    list_groups,
    score_links,
)
from tests.building import fail_first_task_attempt, collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_clashing_columns
from tests.llm.plain_tokens import alignment_rows, align_token_groups

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ▁ b",
    "  two\n\n lines\r\n",
    "<s> <|endoftext|> <0x41>",
    "😀中文\0é",
]
TEXTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "unbelievably"),
    (9, "tokenization"),
    (9, "tokenization"),
]
TEXTS += [(i, " ".join(random_words(i, 10 * i))) for i in range(10, 40)]


@pytest.fixture(scope="module")
def encoders():
    byte_encoder = Encoder.from_json(
        tokenizer_file(BYTE_FILE), by_words=True, plain_specials=True
    )
    return byte_encoder, Encoder.from_sentencepiece(
        tokenizer_file(PIECE_FILE), by_words=True
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 700), max_size=6), st.integers(0, 99))
def test_lockstep_merge_splits_exactly_at_shared_token_boundaries(sizes, seed):
    rng = np.random.default_rng(seed)
    doc_offsets = np.cumsum([0, *sizes])
    a_ends, b_ends = (
        np.union1d(doc_offsets, np.flatnonzero(rng.random(doc_offsets[-1]) < density))[
            1:
        ]
        for density in (0.6, 0.3)
    )
    a_sizes, b_sizes = lockstep.merge_in_lockstep(
        a_ends, b_ends, np.searchsorted(a_ends, doc_offsets, side="right")
    )
    shared_ends = np.intersect1d(a_ends, b_ends).tolist()
    assert (
        a_ends[a_sizes.cumsum() - 1].tolist()
        == b_ends[b_sizes.cumsum() - 1].tolist()
        == shared_ends
    )


@pytest.mark.parametrize("shipped_pairs", [0, 40, 10**6])
def test_scores_are_independent_of_broadcast_pair_limit(
    spark, encoders, shipped_pairs, monkeypatch
):
    monkeypatch.setattr(token_alignment, "TOKENS_AT_ONCE", 1000)
    monkeypatch.setattr(token_alignment, "PAIRS_HELD", 2000)
    docs = with_clashing_columns(
        fail_first_task_attempt(documents(spark, TEXTS)), "n_a", "rare"
    )
    actual = score_links(align_tokens(docs, *encoders), shipped_pairs)
    assert collect_sorted_rows(actual) == [row[:-1] for row in alignment_rows(TEXTS)]


def test_groups_and_pair_counts_match_reference_including_ties(spark, encoders):
    aligned = align_tokens(documents(spark, TEXTS[:10]), *encoders)
    doc_groups = [(doc_id, align_token_groups(text)) for doc_id, text in TEXTS[:10]]
    expected = [
        (doc_id, i, *group)
        for doc_id, groups in doc_groups
        for i, group in enumerate(groups)
    ]
    assert collect_sorted_rows(list_groups(aligned)) == sorted(expected, key=repr)
    counts = Counter(
        pair
        for _, groups in doc_groups
        for pair in {link for a, b in groups for link in product(a, b)}
    )
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    expected_pairs = [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]
    assert collect_sorted_rows(count_pairs(aligned)) == sorted(expected_pairs, key=repr)
    assert sum(is_best for *_, is_best in expected_pairs) > len(max_counts)


def test_billion_link_group_is_not_materialized():
    a, b = (
        lockstep.GroupedTokens(np.arange(n) % 3, np.array([1, n - 1]))
        for n in (40_001, 25_001)
    )
    doc_indices, keys, weights = lockstep.links(a, b, np.array([0, 1]))
    assert len(keys) == 10 and np.bincount(doc_indices, weights).tolist() == [1, 10**9]


def test_long_texts_are_aligned_without_truncation(spark, encoders):
    texts = [
        (1, " ".join(random_words(0, 60_000))),
        (2, "x" + "a" * 2000),
        (3, "!" + "=" * 3001),
    ]
    actual = score_links(align_tokens(documents(spark, texts), *encoders))
    assert collect_sorted_rows(actual) == [row[:-1] for row in alignment_rows(texts)]
