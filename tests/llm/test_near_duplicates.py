"""Test near-duplicate classes against an all-pairs comparison by exact word-level edit distance."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from neuraltable.llm import near_duplicates
from neuraltable.llm.components import connected_components
from neuraltable.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from neuraltable.llm.order_minhash import (
    OrderMinHash,
    are_similar,
    banded_distance,
    bitmap,
    add_occurrence_counts,
)
from neuraltable.operators import skew
from neuraltable.sources.scratch import staging
from neuraltable.sources.tables import create_local_df
from tests.building import fail_first_task_attempt, collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_clashing_columns
from tests.llm.plain_corpus import edit_distance, find_similar_pairs, smallest_reached

SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=60)


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"]
    return words


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0]))
def test_banded_alignment_agrees_with_full_edit_distance(left, right, similarity):
    shorter, longer = (
        np.array(items, np.uint64) for items in sorted((left, right), key=len)
    )
    distance = edit_distance(left, right)
    assert (
        banded_distance(shorter, longer, len(longer))
        == distance
        <= banded_distance(shorter, longer, 0)
    )
    assert are_similar(longer, shorter, similarity) == (
        distance <= (1 - similarity) * len(longer)
    )


def test_repeated_shingles_are_labelled_by_occurrence():
    left, right = (
        add_occurrence_counts(np.array(items, np.uint64))
        for items in ([7, 9, 7, 7], [9, 7, 7])
    )
    assert len(set(left)) == 4 and list(right) == [left[1], left[0], left[2]]


def test_minhash_is_order_sensitive():
    words = random_words(0, 2000)
    minhash = OrderMinHash(picks=3, permutations=256)
    reordered = [
        word for start in range(1800, -1, -200) for word in words[start : start + 200]
    ]
    texts = pa.array(map(" ".join, (words, apply_random_edits(words, 8, 1), reordered)))
    buckets, edited_buckets, reordered_buckets = minhash.buckets(
        list(minhash.shingles(texts))
    )
    assert (buckets == edited_buckets).mean() > 0.8 and (
        buckets == reordered_buckets
    ).mean() < 0.1


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-50, 250), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:200]),
    ]
    edges_df = create_local_df(spark, edges, "one long, other long")
    with staging(spark, "test") as stage:
        actual = dict(connected_components(edges_df, stage).collect())
    expected = smallest_reached(nodes, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


@given(SEQUENCES, SEQUENCES)
def test_bitmaps_give_lower_bound_on_edit_distance(left, right):
    hamming_distance = np.unpackbits(
        (bitmap(np.uint64(left)) ^ bitmap(np.uint64(right))).view(np.uint8)
    ).sum()
    assert hamming_distance + abs(len(left) - len(right)) <= 2 * edit_distance(
        left, right
    )


@pytest.mark.parametrize("max_broadcast", [0, skew.MAX_BROADCAST_BYTES])
def test_classes_match_all_pairs_reference(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(near_duplicates, "PIVOTS", (1, 30))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    texts = []
    for seed in range(3):
        words = random_words(seed, 70)
        for step in range(12):
            words = apply_random_edits(words, 30 if step == 7 else 8, step)
            texts.append(" ".join(words))
    random.Random(2).shuffle(texts)
    edges = find_similar_pairs(dict(enumerate(texts)))
    actual = near_duplicate_classes(
        fail_first_task_attempt(documents(spark, enumerate(texts)))
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == smallest_reached(
        range(36), edges
    )
    assert len({row.class_id for row in actual}) == 6
    assert all(
        1 <= row.n_links <= sum(row.doc_id in edge for edge in edges) for row in actual
    )


def test_scattered_edits_match_only_at_or_above_similarity_threshold(spark):
    texts = []
    for seed in range(1000):
        edit_positions = set(
            random.Random(seed).sample(range(200), (8, 20, 30, 40, 41)[seed % 5])
        )
        words = random_words(seed, 200)
        texts += [
            words,
            ["new" if i in edit_positions else word for i, word in enumerate(words)],
        ]
    duplicates_df = near_duplicate_classes(documents(spark, enumerate(texts))).where(
        "class_id < doc_id"
    )
    assert all(row[1:3] == (row.doc_id - 1, 1) for row in duplicates_df.collect())
    recall = (
        np.bincount(
            [row.doc_id // 2 % 5 for row in duplicates_df.collect()], minlength=5
        )
        / 200
    )
    assert recall[:3].min() >= 0.99 and recall[3] >= 0.85 and recall[4] == 0


def test_near_duplicates_and_boilerplate_need_fewer_alignments_than_documents(
    spark, monkeypatch
):
    original_verify = near_duplicates._DuplicateLinker._verified
    pair_counts = []

    def count_and_verify(linker, pairs, similarity):
        pair_counts.append(pairs.count())
        return original_verify(linker, pairs, similarity)

    monkeypatch.setattr(near_duplicates._DuplicateLinker, "_verified", count_and_verify)
    edited_copies = [
        apply_random_edits(random_words(0, 200), 1, seed) for seed in range(600)
    ]
    templated = [
        random_words(1, 140) + random_words(seed, 60) for seed in range(2, 602)
    ]
    actual = near_duplicate_classes(
        documents(spark, enumerate(edited_copies + templated))
    ).collect()
    assert {row[0]: row[1] for row in actual} == {
        i: i if i >= 600 else 0 for i in range(1200)
    }
    assert sum(pair_counts) < 1200


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    long_doc = random_words(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two words"),
        (6, "two"),
    ]
    rows += [
        (7, long_doc),
        (8, apply_random_edits(long_doc, 30, 0)),
        (9, "twice"),
        (9, "twice"),
        (None, "two"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.first().class_id == "class_id"
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (1,),
        (4,),
        (6,),
        (7,),
        (9,),
        (None,),
    ]


def test_candidate_pair_aggregation_excludes_bitmaps(spark, capsys):
    rows = [
        (7, i, i, 1, (50, bitmap(np.arange(50, dtype="u8")).tolist())) for i in range(4)
    ]
    fields = "bucket long, doc_id long, class_id long, class_size long"
    members_df = spark.createDataFrame(
        rows, f"{fields}, bag struct<size: long, bits: array<long>>"
    )
    linker = near_duplicates._DuplicateLinker(None, None, stage=lambda df: df)
    pairs, _ = linker._with_pivots(members_df, 2, 0.8)
    assert collect_sorted_rows(pairs.select("doc_id", "pivot_id")) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    ]
    pairs.explain()
    aggregate_nodes = re.findall(
        r"Aggregate\(keys?=\[doc_id.*", capsys.readouterr().out
    )
    assert aggregate_nodes and not any(
        re.search("pivots|bag", node) for node in aggregate_nodes
    )
