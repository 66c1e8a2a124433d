"""Test the filter audit against a reference that applies the filters sequentially."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from neuraltable.llm.filter_audit import (
    EXACT_DUPLICATE,
    audit_filters,
    count_survivors_per_subset,
    standard_filters,
)
from neuraltable.operators import skew
from neuraltable.sources.tables import create_local_df
from tests.building import fail_first_task_attempt, collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

DISTINCT_WORDS = [f"w{i}" for i in range(100)]
CLEAN_TEXT = " ".join(DISTINCT_WORDS * 2)
# Pairs of (row, standard filters it fails). The first texts are exactly at the thresholds.
FILTER_CASES = [
    ((1, CLEAN_TEXT, "en", "web"), ""),
    ((2, [*DISTINCT_WORDS, *DISTINCT_WORDS, "w0"], "en", "web"), "B"),
    ((3, "ABC" + "d" * 97, "en", "web"), "A"),
    ((4, "ABC" + "😀" * 96, "en", "web"), "AC"),
    ((5, CLEAN_TEXT, "de", "web"), "E"),
    ((6, None, None, "web"), "A"),
    ((7, "", "", "web"), "AE"),
    *[((8, "X|X X|X X|X", "de", "web"), "ABCD")] * 2,
    ((9, "X|X X|X X|X", "en", "web"), "ABCDE"),
    ((None, CLEAN_TEXT, "en", "web"), ""),
    ((10, [*random_words(0, 200_000, 10**7), "#"], "de", "web"), "D"),
]
LABEL_ROWS = [
    (1, 1, 0),
    (3, 1, 1),
    (3, 0, None),
    (5, 1, 0),
    (8, None, 1),
    (99, 1, 1),
    (None, 1, 1),
]


def apply_filters_sequentially(lang: str) -> list[tuple]:
    docs = [(row[0], failed) for row, failed in FILTER_CASES if (row[2] or "") == lang]
    rows = []
    for order in permutations("ABCDE"):
        remaining = docs
        for step, name in enumerate(order, 1):
            removed = [doc_id for doc_id, failed in remaining if name in failed]
            remaining = [doc for doc in remaining if name not in doc[1]]
            failing = [failed for _, failed in docs if name in failed]
            removed_by_label = (
                sum(doc_id in ids for doc_id in removed) for ids in ({1, 3, 5}, {3, 8})
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                failing.count(name),
                *removed_by_label,
            )
            rows.append((lang, "".join(order), step, *counts))
    removed_by_filter = {
        name: sum(row[4] for row in rows if row[1][row[2] - 1] == name)
        for name in "ABCDE"
    }
    return [(*row, removed_by_filter[row[1][row[2] - 1]]) for row in rows]


@pytest.mark.parametrize("n_filters", [1, 3, 5, 7])
def test_survivor_counts_match_brute_force_for_every_subset(n_filters):
    masks = np.arange(2**n_filters)
    mask_counts = np.random.default_rng(0).integers(0, 1000, (2, 3, len(masks)))
    assert (
        count_survivors_per_subset(mask_counts)
        == mask_counts @ (masks[:, None] & masks == 0)
    ).all()


@pytest.mark.parametrize("max_broadcast", [0, skew.MAX_BROADCAST_BYTES])
def test_audit_matches_sequential_filtering_in_every_order(
    spark, max_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    docs = fail_first_task_attempt(documents(spark, [row for row, _ in FILTER_CASES]))
    docs = with_clashing_columns(docs, "part", "mask", "good", "toxic")
    audit = audit_filters(
        docs, create_local_df(spark, LABEL_ROWS, LABELS_SCHEMA), standard_filters()
    )
    expected = [
        row for lang in ("", "de", "en") for row in apply_filters_sequentially(lang)
    ]
    assert collect_sorted_rows(audit.steps()) == sorted(expected, key=repr)


def test_supports_custom_filters_and_grouping_column(spark):
    docs = documents(
        spark, [(1, "7", "en", "a"), (2, "x", "en", "a"), (3, "x", "de", "a")]
    )
    labels = create_local_df(spark, [], LABELS_SCHEMA)
    filters = {"copy": EXACT_DUPLICATE, "large": col("text").try_cast("int") > 5}
    (states,) = audit_filters(docs, labels, filters, part="source").states.collect()
    assert states == ("a", [3, 2, 2, 1], [0] * 4, [0] * 4)
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(docs, labels, {})
