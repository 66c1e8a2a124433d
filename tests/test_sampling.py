"""Tests for exact selection by rank and the splits, samples and shuffles built on it."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from neuraltable.operators import sampling, selection
from neuraltable.operators.selection import ValueRange, values_at_ranks
from neuraltable.plans import splitting
from neuraltable.sources.tables import create_local_df
from tests import brute_force as plain
from tests.building import collect_sorted_rows

CLASS_SIZES = (4, 5, 10, 100, 212, 357)


@pytest.fixture(scope="module")
def classes(spark):
    labels = [label for label, size in enumerate(CLASS_SIZES) for _ in range(size)] + [
        None
    ] * 9
    return create_local_df(
        spark, enumerate(labels, start=-5), "row_id bigint, label int"
    )


def assert_unbiased_holdout(is_holdout, group_masks):
    for mask in group_masks:
        assert abs(is_holdout[mask].mean() - 0.2) < 5 * math.sqrt(0.16 / mask.sum())


def test_values_at_ranks_is_exact_on_edge_case_distributions(spark, monkeypatch):
    monkeypatch.setattr(selection, "SORT_LIMIT", 8)
    rng = np.random.default_rng(1)
    groups = [
        np.sort(values)
        for values in (
            rng.normal(size=900),
            [*[0.1] * 600, *rng.uniform(size=300)],
            [*(1e9 + rng.integers(20, size=300) * 2.0**-23), -1.7e308, 1.7e308],
            rng.integers(3, size=50) * 5e-324,
            [-1.0, *[0.0, -0.0] * 20, 1.0],
            [4.0],
        )
    ]
    rows = [
        (group, value)
        for group, values in enumerate(groups)
        for value in [*values, None]
    ]
    rank_requests = {
        (group, rank): (ValueRange(group, values[0], values[-1], len(values)), rank)
        for group, values in enumerate(groups)
        for rank in np.linspace(1, len(values), 7).astype(int).tolist()
    }
    actual = values_at_ranks(
        create_local_df(spark, rows, "group int, value double"), rank_requests
    )
    assert actual == {
        (group, rank): groups[group][rank - 1] for group, rank in rank_requests
    }


@pytest.mark.parametrize(
    ("val_size", "expected"),
    [(0.2, [0, 1, 2, 20, 42, 71]), (1 - 0.8, [0, 0, 1, 19, 42, 71])],
)
def test_validation_count_is_rounded_down_per_class(classes, val_size, expected):
    split = sampling.stratified_split(classes, "row_id", 0.8, val_size).collect()
    counts = Counter(row.label for row in split if row.split == "val")
    assert len(split) == sum(CLASS_SIZES)
    assert [counts[label] for label in range(len(CLASS_SIZES))] == expected


def test_split_depends_only_on_seed(classes, monkeypatch):
    baseline = collect_sorted_rows(sampling.stratified_split(classes, "row_id"))
    assert (
        collect_sorted_rows(sampling.stratified_split(classes, "row_id", seed=43))
        != baseline
    )
    monkeypatch.setattr(selection, "SORT_LIMIT", 2)
    assert (
        collect_sorted_rows(sampling.stratified_split(classes.repartition(3), "row_id"))
        == baseline
    )


@pytest.mark.parametrize(
    "sizes", [(0.8, 0.3), (0.8, 0.19999), (1.2, -0.2), (math.nan, 0.2)]
)
def test_split_sizes_must_be_fractions_summing_to_one(classes, sizes):
    with pytest.raises(ValueError, match="sum to 1"):
        sampling.stratified_split(classes, "row_id", *sizes)


def test_stratified_sample_keeps_all_rows_of_small_classes(classes):
    sample = sampling.stratified_sample(classes, "row_id", per_class=50).collect()
    counts = Counter(row.class_rows for row in sample)
    assert counts == {size: min(size, 50) for size in CLASS_SIZES}


def test_shuffle_position_matches_random_draw_rank(classes):
    ordered_rows = classes.orderBy(sampling.random_draw("order", 7, "row_id")).collect()
    shuffled_df = sampling.shuffle(classes.repartition(3), ["row_id"], seed=7)
    assert collect_sorted_rows(shuffled_df) == sorted(
        ((*row, pos) for pos, row in enumerate(ordered_rows, 1)), key=repr
    )
    assert collect_sorted_rows(
        sampling.shuffle(classes, ["row_id"], seed=8)
    ) != collect_sorted_rows(shuffled_df)


def test_keys_must_be_integers(classes):
    with pytest.raises(ValueError, match="integer key"):
        sampling.stratified_folds(classes.withColumn("row_id", lit("a")), "row_id")


@pytest.mark.parametrize(
    ("query", "name"),
    [(splitting.stratified_split, "val"), (splitting.stratified_holdout, "test")],
)
def test_samples_table_split_is_exact_and_unbiased(spark, medium_tables, query, name):
    samples = plain.table(medium_tables, "samples").query("diagnosis in ('B', 'M')")
    actual = (
        query(spark, medium_tables)
        .toPandas()
        .merge(samples, how="outer", validate="1:1")
    )
    is_holdout = actual["split"] == name
    assert len(actual) == len(samples) and set(actual["split"]) == {"train", name}
    for _, holdout_flags in is_holdout.groupby(actual["diagnosis"]):
        assert holdout_flags.sum() == len(holdout_flags) // 5
    in_largest_batch = actual["batch_id"] == actual["batch_id"].mode()[0]
    ids = actual["row_id"]
    assert_unbiased_holdout(
        is_holdout,
        [ids % 2 == 0, ids < 1000, in_largest_batch, actual["area_mean"] > 700],
    )
    if "shuffle_pos" in actual:
        for _, rows in actual.groupby("split"):
            assert sorted(rows["shuffle_pos"]) == list(range(1, len(rows) + 1))
            assert (
                abs(rows["shuffle_pos"].corr(rows["diagnosis"] == "M"))
                < 5 / len(rows) ** 0.5
            )


def test_union_shuffle_keeps_all_rows_in_random_order(spark, medium_tables):
    actual = splitting.union_shuffle(spark, medium_tables).toPandas()
    n_rows = sum(
        len(plain.table(medium_tables, name)) for name in ("train_data", "val_data")
    )
    assert sorted(actual["shuffle_pos"]) == list(range(1, n_rows + 1))
    assert not actual.duplicated(["split", "row_id"]).any()
    for covariate in (
        actual["row_id"],
        actual["split"] == "val",
        actual["diagnosis"] == "M",
    ):
        assert abs(actual["shuffle_pos"].corr(covariate)) < 5 / math.sqrt(n_rows)
