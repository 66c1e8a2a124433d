"""Tests for statistics against hand-computed values, and for approximation error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from neuraltable.operators import profiling, quantiles, selection
from neuraltable.operators.correlation import feature_correlations
from neuraltable.operators.prepare import assemble_features, nullify_non_finite
from neuraltable.operators.scaling import fit_scaler, standardize
from neuraltable.plans import exploration, run_store
from neuraltable.sources.tables import create_local_df
from tests import brute_force as plain
from tests.building import make_labelled_df


def assert_within_rank_error(estimates, values, probabilities, relative_error):
    values, n = np.sort(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        ranks = (
            math.floor((p - relative_error) * n),
            math.ceil((p + relative_error) * n) + 1,
        )
        low, high = values[np.clip(ranks, 1, n) - 1]
        assert low <= estimate <= high


def test_scaler_handles_constant_and_all_null_features(spark):
    features = ["spread out", "con.stant", "absent"]
    rows = [[x, 0.1, None] for x in (1.0, 2.0, 3.0, 10.0, math.inf, math.nan)]
    df = create_local_df(
        spark, rows, ", ".join(f"`{name}` double" for name in features)
    )
    scaler = fit_scaler(assemble_features(df, features), features)
    assert_allclose(
        [scaler.mean, scaler.std], [[4, 0.1, np.nan], [12.5**0.5, 1, np.nan]]
    )
    z_scores = standardize(nullify_non_finite(df, features), scaler).collect()
    assert z_scores[3] == (pytest.approx(6 / 12.5**0.5), 0.0, None)
    assert z_scores[4] == z_scores[5] == (None, 0.0, None)


def test_label_correlation_uses_pairwise_complete_rows(spark):
    xs = [1.0, 2.0, 5.0, None, 9.0]
    labels = [1, 0, 1, 0, None]
    rows = [
        (y, [x, 7.0 if y is None else 0.1, -(y or 0), x]) for x, y in zip(xs, labels)
    ]
    profile = profiling.feature_profile(
        make_labelled_df(spark, rows), ["x", "flat", "mirror", "copy"]
    )
    assert [tuple(row) for row in profiling.label_correlation(profile).collect()] == [
        ("mirror", 4, -1.0, 1),
        ("copy", 3, pytest.approx(0.277350), 2),
        ("x", 3, pytest.approx(0.277350), 3),
        ("flat", 4, None, 4),
    ]
    assert profiling.most_correlated(profile, 2) == ("x", "mirror")


def test_quartiles_are_interpolated_after_range_narrowing(spark, monkeypatch):
    monkeypatch.setattr(selection, "SORT_LIMIT", 2)
    rows = [(0, [x]) for x in (1.0, 2.0, 3.0, 10.0)] + [
        (1, [4.0]),
        (None, [4.0]),
        (1, [None]),
    ]
    benign, malignant = sorted(
        profiling.describe_by_class(make_labelled_df(spark, rows), ["x"]).collect()
    )
    std = np.std([1, 2, 3, 10, 4, 4])
    assert_allclose(
        np.array(benign[3:]) * std, [0, 4.082483, -3, -2.25, -1.5, 0.75, 6], atol=1e-6
    )
    assert malignant == ("M", "x", 1, 0, None, 0, 0, 0, 0, 0)


def test_quartiles_need_no_extra_passes_for_outliers(spark, monkeypatch):
    calls, original_narrowed = [], selection._narrowed
    monkeypatch.setattr(
        selection,
        "_narrowed",
        lambda *args: calls.append(args) or original_narrowed(*args),
    )
    values = np.append(
        np.random.default_rng(0).normal(14, 3, 60_000), np.logspace(4, 80, 20)
    )
    actual = profiling.describe_by_class(
        make_labelled_df(spark, ((0, [x]) for x in values)), ["x"]
    ).first()
    expected = (np.quantile(values, profiling.QUARTILES) - values.mean()) / values.std()
    assert_allclose([actual.q1_z, actual.median_z, actual.q3_z], expected)
    assert len(calls) == 2
    value_range = selection.ValueRange(0, values.min(), values.max(), len(values))
    ranks = {rank: (value_range, rank) for rank in (15_005, 30_010, 45_015, 60_011)}
    df = create_local_df(
        spark, ((0, value) for value in values), "group int, value double"
    )
    assert selection.values_at_ranks(df, ranks) == {
        rank: np.sort(values)[rank - 1] for rank in ranks
    }
    assert len(calls) == 4


def test_correlations_are_accurate_with_offsets_missing_values_and_outliers(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(400, 5)), columns=list("abcde"))
    pdf["b"] += pdf["a"] + 1e6
    pdf.loc[0, ["a", "b"]] = [1e15, np.nan]
    pdf.loc[:199, "c"], pdf.loc[200:, "d"] = np.inf, 0.1
    pdf.loc[1:, "e"] = np.nan
    df = make_labelled_df(spark, [(0, row) for row in pdf.to_numpy()]).repartition(3)
    actual = feature_correlations(df, list(pdf)).collect()
    assert len(actual) == 10
    for col_a, col_b, n, correlation in actual:
        finite_pairs = pdf[[col_a, col_b]][np.isfinite(pdf[[col_a, col_b]]).all(axis=1)]
        expected = (
            np.corrcoef(finite_pairs.T)[0, 1]
            if finite_pairs.nunique().min() > 1
            else None
        )
        assert (n, correlation) == (
            len(finite_pairs),
            pytest.approx(expected, abs=1e-9),
        )


def test_approximate_quartiles_are_within_rank_error(spark, medium_tables):
    samples = plain.table(medium_tables, "samples")
    actual = exploration.approx_class_quartiles(spark, medium_tables).collect()
    assert len(actual) == 60
    for diagnosis, feature, n, min_value, *quartiles, max_value in actual:
        values = samples.loc[samples["diagnosis"] == diagnosis, feature].loc[
            np.isfinite
        ]
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        assert_within_rank_error(quartiles, values, profiling.QUARTILES, 0.001)


def test_approximate_quartiles_are_within_rank_error_after_unbalanced_merges(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "PARTITIONS_PER_SHARD", 2)
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 30_000)
    df = spark.range(150_001, numPartitions=7).selectExpr(
        "0 AS label",
        "array(double(id), tan(id), if(id % 3 = 0, 0.1D, sin(id))) AS features",
    )
    ids = np.arange(150_001)
    series = {
        "sorted": ids,
        "wild": np.tan(ids),
        "stuck": np.where(ids % 3, np.sin(ids), 0.1),
    }
    actual = profiling.approx_class_quartiles(df, list(series)).collect()
    assert len(actual) == 3
    for _, name, n, min_value, *quartiles, max_value in actual:
        assert (n, min_value, max_value) == pytest.approx(
            (len(ids), series[name].min(), series[name].max())
        )
        assert_within_rank_error(quartiles, series[name], profiling.QUARTILES, 0.0005)


def test_curve_bands_are_within_rank_error(spark, odd_tables):
    runs = plain.table(odd_tables, "runs").fillna({"optimizer": "gradient_descent"})
    history = plain.table(odd_tables, "run_history").drop_duplicates().merge(runs)
    groups = history[np.isfinite(history["val_acc"])].groupby(["optimizer", "epoch"])[
        "val_acc"
    ]
    actual = run_store.approx_curve_bands(spark, odd_tables).collect()
    assert actual and {row[:2]: row.n for row in actual} == dict(
        groups.size()[groups.size() >= 5]
    )
    for row in actual:
        assert_within_rank_error(
            row[3:], groups.get_group(row[:2]), (0.1, 0.5, 0.9), 0.01
        )
