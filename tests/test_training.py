"""Tests for the training operators on synthetic data."""

from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, count, expr, lit

from neuraltable.errors import UnusableDataError
from neuraltable.model import Model
from neuraltable.operators import group_training, reduction
from neuraltable.operators.inspection import EpochProbe
from neuraltable.operators.training import fit, fit_many
from neuraltable.operators.training_set import training_set
from neuraltable.operators.tuning import cross_validate
from neuraltable.settings import GRADIENT_DESCENT, NESTEROV, Settings
from tests.building import (
    fail_first_task_attempt,
    make_labelled_df,
    network,
    collect_sorted_rows,
)

FEATURES = ("x0", "x1")
INITIAL_NETWORK = network(
    ([[0.1, -0.2], [0.3, 0.4]], [0, 0.1]), ([[0.5, -0.5], [-0.3, 0.2]], [0.1, -0.1])
)
UNSCALED_MODEL = Model.unscaled(INITIAL_NETWORK)
TRAIN_ROWS = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (1, [0.5, -2.0]), (0, [-0.5, -1.0])]
VAL_ROWS = [(0, [2.0, 1.0]), (1, [0.0, -1.0])]
FAST_SETTINGS = Settings((2,), learning_rate=0.5, epochs=3, optimizer=NESTEROV)

EXPECTED_HISTORIES = {
    GRADIENT_DESCENT: [
        (0.739627, 0.25, 0.754940, 0.5),
        (0.729920, 0.25, 0.744966, 0),
        (0.723210, 0.25, 0.736323, 0),
    ],
    NESTEROV: [
        (0.729920, 0.25, 0.754940, 0.5),
        (0.718007, 0.25, 0.736913, 0),
        (0.706536, 0.5, 0.716663, 0),
    ],
}


@pytest.fixture(scope="module")
def cloud(spark):
    points = np.random.default_rng(3).normal(size=(3000, 2))
    return make_labelled_df(
        spark, zip((points.sum(axis=1) > 0).astype(int), points * [1, 50] + [0, 1e4])
    )


@pytest.mark.parametrize("optimizer", EXPECTED_HISTORIES)
def test_three_epoch_history_matches_precomputed_values(spark, optimizer):
    settings = Settings((2,), learning_rate=0.5, epochs=3, optimizer=optimizer)
    splits = make_labelled_df(spark, TRAIN_ROWS), make_labelled_df(spark, VAL_ROWS)
    run = fit(*splits, settings, features=FEATURES, start=UNSCALED_MODEL)
    assert_allclose(
        list(run.history().values()), EXPECTED_HISTORIES[optimizer], atol=1e-6
    )


def test_gradient_descent_matches_mllib(spark):
    def to_mllib_weights(net):
        return np.concatenate([[*m[:, 1:].T.ravel(), *m[:, 0]] for m in net.layers()])

    train_df = make_labelled_df(spark, TRAIN_ROWS)
    mllib_model = MultilayerPerceptronClassifier(
        layers=[2, 2, 2],
        solver="gd",
        stepSize=0.5,
        maxIter=3,
        tol=1e-30,
        initialWeights=Vectors.dense(to_mllib_weights(INITIAL_NETWORK)),
    ).fit(train_df.withColumn("features", array_to_vector("features")).coalesce(1))
    run = fit(
        train_df, None, Settings((2,), 0.5, 3), features=FEATURES, start=UNSCALED_MODEL
    )
    assert_allclose(
        to_mllib_weights(run.model.network), mllib_model.weights, atol=1e-14
    )


def test_fit_is_unaffected_by_task_retries_cache_eviction_and_tree_reduction(
    spark, cloud, monkeypatch
):
    baseline_run = fit(cloud.coalesce(1), None, FAST_SETTINGS, features=FEATURES)
    monkeypatch.setattr(reduction, "MAX_COLLECTED_PARTITIONS", 1)
    run_with_faults = fit(
        fail_first_task_attempt(cloud.repartition(2)),
        settings=FAST_SETTINGS,
        features=FEATURES,
        watcher=lambda run: spark.catalog.clearCache(),
    )
    assert_allclose(
        run_with_faults.model.network.parameters,
        baseline_run.model.network.parameters,
        atol=1e-12,
    )


def test_fit_is_unchanged_when_dataset_is_too_large_to_rebalance(cloud, monkeypatch):
    balanced_run = fit(cloud, None, FAST_SETTINGS, features=FEATURES)
    monkeypatch.setattr("neuraltable.operators.training_set.PARTITION_BYTES", 100)
    unbalanced_run = fit(cloud, None, FAST_SETTINGS, features=FEATURES)
    assert_allclose(
        unbalanced_run.model.network.parameters,
        balanced_run.model.network.parameters,
        atol=1e-12,
    )


def test_watcher_stops_run_and_scratch_files_are_removed(spark, cloud):
    stopped_run = fit(
        cloud,
        None,
        FAST_SETTINGS,
        features=FEATURES,
        watcher=lambda run: run.epoch == 2,
    )
    two_epoch_run = fit(
        cloud, None, Settings((2,), 0.5, 2, NESTEROV), features=FEATURES
    )
    assert list(stopped_run.history()) == [1, 2] and not stopped_run.finished
    assert_allclose(
        stopped_run.model.network.parameters, two_epoch_run.model.network.parameters
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("training-set-*"))


@pytest.mark.parametrize(
    ("train", "val", "message"),
    [
        ([], VAL_ROWS, "no usable training rows"),
        (TRAIN_ROWS, [], "no usable validation rows"),
        ([*TRAIN_ROWS, (0, [1.0, None])], VAL_ROWS, "finite value"),
        ([*TRAIN_ROWS, (0, [1.0])], VAL_ROWS, "finite value"),
        ([*TRAIN_ROWS, (None, [1.0, 1.0])], VAL_ROWS, "label from 0 to 1"),
        (TRAIN_ROWS, [(2, [1.0, 1.0])], "label from 0 to 1"),
    ],
)
def test_fit_rejects_empty_or_invalid_input(spark, train, val, message):
    with pytest.raises(UnusableDataError, match=message):
        fit(
            make_labelled_df(spark, train),
            make_labelled_df(spark, val),
            FAST_SETTINGS,
            features=FEATURES,
        )


def test_pooled_scaler_handles_large_offsets_and_constant_features(spark):
    values = np.random.default_rng(0).normal(size=50)
    df = make_labelled_df(spark, [(0, [1e9 + value, 0.1]) for value in values])
    with training_set(df.withColumn("part", col("row_id") % 3), FEATURES) as dataset:
        scaler = dataset.scaler(dataset.parts)
    assert_allclose(scaler.std, [values.std(), 1], rtol=1e-6)
    assert scaler.mean[1] == 0.1


def test_distributed_group_training_matches_single_task_training(cloud, monkeypatch):
    group_expr = "CASE WHEN row_id < 1 THEN 5 WHEN row_id < 40 THEN 2 ELSE 1 + 2 * (row_id % 3) * 2 END"
    df = cloud.withColumn("file", expr(group_expr))
    single_task_fits = group_training.fit_per_group(
        df, "file", FAST_SETTINGS, INITIAL_NETWORK, FEATURES
    )
    monkeypatch.setattr(group_training, "MAX_PARTS", 2)
    mixed_fits = group_training.fit_per_group(
        df, "file", FAST_SETTINGS, INITIAL_NETWORK, FEATURES, max_task_rows=100
    )
    actual, expected = (
        [np.hstack(row) for row in collect_sorted_rows(fits)]
        for fits in (mixed_fits, single_task_fits)
    )
    assert len(expected) == 4
    assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("max_task_rows", [2, 100], ids=["large", "small"])
@pytest.mark.parametrize(
    ("row", "message"),
    [((0, [1.0, np.nan]), "finite value"), ((-1, [1.0, 1.0]), "label from 0")],
)
def test_fit_per_group_rejects_invalid_rows_for_any_group_size(
    spark, row, message, max_task_rows
):
    df = make_labelled_df(spark, [*TRAIN_ROWS, row]).withColumn("file", lit(1))
    with pytest.raises(UnusableDataError, match=message):
        group_training.fit_per_group(
            df, "file", FAST_SETTINGS, INITIAL_NETWORK, FEATURES, max_task_rows
        )


def test_sweep_over_parameter_limit_trains_models_in_batches(cloud, monkeypatch):
    monkeypatch.setattr(
        "neuraltable.model.MAX_PARAMETERS", 2 * INITIAL_NETWORK.parameters.size
    )
    runs = fit_many(
        cloud, cloud, dict.fromkeys("abc", FAST_SETTINGS), [INITIAL_NETWORK], FEATURES
    )
    assert all(run.finished for run in runs)
    assert_allclose(runs[0].model.network.parameters, runs[2].model.network.parameters)


def test_cross_validation_fold_metrics_match_predictions(cloud):
    result = cross_validate(
        cloud, "row_id", FAST_SETTINGS, n_folds=3, features=FEATURES
    )
    expected = result.predictions.groupBy("fold").agg(
        count("*"),
        expr("avg(-ln(probabilities[label]))"),
        expr("avg(int(predicted_label = label))"),
    )
    assert_allclose(collect_sorted_rows(result.folds), collect_sorted_rows(expected))


def test_epoch_probe_sampling_is_independent_of_partitioning(cloud):
    probes = [EpochProbe(df, "row_id", 3) for df in (cloud, cloud.repartition(3))]
    fit(
        cloud,
        None,
        FAST_SETTINGS,
        features=FEATURES,
        watcher=lambda run: any([probe(run) for probe in probes]),
    )
    assert len(collect_sorted_rows(probes[0].table())) == 9
    assert collect_sorted_rows(probes[0].table()) == collect_sorted_rows(
        probes[1].table()
    )
