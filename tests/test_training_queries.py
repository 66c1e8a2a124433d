"""Tests that training queries match an in-memory reference implementation on the same edge-case data."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from neuraltable.plans import training
from neuraltable.schema import FEATURES, METRICS, SAMPLE_COLUMNS
from tests import brute_force as plain


@pytest.fixture(scope="module")
def splits(odd_tables):
    return plain.load_scaled_splits(odd_tables)


@pytest.fixture(scope="module")
def start(odd_tables):
    return plain.start(odd_tables, "30-24-24-2")


@pytest.fixture(scope="module")
def samples(odd_tables):
    return plain.filter_valid_rows(
        plain.table(odd_tables, "samples").sort_values("row_id")
    )


def to_sorted_pandas(result, *sort_cols):
    return result.to_pandas().sort_values(list(sort_cols), ignore_index=True)


def to_sorted_records(result, *sort_cols):
    return list(to_sorted_pandas(result, *sort_cols).itertuples(index=False))


def assert_history(result, expected):
    actual = to_sorted_pandas(result, "epoch")
    assert list(actual["epoch"]) == list(range(1, len(expected) + 1))
    assert_allclose(actual[list(METRICS)], expected, rtol=1e-9)


def assert_network(actual, expected):
    for actual_layer, expected_layer in zip(actual, expected, strict=True):
        assert_allclose(actual_layer, expected_layer, rtol=0, atol=1e-12)


def assert_predictions(actual, probabilities):
    assert_allclose(actual["malignant_probability"], probabilities, rtol=1e-9)
    assert list(actual["predicted"]) == ["M" if p > 0.5 else "B" for p in probabilities]


@pytest.mark.query(run=training.train_model)
def test_train_model(result, splits, start):
    expected = plain.history(
        plain.run_gradient_descent(start, splits[0]), *splits, lagging_loss=True
    )
    assert_history(result, expected)


@pytest.mark.query(run=training.fit_nesterov)
def test_fit_nesterov(result, splits, start):
    trajectory = plain.run_gradient_descent(start, splits[0], momentum=0.9)
    assert_history(result, plain.history(trajectory, *splits, False))


@pytest.mark.query(run=training.training_history)
def test_training_history_from_seeded_weights(result, odd_tables, splits):
    trajectory = plain.run_gradient_descent(
        plain.start(odd_tables, "30-8-2"), splits[0], rate=0.1
    )
    assert_history(result, plain.history(trajectory, *splits, True))


@pytest.mark.query(run=training.early_stopping)
def test_early_stopping_excludes_stop_epoch(result, splits, start):
    expected = plain.history(
        plain.run_gradient_descent(start, splits[0], rate=1), *splits, lagging_loss=True
    )
    stop_epoch, _ = plain.find_stop_and_best_epochs(expected[:, 3], patience=5)
    assert_history(result, expected[: stop_epoch - 1])


@pytest.mark.query(run=training.fit_early_stopping)
def test_fit_early_stopping(result, splits, start):
    history = plain.history(
        plain.run_gradient_descent(start, splits[0], rate=1, momentum=0.9),
        *splits,
        False
    )
    stop_epoch, best_epoch = plain.find_stop_and_best_epochs(history[:, 3], patience=3)
    row = to_sorted_records(result)[0]
    assert tuple(row) == pytest.approx(
        (stop_epoch, best_epoch, stop_epoch - 1, *history[best_epoch - 1, 2:]), rel=1e-9
    )


@pytest.mark.query(run=training.save_model)
def test_save_model(result, splits, start):
    actual = result.to_pandas()
    assert_network(
        plain.to_weight_matrices(actual),
        plain.run_gradient_descent(start, splits[0])[-1],
    )


@pytest.mark.query(run=training.fit_gradient_descent)
def test_fit_gradient_descent(result, odd_tables, splits):
    trajectory = plain.run_gradient_descent(
        plain.start(odd_tables, "30-16-16-16-2"), splits[0]
    )
    actual = result.to_pandas()
    assert_network(plain.to_weight_matrices(actual), trajectory[-1])
    assert_network(
        plain.to_weight_matrices(actual, "moved"),
        map(np.subtract, trajectory[-1], trajectory[0]),
    )


@pytest.mark.query(run=training.resume_training)
def test_resume_training_matches_uninterrupted_run(result, splits, start):
    trajectory = plain.run_gradient_descent(start, splits[0], momentum=0.9)
    actual = result.to_pandas()
    assert_network(plain.to_weight_matrices(actual), trajectory[-1])
    assert_network(
        plain.to_weight_matrices(actual, "velocity"),
        map(np.subtract, trajectory[-2], trajectory[-1]),
    )


@pytest.mark.query(run=training.epoch_probe)
def test_epoch_probe(result, splits, start):
    train = splits[0]
    trajectory = plain.run_gradient_descent(start, train)
    actual = to_sorted_pandas(result, "epoch", "layer")
    assert len(actual) == 400 and actual["row_id"].nunique() > 60
    for (epoch, row_id), layers in actual.groupby(["epoch", "row_id"]):
        expected = plain.activations(
            trajectory[epoch], train.where(train.table["row_id"] == row_id).x
        )
        assert_network(layers["activations"], [values[0] for values in expected])


@pytest.mark.query(run=training.epoch_lit_edges)
def test_epoch_lit_edges(result, splits, start):
    train = splits[0]
    actual = to_sorted_pandas(result, "epoch", "layer", "src", "dst")
    assert len(actual) == 100 * (30 * 24 + 24 * 24 + 24 * 2)
    network = plain.run_gradient_descent(start, train)[-1]
    final_edges = actual[actual["epoch"] == 100]
    (row_id,) = final_edges["row_id"].unique()
    activations = plain.activations(
        network, train.where(train.table["row_id"] == row_id).x
    )
    normalized = [(values[0] - values.min()) / np.ptp(values) for values in activations]
    thresholded = [np.where(values >= 0.55, values, np.nan) for values in normalized]
    for layer, edges in final_edges.groupby("layer"):
        abs_weights = np.abs(network[layer - 1][1:])
        expected = (
            abs_weights
            / abs_weights.max()
            * np.outer(thresholded[layer - 1], thresholded[layer])
        )
        assert_allclose(edges["strength"], expected.ravel(), atol=1e-10)


@pytest.mark.query(run=training.fit_top_features)
def test_fit_top_features(result, odd_tables, splits):
    abs_correlations = [
        abs(np.corrcoef(column, splits[0].y)[0, 1]) for column in splits[0].x.T
    ]
    top_indices = sorted(np.argsort(abs_correlations)[-10:])
    train, val = (
        plain.Rows(split.table, split.x[:, top_indices], split.y) for split in splits
    )
    network = plain.run_gradient_descent(plain.start(odd_tables, "10-24-24-2"), train)[
        -1
    ]
    feature_names, *metrics = to_sorted_records(result)[0]
    assert list(feature_names) == [FEATURES[i] for i in top_indices]
    expected = plain.loss_and_accuracy(network, train) + plain.loss_and_accuracy(
        network, val
    )
    assert_allclose(metrics, expected, rtol=1e-9)


@pytest.mark.query(run=training.sweep_hyperparameters)
def test_sweep_matches_individually_trained_models(result, odd_tables, splits):
    actual = to_sorted_records(result, "place")
    assert len({row[:3] for row in actual}) == 12
    assert actual == sorted(actual, key=lambda row: (-row.val_acc, row.val_loss))
    for shape, learning_rate, optimizer, *metrics, _ in actual:
        momentum = 0.9 * (optimizer == "nesterov")
        network = plain.run_gradient_descent(
            plain.start(odd_tables, shape), splits[0], learning_rate, momentum
        )[-1]
        assert_allclose(metrics, plain.loss_and_accuracy(network, splits[1]), rtol=1e-9)


@pytest.mark.query(run=training.fit_multiclass)
def test_fit_multiclass(result, odd_tables):
    embeddings = plain.table(odd_tables, "embeddings").dropna().sort_values("vec_id")
    is_valid = [
        len(vector) == 64 and np.isfinite(vector).all()
        for vector in embeddings["embedding"]
    ]
    embeddings = embeddings[np.array(is_valid) & embeddings["label"].between(0, 9)]
    vectors = np.stack(embeddings["embedding"]).astype(float)
    rows = plain.Rows(embeddings, vectors, embeddings["label"].to_numpy(int))
    rows = rows.scaled_by(rows)
    network = plain.run_gradient_descent(plain.start(odd_tables, "64-24-24-10"), rows)[
        -1
    ]
    probabilities = plain.activations(network, rows.x)[-1]
    actual = to_sorted_pandas(result, "vec_id")
    assert list(actual["predicted"]) == list(probabilities.argmax(axis=1))
    assert_allclose(
        actual["predicted_probability"], probabilities.max(axis=1), rtol=1e-9
    )
    assert_allclose(
        actual["loss"],
        -np.log(probabilities[np.arange(len(probabilities)), rows.y]),
        rtol=1e-9,
    )


@pytest.mark.query(run=training.continue_training)
def test_continue_training_reuses_saved_scaler(result, odd_tables, samples):
    weights, scaler = (
        plain.table(odd_tables, name).query("run_id == 'gradient_descent'")
        for name in ("weights", "scalers")
    )
    mean, std = scaler.sort_values("pos")[["mean", "std"]].to_numpy().T
    rows = plain.Rows(samples.table, (samples.x - mean) / std, samples.y)
    trajectory = plain.run_gradient_descent(plain.to_weight_matrices(weights), rows)
    expected = [
        (epoch, *plain.loss_and_accuracy(network, rows))
        for epoch, network in enumerate(trajectory)
    ]
    actual = to_sorted_records(result, "epoch")
    assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.query(run=training.fit_per_batch)
def test_fit_per_batch(result, odd_tables, samples):
    initial_network = plain.start(odd_tables, "30-8-2")
    expected = {}
    for batch_id in set(samples.table["batch_id"]):
        rows = samples.where(samples.table["batch_id"] == batch_id)
        rows = rows.scaled_by(rows)
        final_metrics = plain.loss_and_accuracy(
            plain.run_gradient_descent(initial_network, rows)[-1], rows
        )
        initial_loss, _ = plain.loss_and_accuracy(initial_network, rows)
        expected[batch_id] = pytest.approx(
            (len(rows.y), initial_loss, *final_metrics), rel=1e-9
        )
    actual = to_sorted_records(result)
    assert {row.batch_id: row[1:] for row in actual} == expected


@pytest.mark.query(run=training.cross_validate)
def test_cross_validate_returns_out_of_fold_predictions(result, samples, start):
    actual = to_sorted_pandas(result, "row_id")
    assert list(actual["row_id"]) == list(samples.table["row_id"])
    fold_sizes = pd.crosstab(actual["diagnosis"], actual["fold"])
    assert (
        list(fold_sizes) == [1, 2, 3, 4, 5]
        and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
    )
    for fold, predictions in actual.groupby("fold"):
        train = samples.where(actual["fold"] != fold)
        holdout = samples.where(actual["fold"] == fold)
        network = plain.run_gradient_descent(
            start, train.scaled_by(train), momentum=0.9
        )[-1]
        assert_predictions(
            predictions,
            plain.activations(network, holdout.scaled_by(train).x)[-1][:, 1],
        )
    assert (actual["predicted"] == actual["diagnosis"]).mean() >= 0.88


def test_selected_model_is_accurate_on_unseen_samples(spark, medium_tables):
    actual = training.select_and_test_model(spark, medium_tables).toPandas()
    features = plain.table(medium_tables, "samples")[list(FEATURES)]
    assert len(actual) == np.isfinite(features).all(axis=1).sum()
    labelled = actual[actual["diagnosis"].isin(["B", "M"])]
    assert (labelled["predicted"] == labelled["diagnosis"]).mean() >= 0.93


@pytest.mark.query(run=training.split_train_predict)
def test_split_train_predict_fits_on_training_split(result, odd_tables, start):
    actual = result.to_pandas().set_index("line_id")
    raw_lines = (
        plain.table(odd_tables, "sample_lines").groupby("line_id")["line_text"].first()
    )
    fields = raw_lines[raw_lines.str.count(",") < 32].str.split(",", expand=True)
    lines = fields.set_axis(SAMPLE_COLUMNS, axis=1).query("diagnosis in ('B', 'M')")
    assert sorted(actual.index) == list(lines.index)
    for _, class_rows in actual.groupby("diagnosis"):
        assert (class_rows["split"] == "val").sum() == len(class_rows) // 5
    valid_rows = plain.parse_valid_rows(lines)
    scored = actual.loc[valid_rows.table.index]
    train = valid_rows.where(scored["split"] == "train")
    network = plain.run_gradient_descent(start, train.scaled_by(train), momentum=0.9)[
        -1
    ]
    assert_predictions(
        scored, plain.activations(network, valid_rows.scaled_by(train).x)[-1][:, 1]
    )
    assert (
        actual.drop(scored.index)[["malignant_probability", "predicted"]]
        .isna()
        .all(axis=None)
    )
