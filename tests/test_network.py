"""Tests for network computations on a single block of rows and for training run state."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from neuraltable.functions.losses import compute_loss_and_correct_count
from neuraltable.model import Model, Network, Scaler
from neuraltable.run import VAL, Metrics, Run
from neuraltable.settings import Settings
from tests import brute_force as plain


def test_seeded_weights_match_start_weights_table(small_tables):
    for shape, expected in plain.table(small_tables, "start_weights").groupby("shape"):
        network = Network.random([int(size) for size in shape.split("-")], seed=1)
        expected = expected.sort_values(["layer", "dst", "src"])
        assert np.array_equal(network.parameters, expected["weight"])
        assert all(
            np.array_equal(expected[key], indices)
            for key, indices in network.positions().items()
        )


@settings(max_examples=25, deadline=None, database=None)
@given(
    sizes=st.lists(st.integers(1, 4), min_size=2, max_size=5), seed=st.integers(0, 99)
)
def test_gradient_matches_finite_differences(sizes, seed):
    rng = np.random.default_rng(seed)
    network = Network.random(sizes, seed)
    inputs = rng.normal(size=(sizes[0], 6))
    labels = rng.integers(sizes[-1], size=6)

    def compute_loss(delta):
        perturbed = Network(network.sizes, network.parameters + delta)
        return compute_loss_and_correct_count(perturbed.forward(inputs)[1][-1], labels)[
            0
        ]

    numerical_grad = [
        (compute_loss(d) - compute_loss(-d)) / 2e-6
        for d in 1e-6 * np.eye(network.parameters.size)
    ]
    assert_allclose(
        network.gradient_sum(network.forward(inputs)[1], labels),
        numerical_grad,
        atol=1e-6,
    )


def test_extreme_outliers_give_finite_probabilities():
    model = Model(
        Network.random((2, 3, 2), 1), Scaler(("a", "b"), np.zeros(2), np.full(2, 1e-3))
    )
    probabilities = model.probabilities(
        np.array([[1.7e308, 1.7e308], [-1.7e308, 1.7e308]])
    )
    assert_allclose(probabilities.sum(axis=1), 1)


@pytest.mark.parametrize(
    "bad",
    [
        {"epochs": 0},
        {"layers": (4, 0)},
        {"learning_rate": 0},
        {"learning_rate": float("nan")},
        {"optimizer": "adam"},
        {"patience": -1},
    ],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        Settings(**bad)


@settings(deadline=None, database=None)
@given(
    accuracies=st.lists(st.integers(0, 4), min_size=1, max_size=12),
    patience=st.integers(0, 4),
)
def test_best_weights_are_restored_only_on_early_stopping(accuracies, patience):
    model = Model.unscaled(Network((1, 2), np.zeros(4)))
    run_settings = Settings(
        (), learning_rate=1, epochs=len(accuracies), patience=patience
    )
    run = Run.begin("run", run_settings, model.scaler, model.network, val_parts=(VAL,))
    run.record(Metrics(0, 0, 0, 99))
    while not run.finished:
        run.step(-np.ones(4))
        run.record(Metrics(0, 0, 0, accuracies[run.epoch - 1]))
    stop_epoch, best_epoch = plain.find_stop_and_best_epochs(accuracies, patience or -1)
    assert (run.stopped_epoch, run.best_epoch) == (stop_epoch, best_epoch)
    assert run.model.network.parameters[0] == (
        best_epoch if stop_epoch else len(accuracies)
    )
    assert len(run.history()) == (stop_epoch - 1 if stop_epoch else len(accuracies))
