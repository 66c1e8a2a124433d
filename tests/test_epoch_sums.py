"""Test training-pass sums against each model computed independently. All data is synthetic."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neuraltable.functions.losses import compute_loss_and_correct_count
from neuraltable.model import BLOCK_ROWS, Model, Network, Scaler
from neuraltable.operators.epoch_sums import SumRequest, sum_blocks

RNG = np.random.default_rng(0)
BLOCKS = [
    (
        i % 2,
        RNG.integers(0, 3, n_rows, np.int32),
        RNG.normal([1e9, 0], [1, 50], (n_rows, 2)),
    )
    for i, n_rows in enumerate([7, BLOCK_ROWS, 1, BLOCK_ROWS, 300])
]


def model(hidden_sizes: tuple[int, ...], mean=(1e9, 0), std=(1, 50)) -> Model:
    scaler = Scaler(("x0", "x1"), np.float64(mean), np.float64(std))
    return Model(Network.random((2, *hidden_sizes, 3), len(hidden_sizes)), scaler)


def alone(request: SumRequest) -> np.ndarray:
    block_sums = []
    for _, labels, features in (block for block in BLOCKS if block[0] in request.parts):
        _, activations = request.model.forward(features)
        gradient = request.model.network.gradient_sum(activations, labels)
        metric_sums = (
            compute_loss_and_correct_count(activations[-1], labels) * request.with_loss
        )
        block_sums.append(
            np.append(metric_sums, gradient if request.with_gradient else [])
        )
    return sum(block_sums)


@pytest.fixture
def scalings(monkeypatch):
    """Return a function that verifies each request's sums and counts block standardizations."""

    def verify_and_count(requests: list[SumRequest]) -> int:
        expected = list(map(alone, requests))
        original_inputs = Scaler.inputs
        calls = []
        monkeypatch.setattr(
            Scaler,
            "inputs",
            lambda *a, **k: calls.append(1) or original_inputs(*a, **k),
        )
        actual = list(
            sum_blocks(BLOCKS, {request: key for key, request in enumerate(requests)})
        )
        for key, expected_sums in enumerate(expected):
            assert_allclose(
                sum(sums for actual_key, sums in actual if actual_key == key),
                expected_sums,
                1e-11,
                1e-11,
            )
        return len(calls)

    return verify_and_count


def test_sweep_standardizes_each_block_once(scalings):
    scaler = model(()).scaler
    requests = [
        SumRequest(Model(model(hidden_sizes).network, scaler), *request_args)
        for hidden_sizes in [(), (4,), (24, 24), (5, 40, 3)]
        for request_args in [
            ((0,), True, True),
            ((0, 1), True, False),
            ((1,), False, True),
        ]
    ]
    assert scalings(requests) == len(BLOCKS)


def test_folds_with_similar_scalers_share_standardized_blocks(scalings):
    models = [
        model((6, 5), (1e9 + fold / 7, -3 * fold), (1 + fold / 5, 50))
        for fold in range(4)
    ]
    assert scalings(
        [SumRequest(fold_model, (0, 1), True) for fold_model in models]
    ) == len(BLOCKS)


def test_dissimilar_scalers_standardize_blocks_separately(scalings):
    requests = [
        SumRequest(model((4,), mean=(0, 0)), (0,), True),
        SumRequest(model((4,)), (0, 1), True),
    ]
    assert scalings(requests) == len(BLOCKS) + 3
