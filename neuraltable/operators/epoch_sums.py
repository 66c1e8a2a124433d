"""Accumulate loss, correct counts and gradients over a task's blocks in one training pass.

This is the same computation as ``Network``, optimized for many models on the same rows: each block
is standardized once for all models, and every step writes into buffers that stay in the CPU cache.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from neuraltable.functions.losses import compute_loss_and_correct_count
from neuraltable.model import BLOCK_ROWS, Model, Network, Scaler

_CACHE_LINE = 64

# A model can share another scaler if the mean offset (in standard deviations) and the std ratio
# are both within this limit. Beyond it, converting between the two would lose precision.
_MAX_SCALE_GAP = 16


class SumRequest(NamedTuple):
    """Specifies which sums a pass should compute for one model over the given parts.

    The loss and correct count stay zero unless ``with_loss`` is set.
    """

    model: Model
    parts: tuple[int, ...]
    with_gradient: bool
    with_loss: bool = True


def sum_blocks(
    blocks: Iterable[tuple[int, np.ndarray, np.ndarray]],
    request_keys: Mapping[SumRequest, int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Return keyed partial sums of each request's loss, correct count and optional gradient."""
    workspace = _Workspace()
    plans = {}
    accumulators = {}

    def build_plan(part: int) -> dict[Scaler, list[_SumAccumulator]]:
        by_scaler = {}
        for request, key in request_keys.items():
            if part in request.parts:
                scaler = _select_scaler(request.model.scaler, by_scaler)
                if (key, scaler) not in accumulators:
                    accumulators[key, scaler] = _SumAccumulator(request, scaler)
                by_scaler.setdefault(scaler, []).append(accumulators[key, scaler])
        return by_scaler

    with np.errstate(over="ignore", invalid="ignore"):
        for part, labels, rows in blocks:
            if part not in plans:
                plans[part] = build_plan(part)
            inputs = workspace.matrix("inputs", *rows.T.shape)
            for scaler, scaler_accumulators in plans[part].items():
                scaler.inputs(rows, out=inputs[1:])
                for accumulator in scaler_accumulators:
                    accumulator.add(inputs, labels, workspace)
    return (
        (key, accumulator.total()) for (key, _), accumulator in accumulators.items()
    )


def _select_scaler(scaler: Scaler, active_scalers: Iterable[Scaler]) -> Scaler:
    """Return the first active scaler if it is close enough to ``scaler``, otherwise ``scaler``."""
    shared = next(iter(active_scalers), scaler)
    gaps = np.abs(
        [
            shared.std / scaler.std,
            scaler.std / shared.std,
            (shared.mean - scaler.mean) / scaler.std,
        ]
    )
    return shared if (gaps <= _MAX_SCALE_GAP).all() else scaler


class _Workspace:
    """Scratch buffers reused across all models and blocks in a task."""

    def __init__(self) -> None:
        self._buffers = {}
        self.layers = lru_cache(BLOCK_ROWS)(self._layers)

    def matrix(self, name: object, size: int, n_rows: int) -> np.ndarray:
        """Return a buffer view with one column per sample: a bias of 1, then ``size`` slots."""
        capacity = (size + 1) * BLOCK_ROWS + _CACHE_LINE
        if len(self._buffers.get(name, ())) < capacity - _CACHE_LINE:
            buffer = np.ones(capacity)
            self._buffers[name] = buffer[
                -buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :
            ]
        # Values always start at the same offset, so the preceding bias row is never overwritten.
        view = self._buffers[name][BLOCK_ROWS - n_rows : BLOCK_ROWS + size * n_rows]
        return view.reshape(size + 1, n_rows)

    def _layers(
        self, sizes: tuple[int, ...], n_rows: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Return each layer's buffers: activations with and without the bias row, and errors."""
        layer_buffers = []
        for depth, size in enumerate(sizes[1:]):
            outputs, errors = (
                self.matrix((kind, depth), size, n_rows) for kind in ("out", "error")
            )
            layer_buffers.append((outputs, outputs[1:], errors[1:]))
        return layer_buffers


class _SumAccumulator:
    """Accumulates the sums for one request over inputs standardized by ``scaler``.

    If ``scaler`` is not the model's own, the first layer's weights are adjusted to compensate.
    """

    def __init__(self, request: SumRequest, scaler: Scaler) -> None:
        network = request.model.network
        model_scaler = request.model.scaler
        self._sizes = network.sizes
        self._request = request
        self._gap = None
        layers = [layer.copy() for layer in network.layers()]
        if scaler is not model_scaler:
            self._gap = scale, shift = (
                scaler.std / model_scaler.std,
                (scaler.mean - model_scaler.mean) / model_scaler.std,
            )
            layers[0][:, 0] += layers[0][:, 1:] @ shift
            layers[0][:, 1:] *= scale
        *hidden, self._last = layers
        # The sigmoid of z is 1 / (1 + 2 ** (-z / ln 2)).
        self._exponents = [layer / -math.log(2) for layer in hidden]
        self._backward = [layer[:, 1:].T.copy() for layer in layers]
        self._metrics = np.zeros(2)
        self._slopes = [np.zeros(layer.shape) for layer in layers]

    def total(self) -> np.ndarray:
        """Return the summed loss, correct count and, if requested, gradient.

        The gradient is with respect to the model's original, unadjusted weights.
        """
        if not self._request.with_gradient:
            return self._metrics
        first_grad = self._slopes[0].copy()
        if self._gap:
            scale, shift = self._gap
            first_grad[:, 1:] = first_grad[:, 1:] * scale + first_grad[:, :1] * shift
        return np.concatenate([self._metrics, first_grad, *self._slopes[1:]], axis=None)

    def add(
        self, inputs: np.ndarray, labels: np.ndarray, workspace: _Workspace
    ) -> None:
        """Update the running sums with a block of standardized inputs."""
        *hidden, (_, outputs, error) = workspace.layers(self._sizes, len(labels))
        layer_inputs = inputs
        for weights, (with_bias, activations, _) in zip(self._exponents, hidden):
            np.exp2(np.matmul(weights, layer_inputs, out=activations), out=activations)
            activations += 1.0
            np.reciprocal(activations, out=activations)
            layer_inputs = with_bias
        np.matmul(self._last, layer_inputs, out=outputs)
        outputs -= outputs.max(axis=0)
        np.exp(outputs, out=outputs)
        outputs /= outputs.sum(axis=0)
        if self._request.with_loss:
            self._metrics += compute_loss_and_correct_count(outputs, labels)
        if not self._request.with_gradient:
            return
        np.subtract(
            outputs,
            labels == np.arange(len(outputs), dtype=labels.dtype)[:, None],
            error,
        )
        for depth in range(len(hidden), 0, -1):
            with_bias, activations, next_error = hidden[depth - 1]
            self._slopes[depth] += error @ with_bias.T
            error = np.matmul(self._backward[depth], error, out=next_error)
            error *= activations
            error *= np.subtract(1.0, activations, out=activations)
        self._slopes[0] += error @ inputs.T
