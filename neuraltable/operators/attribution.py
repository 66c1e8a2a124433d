"""Explain individual predictions with integrated gradients, in a single pass without a shuffle.

A feature's contribution is its z-score times the mean gradient of the probability with respect to
that input, along the straight path from the baseline (the feature means) to the row. Contributions
sum to the change in probability. See Sundararajan, Taly and Yan, "Axiomatic attribution for deep
networks" (2017).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from neuraltable.functions.arrow import to_lists, to_matrix
from neuraltable.functions.columns import name_at
from neuraltable.functions.network import get_common_input_width
from neuraltable.model import BLOCK_ROWS, Model, Network
from neuraltable.schema import MALIGNANT

# An integration interval is bisected until none of its contributions changes by more than this.
CONVERGENCE_TOLERANCE = 1e-6

# Maximum change in any first-layer pre-activation over the interval starting at the baseline.
_INITIAL_INTERVAL_SPAN = 4

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(8)
_MAX_BISECTIONS = 50
_CHUNK_ROWS = BLOCK_ROWS // len(_NODES)


def explain(df: DataFrame, model: Model, class_index: int = MALIGNANT) -> DataFrame:
    """Attribute each row's predicted probability for one class to its ``features``.

    Adds ``probability``, ``base_probability`` (the prediction at the scaler's means), signed
    ``contributions`` and ``top_feature`` (largest absolute contribution, first feature on ties).
    Rows with a non-finite feature get nulls in all of these except ``base_probability``.
    """
    width = get_common_input_width([model])
    network = model.network

    @arrow_udf("probability double, contributions array<double>, top int")
    def integrated_gradients(vectors: pa.Array) -> pa.Array:
        raw = to_matrix(vectors, width)
        invalid = ~np.isfinite(raw).all(axis=1)
        raw, contribs = np.where(invalid[:, None], model.scaler.mean, raw), np.empty(
            raw.shape
        )
        for chunk in _chunk_slices(len(raw)):
            contribs[chunk] = contributions(
                network, model.scaler.inputs(raw[chunk]), class_index
            ).T
        probabilities = model.probabilities(raw)[:, class_index]
        values = probabilities, to_lists(contribs), abs(contribs).argmax(axis=1)
        names = ["probability", "contributions", "top"]
        return pa.StructArray.from_arrays(values, names, mask=pa.array(invalid))

    base_probability = float(
        _probability(network, np.zeros((width, 1)), class_index)[0]
    )
    explanation = col("explanation")
    output_columns = {
        "probability": explanation.probability,
        "base_probability": lit(base_probability),
        "contributions": explanation.contributions,
        "top_feature": name_at(model.scaler.features, explanation.top),
    }
    explained = df.withColumn("explanation", integrated_gradients("features"))
    return explained.withColumns(output_columns).drop("explanation")


def contributions(network: Network, inputs: np.ndarray, class_index: int) -> np.ndarray:
    """Compute integrated gradients for standardized inputs with one column per sample.

    Uses adaptive quadrature, because outliers saturate the neurons so close to the baseline that a
    fixed grid would miss the change. Each path is first split into intervals that start at that
    scale and double in length. Each interval is then bisected until the sum of its halves matches
    both the coarse estimate and the change in probability over the interval.
    """
    sample_ids, lows, highs = _initial_intervals(network, inputs)
    coarse = _integrate_intervals(
        network, inputs[:, sample_ids], lows, highs, class_index
    )
    totals = np.zeros(inputs.shape)
    for bisections_left in reversed(range(_MAX_BISECTIONS)):
        paths, midpoints = inputs[:, sample_ids], (lows + highs) / 2
        lower = _integrate_intervals(network, paths, lows, midpoints, class_index)
        upper = _integrate_intervals(network, paths, midpoints, highs, class_index)
        fine = lower + upper
        start, end = (
            _probability(network, paths * t, class_index) for t in (lows, highs)
        )
        errors = np.maximum(
            abs(fine - coarse).max(axis=0), abs(fine.sum(axis=0) - end + start)
        )
        needs_split = (
            errors > CONVERGENCE_TOLERANCE * abs(fine).max(axis=0, initial=1)
        ) & (bisections_left > 0)
        np.add.at(totals.T, sample_ids[~needs_split], fine.T[~needs_split])
        if not needs_split.any():
            break
        sample_ids = np.tile(sample_ids[needs_split], 2)
        coarse = np.hstack([lower[:, needs_split], upper[:, needs_split]])
        lows = np.append(lows[needs_split], midpoints[needs_split])
        highs = np.append(midpoints[needs_split], highs[needs_split])
    return totals


def _initial_intervals(network: Network, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each interval's sample index and its lower and upper bounds as path fractions."""
    max_span = abs(network.layers()[0][:, 1:] @ inputs).max(axis=0)
    counts = 1 + np.frexp(max_span / _INITIAL_INTERVAL_SPAN)[1].clip(0)
    sample_ids = np.repeat(np.arange(len(counts)), counts)
    index_from_end = np.arange(len(sample_ids)) - (counts.cumsum() - counts)[sample_ids]
    highs = 0.5**index_from_end
    return (
        sample_ids,
        np.where(index_from_end == counts[sample_ids] - 1, 0, highs / 2),
        highs,
    )


def _integrate_intervals(
    network: Network,
    paths: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    class_index: int,
) -> np.ndarray:
    """Compute the contributions over one interval per path using Gauss-Legendre quadrature."""
    half_widths = (highs - lows) / 2
    weighted_sums = np.empty(paths.shape)
    for chunk in _chunk_slices(len(lows)):
        points = paths[:, chunk, None] * (
            lows[chunk, None] + half_widths[chunk, None] * (1 + _NODES)
        )
        _, activations = network.forward(points.reshape(len(paths), -1))
        grads = network.input_slopes(activations, class_index).reshape(points.shape)
        weighted_sums[:, chunk] = grads @ _WEIGHTS
    return weighted_sums * (paths * half_widths)


def _probability(network: Network, inputs: np.ndarray, class_index: int) -> np.ndarray:
    _, activations = network.forward(inputs)
    return activations[-1][class_index]


def _chunk_slices(count: int) -> list[slice]:
    return [slice(start, start + _CHUNK_ROWS) for start in range(0, count, _CHUNK_ROWS)]
