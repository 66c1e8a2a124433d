"""Model inspection: layer activations, active neurons and edge strengths.

Activations are min-max normalized to [0, 1] per row and layer. A neuron is *active* when its
normalized activation reaches a threshold. An edge is active (*lit*) when both its neurons are.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    first,
    flatten,
    get,
    posexplode,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from neuraltable.functions.arrow import to_lists, to_matrix, true_positions
from neuraltable.model import Model, Network, check_broadcast_size, row_blocks
from neuraltable.operators.reduction import compute_moments, pooled, sum_per_cell
from neuraltable.operators.sampling import DEFAULT_SEED, draw_rows
from neuraltable.run import Run
from neuraltable.sources.tables import create_local_df

ACTIVATION_THRESHOLD = 0.55

# Normalized activation used when all activations in a layer are equal.
CONSTANT_LAYER_LEVEL = 0.5

# Added to a layer's maximum absolute weight to avoid division by zero for an all-zero layer.
WEIGHT_EPSILON = 1e-12

_Layers = list[np.ndarray]


def layer_activations(df: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Return ``z`` and ``activations`` per scorable row and layer. Layer 0 is the input."""

    def build_columns(
        pre_activations: _Layers, activations: _Layers
    ) -> Iterator[tuple[int, list]]:
        null_z = pa.nulls(activations[0].shape[1], pa.list_(pa.float64()))
        for layer, values in enumerate(activations):
            yield layer, [
                to_lists(pre_activations[layer - 1].T) if layer else null_z,
                to_lists(values.T),
            ]

    return _map_layers(
        df, model, keep, "z array<double>, activations array<double>", build_columns
    )


def active_neurons(
    df: DataFrame,
    model: Model,
    keep: Sequence[str],
    threshold: float = ACTIVATION_THRESHOLD,
) -> DataFrame:
    """Return the ``active`` neuron indices and their count per scorable row and layer."""

    def build_columns(_: _Layers, activations: _Layers) -> Iterator[tuple[int, list]]:
        for layer, values in enumerate(activations):
            yield layer, [
                true_positions((_normalize_activations(values) >= threshold).T)
            ]

    active_df = _map_layers(df, model, keep, "active array<int>", build_columns)
    return active_df.withColumn("n_active", F.size("active"))


def neuron_activity(
    df: DataFrame, model: Model, threshold: float = ACTIVATION_THRESHOLD
) -> DataFrame:
    """Compute each neuron's active count, activation mean and standard deviation per ``label``.

    Each task pre-aggregates its labelled rows into central moments per label and neuron.
    """
    check_broadcast_size(model.network.parameters.size)
    sizes = model.network.sizes
    layers = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    neurons = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
    schema = "label int, layer int, neuron int, n long, active long, mean double, squares double"
    column_names = StructType.fromDDL(schema).names

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments, n_active = {}, defaultdict(int)
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in row_blocks(len(batch))
        ):
            _, activations = model.forward(to_matrix(block["features"], model.width))
            values = np.vstack(activations).T
            labels = block["label"].to_numpy()
            is_active = np.vstack(
                [_normalize_activations(layer) >= threshold for layer in activations]
            ).T
            for label in np.unique(labels):
                block_moments = compute_moments(values[labels == label])
                moments[label] = (
                    pooled(moments[label], block_moments)
                    if label in moments
                    else block_moments
                )
                n_active[label] += is_active[labels == label].sum(axis=0)
        for label, (n, mean, m2, _, _) in moments.items():
            keys = [np.full(len(layers), label), layers, neurons]
            yield pa.record_batch(
                [*keys, n.astype(int), n_active[label], mean, m2], column_names
            )

    neuron_window = Window.partitionBy("label", "layer", "neuron")
    overall_mean = F.sum(col("n") * col("mean")).over(neuron_window) / F.sum("n").over(
        neuron_window
    )
    return (
        df.select("label", "features")
        .mapInArrow(aggregate_partition, schema)
        .withColumn("overall", overall_mean)
        .groupBy("label", "layer", "neuron")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("active").alias("n_active"),
            first("overall").alias("mean_activation"),
            expr(
                "sqrt(sum(squares + n * pow(mean - overall, 2)) / sum(n)) AS std_activation"
            ),
        )
    )


def edge_strength(
    df: DataFrame, model: Model, threshold: float = ACTIVATION_THRESHOLD
) -> DataFrame:
    """Return each edge's ``polarity``, active row count and mean strength when active.

    Strength is the absolute weight divided by the layer's maximum, times both neurons' normalized
    activations. Summing over rows with a matrix product avoids materializing a rows-by-edges array.
    """
    check_broadcast_size(model.network.parameters.size)
    positions = model.network.positions()
    is_edge = positions["src"] >= 0
    edge_keys = {name: values[is_edge] for name, values in positions.items()}
    edge_keys["polarity"] = _polarity(model.network.parameters[is_edge])
    norm_weights = np.concatenate(_normalize_weights(model.network), axis=None)

    def sum_edge_products(layers: _Layers) -> np.ndarray:
        return np.concatenate(
            [dst @ src.T for src, dst in zip(layers, layers[1:])], axis=None
        )

    def compute_edge_metrics(batch: pa.RecordBatch) -> Iterable[dict]:
        matrix = to_matrix(batch["features"], model.width)
        for row_slice in row_blocks(len(matrix)):
            norm_activations = [
                _normalize_activations(values)
                for values in model.forward(matrix[row_slice])[1]
            ]
            active_masks = [
                (values >= threshold).astype(float) for values in norm_activations
            ]
            masked_activations = [
                values * mask for values, mask in zip(norm_activations, active_masks)
            ]
            yield {
                "n_lit": sum_edge_products(active_masks).astype(np.int64),
                "strength": norm_weights * sum_edge_products(masked_activations),
            }

    totals_df = sum_per_cell(
        df.select("features"),
        edge_keys,
        {"n_lit": np.int64, "strength": np.float64},
        compute_edge_metrics,
    )
    return totals_df.select(
        *edge_keys, "n_lit", try_divide("strength", "n_lit").alias("mean_strength")
    )


def strongest_edges(
    df: DataFrame,
    model: Model,
    keep: Sequence[str],
    threshold: float = ACTIVATION_THRESHOLD,
) -> DataFrame:
    """Return the strongest active edge per scorable row and layer; break ties by lowest dst, src."""
    weights = [layer[:, 1:] for layer in model.network.layers()]
    norm_weights = _normalize_weights(model.network)

    def build_columns(_: _Layers, activations: _Layers) -> Iterator[tuple[int, list]]:
        norm_activations = [_normalize_activations(values) for values in activations]
        for i, layer_weights in enumerate(norm_weights):
            dst, src, strength = _find_strongest_edge(
                layer_weights, norm_activations[i], norm_activations[i + 1], threshold
            )
            yield i + 1, [dst, src, strength, _polarity(weights[i][dst, src])]

    schema = "dst int, src int, strength double, polarity string"
    return _map_layers(df, model, keep, schema, build_columns).where(
        col("strength") >= 0
    )


class EpochProbe:
    """Training callback that records the activations of one random training row after each epoch.

    Rows for all epochs are sampled before training: the seed determines a rank for each epoch,
    which selects a row in key-hash order. ``key`` must be a unique integer column.
    ``lit_edges`` requires ``keep_weights``, which stores a copy of the weights for every epoch.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        epochs: int,
        seed: int = DEFAULT_SEED,
        keep_weights: bool = False,
    ) -> None:
        self._drawn = draw_rows(df.select(key, "features"), key, epochs, seed)
        self._spark = df.sparkSession
        self._key = key
        self._keep_weights = keep_weights
        self._seen: list[tuple[int, int, _Layers, Network | None]] = []

    def __call__(self, run: Run) -> None:
        key, features = self._drawn[run.epoch - 1]
        activations = [
            values.ravel() for values in run.model.forward(np.array([features]))[1]
        ]
        network = run.model.network if self._keep_weights else None
        self._seen.append((run.epoch, key, activations, network))

    def table(self) -> DataFrame:
        """Return the sampled row's key and ``activations`` per recorded epoch and layer."""
        rows = (
            (epoch, layer, key, values)
            for epoch, key, activations, _ in self._seen
            for layer, values in enumerate(activations)
        )
        schema = f"epoch int, layer int, {self._key} bigint, activations array<double>"
        return create_local_df(self._spark, rows, schema)

    def lit_edges(self, threshold: float = ACTIVATION_THRESHOLD) -> DataFrame:
        """Return each edge's weight, neuron states and strength (null if inactive) per recorded epoch."""
        if not self._keep_weights:
            raise ValueError("Lit edges need a probe that keeps the weights")
        layer_rows = (
            (
                epoch,
                i + 1,
                key,
                matrix[:, 1:].tolist(),
                *map(_normalize_activations, activations[i : i + 2]),
            )
            for epoch, key, activations, network in self._seen
            for i, matrix in enumerate(network.layers())
        )
        schema = (
            f"epoch int, layer int, {self._key} bigint, weights array<array<double>>, "
            "below array<double>, above array<double>"
        )
        src_activation = get("below", "src")
        dst_activation = get("above", "dst")
        src_active = src_activation >= threshold
        dst_active = dst_activation >= threshold
        norm_weight = F.abs("weight") / (col("largest") + WEIGHT_EPSILON)
        return (
            create_local_df(self._spark, layer_rows, schema)
            .withColumn("largest", array_max(transform(flatten("weights"), F.abs)))
            .select("*", posexplode("weights").alias("dst", "incoming"))
            .select("*", posexplode("incoming").alias("src", "weight"))
            .select(
                *("epoch", "layer", "dst", "src", self._key, "weight"),
                expr("if(weight >= 0, 'positive', 'negative') AS polarity"),
                src_active.alias("src_active"),
                dst_active.alias("dst_active"),
                when(
                    src_active & dst_active,
                    norm_weight * src_activation * dst_activation,
                ).alias("strength"),
            )
        )


def _map_layers(
    df: DataFrame,
    model: Model,
    keep: Sequence[str],
    schema: str,
    build_columns: Callable[[_Layers, _Layers], Iterable[tuple[int, list]]],
) -> DataFrame:
    """Run the forward pass and emit ``keep``, ``layer`` and the ``build_columns`` output per layer."""
    check_broadcast_size(model.network.parameters.size)
    output_schema = StructType(
        [*df.select(*keep).schema, *StructType.fromDDL(f"layer int, {schema}")]
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in row_blocks(len(batch))
        ):
            pre_activations, activations = model.forward(
                to_matrix(block["features"], model.width)
            )
            for layer, values in build_columns(pre_activations, activations):
                layer_ids = np.full(len(block), layer, np.int32)
                yield pa.record_batch(
                    [*block.columns[:-1], layer_ids, *values], names=output_schema.names
                )

    return df.select(*keep, "features").mapInArrow(process_partition, output_schema)


def _normalize_activations(activations: np.ndarray) -> np.ndarray:
    low = activations.min(axis=0)
    value_range = activations.max(axis=0) - low
    fallback = np.full(activations.shape, CONSTANT_LAYER_LEVEL)
    return np.divide(
        activations - low, value_range, out=fallback, where=value_range > 0
    )


def _normalize_weights(network: Network) -> _Layers:
    abs_weights = [np.abs(layer[:, 1:]) for layer in network.layers()]
    return [weights / (weights.max() + WEIGHT_EPSILON) for weights in abs_weights]


def _polarity(weights: np.ndarray) -> pa.Array:
    return pa.array(["positive", "negative"]).take((weights < 0).astype(np.int8))


def _find_strongest_edge(
    norm_weights: np.ndarray,
    src_activations: np.ndarray,
    dst_activations: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each sample's strongest edge between two layers; strength is -1 if none is active."""
    sample_indices = np.arange(src_activations.shape[1])
    src_active = src_activations >= threshold
    dst_active = dst_activations >= threshold
    dst_active &= src_active.any(axis=0)
    masked_inputs = src_activations * src_active
    max_input = np.stack(
        [(weights[:, None] * masked_inputs).max(axis=0) for weights in norm_weights]
    )
    strengths = np.where(dst_active, max_input * dst_activations, -1)
    dst = strengths.argmax(axis=0)
    src = np.where(
        src_active,
        norm_weights[dst].T * src_activations * dst_activations[dst, sample_indices],
        -1,
    ).argmax(axis=0)
    return dst.astype(np.int32), src.astype(np.int32), strengths[dst, sample_indices]
