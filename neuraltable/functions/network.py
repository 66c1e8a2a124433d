"""The forward pass as column expressions.

Spark SQL has no matrix multiplication, so these are Arrow UDFs: one Python round trip per batch, no
shuffle, and the same behaviour in streaming. Vectors with missing or infinite values yield null.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from neuraltable.functions.arrow import to_lists, to_matrix
from neuraltable.model import Model, Network, check_broadcast_size


def class_probabilities(model: Model, features: Column | str = "features") -> Column:
    """Predict class probabilities from unscaled features."""
    width = get_common_input_width([model])

    @arrow_udf("array<double>")
    def probabilities(vectors: pa.Array) -> pa.Array:
        inputs = to_matrix(vectors, width)
        return to_lists(model.probabilities(inputs), _non_finite_row_mask(inputs))

    return probabilities(features)


def class_probabilities_with_scaling(
    network: Network, mean: str, std: str, features: str = "features"
) -> Column:
    """Predict class probabilities, standardizing each row with its ``mean`` and ``std`` columns.

    Standardization runs before the UDF to avoid serializing the statistics to Python for every row.
    """
    feature_indexes = range(network.sizes[0])
    z_scores_sql = ", ".join(
        f"({features}[{i}] - {mean}[{i}]) / {std}[{i}]" for i in feature_indexes
    )
    return class_probabilities(Model.unscaled(network), expr(f"array({z_scores_sql})"))


def class_probabilities_per_model(
    models: Sequence[Model], features: Column | str = "features"
) -> Column:
    """Predict class probabilities with each model, in the order given."""
    width = get_common_input_width(models)

    @arrow_udf("array<array<double>>")
    def probabilities(vectors: pa.Array) -> pa.Array:
        inputs = to_matrix(vectors, width)
        per_model_probs = np.stack(
            [model.probabilities(inputs) for model in models], axis=1
        )
        return to_lists(per_model_probs, _non_finite_row_mask(inputs))

    return probabilities(features)


def class_probabilities_for_selected_model(
    models: Mapping[int, Model],
    model_key: Column | str,
    features: Column | str = "features",
) -> Column:
    """Predict class probabilities with the model for each row's ``model_key``; null if none matches."""
    width = get_common_input_width(list(models.values()))
    n_classes = next(iter(models.values())).network.sizes[-1]

    @arrow_udf("array<double>")
    def probabilities(model_keys: pa.Array, vectors: pa.Array) -> pa.Array:
        inputs = to_matrix(vectors, width)
        keys = model_keys.to_numpy(zero_copy_only=False)
        result = np.zeros((len(inputs), n_classes))
        for key, model in models.items():
            result[keys == key] = model.probabilities(inputs[keys == key])
        return to_lists(
            result, _non_finite_row_mask(inputs) | ~np.isin(keys, list(models))
        )

    return probabilities(model_key, features)


def get_common_input_width(models: Sequence[Model]) -> int:
    """Validate that the models can be applied in one pass and return their common input width."""
    if len({(model.scaler.features, model.network.sizes[-1]) for model in models}) != 1:
        raise ValueError(
            "Models that are applied together need the same features and classes"
        )
    check_broadcast_size(sum(model.network.parameters.size for model in models))
    return models[0].width


def _non_finite_row_mask(matrix: np.ndarray) -> np.ndarray:
    return ~np.isfinite(matrix).all(axis=1)
