"""Score rows with trained models. With a saved scaler this is one pass without a shuffle."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode, when
from pyspark.sql.types import StructType

from neuraltable.functions.arrow import to_lists, to_matrix
from neuraltable.functions.columns import name_at
from neuraltable.functions.labels import class_index, class_name, argmax_class
from neuraltable.functions.network import (
    class_probabilities,
    class_probabilities_per_model,
    class_probabilities_with_scaling,
)
from neuraltable.functions.numbers import is_finite_vector
from neuraltable.model import Model, Network
from neuraltable.operators.scaling import fit_scaler
from neuraltable.operators.skew import find_hot_keys, join_group_table, salt_tables
from neuraltable.schema import BENIGN, FEATURES, MALIGNANT

# The columns of a prediction report file.
REPORT_COLUMNS = (
    "ID",
    "Actual",
    "Predicted",
    "Benign_Prob",
    "Malignant_Prob",
    "Result",
)
REPORT_SCHEMA = (
    "ID bigint, Actual string, Predicted string, Benign_Prob double, Malignant_Prob double, "
    "Result string"
)


def probability_of(class_index: int) -> Column:
    """Return a scored row's predicted probability for the given class."""
    return col("probabilities")[class_index]


def is_correct() -> Column:
    """Return whether the prediction matches the label, or false if either is null."""
    return (col("predicted_label") == col("label")).eqNullSafe(True)


def verdict() -> Column:
    """Map ``is_correct`` to the report values ``Correct`` and ``Wrong``."""
    return when(is_correct(), "Correct").otherwise("Wrong")


def with_prediction(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add ``probabilities`` and ``predicted_label``, the class with the highest probability."""
    return df.withColumn("probabilities", probabilities).withColumn(
        "predicted_label", argmax_class("probabilities")
    )


def score(df: DataFrame, model: Model) -> DataFrame:
    """Score rows using the model's own scaler. Rows with a non-finite feature get nulls."""
    return with_prediction(df, class_probabilities(model))


def score_self_scaled(
    df: DataFrame, network: Network, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score rows using a scaler fitted on the input rows whose features are all finite."""
    scaler = fit_scaler(df.where(is_finite_vector("features")), features)
    return score(df, Model(network, scaler))


def score_group_scaled(
    df: DataFrame, network: Network, scalers: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Score each row using its group's scaler from a materialized ``scaling.group_scalers`` table.

    Rows with no matching scaler are dropped. ``key`` identifies rows and is used to salt skewed
    groups across multiple tasks.
    """
    joined_df = join_group_table(
        df, scalers, group_col, key, bytes_per_group=16 * network.sizes[0] + 64
    )
    scored_df = with_prediction(
        joined_df, class_probabilities_with_scaling(network, "mean", "std")
    )
    return scored_df.drop("mean", "std")


def score_with_group_models(
    df: DataFrame,
    models: DataFrame,
    group_sizes: DataFrame,
    group_col: str,
    key: str,
    model_cols: Sequence[str],
) -> DataFrame:
    """Score each row using its group's model: ``layers`` (in bundle format), ``mean`` and ``std``.

    Returns ``key``, ``group_col``, ``model_cols`` and the prediction, which is null if ``layers``
    is null. Models are cogrouped with their rows to avoid copying a model onto every row.
    ``group_sizes`` holds each group's row count ``n``, used to salt large groups to fit in a task.
    """
    fields = [*df.select(key, group_col).schema, *models.select(*model_cols).schema]
    schema = StructType([*fields, *StructType.fromDDL("probabilities array<double>")])

    def apply_model(group_rows: pa.Table, model_table: pa.Table) -> pa.Table:
        (params,) = model_table.select(["layers", "mean", "std"]).to_pylist()
        probabilities = pa.nulls(len(group_rows), pa.list_(pa.float64()))
        if params["layers"]:
            model = Model.unscaled(Network.of_layers(params["layers"]))
            z_scores = (
                to_matrix(group_rows["features"], model.width) - params["mean"]
            ) / params["std"]
            probabilities = to_lists(model.probabilities(z_scores))
        metadata = model_table.select(model_cols).take(np.zeros(len(group_rows), int))
        return pa.table(
            [group_rows[key], group_rows[group_col], *metadata.columns, probabilities],
            schema.names,
        )

    input_df = df.select(key, group_col, "features")
    salted_df, replicated_models = salt_tables(
        input_df,
        models,
        group_col,
        find_hot_keys(group_sizes, group_col, "n"),
        spread_by=key,
    )
    cogrouped = salted_df.groupBy(group_col, "salt").cogroup(
        replicated_models.groupBy(group_col, "salt")
    )
    return with_prediction(
        cogrouped.applyInArrow(apply_model, schema), col("probabilities")
    )


def score_with_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one prediction per scorable row and model (``run_id``), computed in a single pass."""
    model_outputs = posexplode(class_probabilities_per_model(list(models.values())))
    exploded_df = df.select("*", model_outputs.alias("model", "probabilities"))
    scored_df = exploded_df.withColumn("run_id", name_at(list(models), "model")).drop(
        "model"
    )
    return with_prediction(scored_df, col("probabilities"))


def with_named_outputs(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted_class``, ``benign_probability`` and ``malignant_probability``."""
    return scored_df.withColumns(
        {
            "predicted_class": class_name("predicted_label"),
            "benign_probability": probability_of(BENIGN),
            "malignant_probability": probability_of(MALIGNANT),
        }
    )


def prediction_report(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a prediction report with ``extra_cols`` followed by ``REPORT_COLUMNS``."""
    exprs = (
        col("id"),
        col("diagnosis"),
        class_name("predicted_label"),
        probability_of(BENIGN),
        probability_of(MALIGNANT),
        verdict(),
    )
    return scored_df.select(
        *extra_cols, *(expr.alias(name) for name, expr in zip(REPORT_COLUMNS, exprs))
    )


def report_as_scored(report_df: DataFrame) -> DataFrame:
    """Add the columns that the evaluation operators expect to a prediction report."""
    labelled_df = report_df.withColumn("label", class_index(col("Actual")))
    return with_prediction(labelled_df, array("Benign_Prob", "Malignant_Prob"))
