"""Queries that inspect the default model's activations and connections on the sample data."""

from pyspark.sql import DataFrame, SparkSession

from neuraltable.functions.labels import class_code
from neuraltable.model import Model
from neuraltable.operators import inspection
from neuraltable.operators.prepare import filter_labels, scorable_rows
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.tables import read_table


def layer_activations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every neuron's pre-activation and activation per scorable sample and layer."""
    return inspection.layer_activations(
        *_load_rows_and_model(spark, folder), keep=["row_id"]
    )


def active_neurons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active neurons per scorable sample and layer."""
    return inspection.active_neurons(
        *_load_rows_and_model(spark, folder), keep=["row_id"]
    )


def strongest_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strongest active connection into each layer per scorable sample."""
    return inspection.strongest_edges(
        *_load_rows_and_model(spark, folder), keep=["row_id"]
    )


def edge_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each connection's activation count and mean strength over all scorable samples."""
    return inspection.edge_strength(*_load_rows_and_model(spark, folder))


def neuron_activity_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each neuron's activation count and activation statistics per diagnosis."""
    samples_df, model = _load_rows_and_model(spark, folder)
    activity_df = inspection.neuron_activity(filter_labels(samples_df), model)
    return activity_df.select(class_code("label").alias("diagnosis"), "*").drop("label")


def _load_rows_and_model(spark: SparkSession, folder: str) -> tuple[DataFrame, Model]:
    model = ModelStore(spark, folder).model()
    return (
        scorable_rows(read_table(spark, folder, "samples"), model.scaler.features),
        model,
    )
