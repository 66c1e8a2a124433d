"""Queries that maintain, summarize and compare the saved runs."""

from pyspark.sql import DataFrame, SparkSession

from neuraltable.jobs import bundles, compare
from neuraltable.operators import comparison, run_catalog
from neuraltable.operators.bundles import rejected_bundles
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import read_table


def save_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert new bundles into a copy of the model store and return each run's merge outcome."""
    bundles_df = read_table(spark, folder, "model_files")
    target_store = ModelStore(spark, output or new_scratch_path(spark, "models"))
    return bundles.merge_bundles(bundles_df, ModelStore(spark, folder), target_store)[
        "runs"
    ]


def load_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the weights from each run's latest valid bundle, one row per weight."""
    bundles_df = read_table(spark, folder, "model_files")
    return bundles.load_models(bundles_df, output or new_scratch_path(spark, "loaded"))[
        "weights"
    ]


def rejected_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid bundles, each with its first validation failure."""
    return rejected_bundles(read_table(spark, folder, "model_files"))


def load_histories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the training history from each run's latest bundle, one row per epoch."""
    bundles_df = read_table(spark, folder, "model_files")
    return bundles.load_histories(
        bundles_df, output or new_scratch_path(spark, "loaded")
    )["history"]


def compare_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the comparison job and return final metric differences and winners for each run pair."""
    pairs_df = read_table(spark, folder, "run_pairs")
    output = output or new_scratch_path(spark, "compared")
    return compare.compare_models(ModelStore(spark, folder), pairs_df, output)[
        "results"
    ]


def compare_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four learning curves for each run pair, aligned by epoch."""
    pairs_df, history_df = (
        read_table(spark, folder, name) for name in ("run_pairs", "run_history")
    )
    return comparison.compare_curves(pairs_df, history_df)


def compare_optimizers(spark: SparkSession, folder: str) -> DataFrame:
    """Per sweep, how Nesterov runs fare against descent runs with the same other settings."""
    return comparison.compare_optimizers(*_read_runs_and_history(spark, folder))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved run's settings, completed epoch count and final metrics."""
    return run_catalog.model_summary(*_read_runs_and_history(spark, folder))


def best_runs_per_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three runs per sweep, ranked by final validation metrics."""
    return run_catalog.best_runs_per_sweep(*_read_runs_and_history(spark, folder))


def config_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate final metrics by optimizer, learning rate and architecture."""
    return run_catalog.config_summary(*_read_runs_and_history(spark, folder))


def audit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each run as unsaved, missing history, damaged, ended early or complete."""
    return run_catalog.audit_runs(*_read_runs_and_history(spark, folder))


def approx_curve_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each optimizer's typical curve: approximate percentiles of validation accuracy by epoch."""
    return run_catalog.approx_curve_bands(*_read_runs_and_history(spark, folder))


def _read_runs_and_history(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "runs"), read_table(spark, folder, "run_history")
