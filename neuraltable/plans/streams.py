"""Queries that run a streaming job over all available input and return its result table."""

from pyspark.sql import DataFrame, SparkSession

from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.streaming.early_stopping import signal_early_stops
from neuraltable.streaming.ingest import ingest_samples
from neuraltable.streaming.runner import stream_table
from neuraltable.streaming.runs import catalog_models, monitor_training
from neuraltable.streaming.samples import evaluate_daily, fit_scaler, score_samples


def stream_ingest_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming CSV lines to samples or quarantine and return counts by file and outcome."""
    lines_df = stream_table(spark, folder, "sample_lines")
    return ingest_samples(lines_df, new_scratch_path(spark, "ingest")).final_result()


def stream_score_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming samples with the default model and return the prediction table."""
    samples_df = stream_table(spark, folder, "samples")
    model = ModelStore(spark, folder).model()
    return score_samples(
        samples_df, model, new_scratch_path(spark, "scores")
    ).final_result()


def stream_daily_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default model's daily loss, accuracy and error counts, including late data."""
    samples_df = stream_table(spark, folder, "samples")
    model = ModelStore(spark, folder).model()
    return evaluate_daily(
        samples_df, model, new_scratch_path(spark, "daily")
    ).final_result()


def stream_fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean and standard deviation over all samples received so far."""
    samples_df = stream_table(spark, folder, "samples")
    return (
        fit_scaler(samples_df, new_scratch_path(spark, "scaler"))
        .final_result()
        .drop("pos")
    )


def stream_training_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's latest metrics, best validation accuracy and onset of overfitting."""
    history_df = stream_table(spark, folder, "run_history")
    return monitor_training(
        history_df, new_scratch_path(spark, "monitor")
    ).final_result()


def stream_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs with no improvement for five epochs, each with the best epoch to restore."""
    history_df = stream_table(spark, folder, "run_history")
    return signal_early_stops(
        history_df, new_scratch_path(spark, "stops")
    ).final_result()


def stream_model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each model from the bundles received so far."""
    bundles_df = stream_table(spark, folder, "model_files")
    return catalog_models(bundles_df, new_scratch_path(spark, "catalog")).final_result()
