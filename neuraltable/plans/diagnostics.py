"""Queries that compute training diagnostics from each run's epoch history."""

from pyspark.sql import DataFrame, SparkSession

from neuraltable.jobs import diagnose
from neuraltable.operators import diagnostics, history
from neuraltable.operators.diagnostics import run_metrics
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import read_table

REPLAYED_PATIENCES = (1, 3, 5, 10)


def diagnose_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the diagnosis job and return each run's key metrics, overfitting and progress grades."""
    output = output or new_scratch_path(spark, "diagnosis")
    return diagnose.summarize_diagnosis(
        diagnose.diagnose_runs(ModelStore(spark, folder), output)["report"]
    )


def training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per run with its settings, all metrics and recommendations."""
    return diagnostics.training_report(
        _read_history(spark, folder), read_table(spark, folder, "runs")
    )


def final_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's valid epoch count and its last valid epoch with losses and accuracies."""
    summary_df = history.log_summary(
        history.filter_finite_rows(_read_history(spark, folder))
    )
    return summary_df.select("run_id", "n_epochs", *diagnostics.FINAL)


def peak_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best accuracies and losses, and the first epoch to reach each."""
    return diagnostics.peak_metrics(_read_history(spark, folder))


def plateau_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the epochs in each run where the validation loss plateaued."""
    return run_metrics(
        _read_history(spark, folder), {"plateau_epochs": diagnostics.plateau_steps()}
    )


def convergence_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's final loss variance, plateau count, stability and per-epoch gain."""
    return run_metrics(_read_history(spark, folder), diagnostics.CONVERGENCE)


def overfitting_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's train/validation gaps, overfitting onset and drop from peak accuracy."""
    return run_metrics(_read_history(spark, folder), diagnostics.OVERFITTING)


def overfitting_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's final accuracy gap and overfitting grade."""
    return overfitting_metrics(spark, folder).select(
        "run_id", "final_acc_gap", "overfitting_grade"
    )


def learning_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's accuracy gain per phase, velocity, acceleration and loss reduction."""
    return run_metrics(_read_history(spark, folder), diagnostics.DYNAMICS)


def performance_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's overall and recent consistency, and the fraction of improving epochs."""
    return run_metrics(_read_history(spark, folder), diagnostics.CONSISTENCY)


def learning_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's validation accuracy in its last five epochs against its first five, graded."""
    return run_metrics(_read_history(spark, folder), diagnostics.PROGRESS)


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered tuning recommendations for each run."""
    return diagnostics.recommendations(
        diagnostics.all_metrics(_read_history(spark, folder))
    )


def learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's loss and accuracy series in long format for plotting."""
    return history.learning_curves(_read_history(spark, folder))


def replay_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate early stopping on each run's history for several patience values."""
    return history.early_stops(
        history.filter_finite_rows(_read_history(spark, folder)), REPLAYED_PATIENCES
    )


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_history")
