"""Reports over all saved runs, combining run settings with training history metrics.

Histories are aggregated to one row per run before being joined to the settings, so a long run
can't skew these joins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    row_number,
    when,
)

from neuraltable.operators.diagnostics import OVERFITTING_GAP
from neuraltable.operators.history import final_rows, log_summary, validation_accuracies
from neuraltable.operators.skew import find_hot_keys, salted_join
from neuraltable.schema import METRICS
from neuraltable.settings import DEFAULT_LEARNING_RATE, DEFAULT_OPTIMIZER


def with_default_settings(runs: DataFrame) -> DataFrame:
    """Fill null optimizer and learning rate values with their defaults."""
    return runs.fillna(
        {"optimizer": DEFAULT_OPTIMIZER, "learning_rate": DEFAULT_LEARNING_RATE}
    )


def architecture_text() -> Column:
    """Format the hidden layer sizes as a space-separated string, such as ``24 24``."""
    return array_join(col("architecture").cast("array<string>"), " ")


def model_summary(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Return each saved run's settings, completed epoch count and final metrics."""
    return (
        with_default_settings(runs)
        .join(log_summary(history), "run_id", "left")
        .select(
            "run_id",
            "optimizer",
            "learning_rate",
            architecture_text().alias("architecture"),
            coalesce("n_epochs", lit(0)).alias("epochs_completed"),
            "final_epoch",
            *(f"final_{name}" for name in METRICS),
        )
    )


def audit_runs(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Return log data quality counts and a ``status`` for every saved or logged run."""
    count_cols = ["n_epochs", "n_repeats", "n_missing", "n_bad"]
    status = (
        when(col("saved").isNull(), "unsaved")
        .when(col("n_epochs") == 0, "no_history")
        .when((col("n_missing") > 0) | (col("n_bad") > 0), "damaged")
        .when(col("n_epochs") < col("epochs"), "ended_early")
        .otherwise("complete")
    )
    return (
        runs.select("run_id", "epochs", lit(True).alias("saved"))
        .join(log_summary(history), "run_id", "full")
        .fillna(0, count_cols)
        .select("run_id", *count_cols, status.alias("status"))
    )


def unusable_runs(
    requested_ids: DataFrame, runs: DataFrame, final_metrics: DataFrame
) -> DataFrame:
    """Return the requested ``run_id``s with a ``problem``: ``not_saved``, or else ``no_history``.

    ``final_metrics`` holds the ``final_epoch`` of each run that has a valid one.
    """
    problem = when(col("saved_at").isNull(), "not_saved").when(
        col("final_epoch").isNull(), "no_history"
    )
    return (
        requested_ids.distinct()
        .join(runs, "run_id", "left")
        .join(final_metrics.select("run_id", "final_epoch"), "run_id", "left")
        .select("run_id", problem.alias("problem"))
        .dropna(subset=["problem"])
    )


def best_runs_per_sweep(
    runs: DataFrame, history: DataFrame, top_n: int = 3
) -> DataFrame:
    """Each sweep's best runs by final validation accuracy, then loss, then name.

    Spark applies the rank limit in every task before the shuffle, so no sweep is gathered whole.
    """
    window = Window.partitionBy("sweep").orderBy(
        desc("final_val_acc"), "final_val_loss", "run_id"
    )
    return (
        runs.where(col("sweep").isNotNull())
        .join(final_rows(history), "run_id")
        .withColumn("place", row_number().over(window))
        .where(col("place") <= top_n)
        .select(
            "sweep", "place", "run_id", "final_epoch", "final_val_acc", "final_val_loss"
        )
    )


def config_summary(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate final metrics and overfit counts by optimizer, learning rate and architecture."""
    architecture = coalesce(architecture_text(), lit("Unknown")).alias("architecture")
    accuracy_gap = col("final_train_acc") - col("final_val_acc")
    return (
        with_default_settings(runs)
        .join(final_rows(history), "run_id", "left")
        .groupBy("optimizer", "learning_rate", architecture)
        .agg(
            count("*").alias("n_runs"),
            count("final_epoch").alias("n_measured"),
            avg("final_val_acc").alias("mean_val_acc"),
            F.max("final_val_acc").alias("best_val_acc"),
            avg("final_val_loss").alias("mean_val_loss"),
            count_if(accuracy_gap > OVERFITTING_GAP).alias("n_overfit"),
        )
    )


def approx_curve_bands(
    runs: DataFrame,
    history: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    min_runs: int = 5,
    relative_error: float = 0.002,
) -> DataFrame:
    """Percentiles of validation accuracy per optimizer and epoch, from mergeable sketches.

    An epoch that fewer than ``min_runs`` saved runs have logged has no band.
    """
    accuracy_df = salted_join(
        validation_accuracies(history),
        with_default_settings(runs).select("run_id", "optimizer"),
        on=["run_id"],
        hot=find_hot_keys(history, "run_id"),
        spread_by="epoch",
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("val_acc", quantiles, math.ceil(1 / relative_error))
    band_cols = (
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    )
    return (
        accuracy_df.groupBy("optimizer", "epoch")
        .agg(count("*").alias("n"), *band_cols)
        .where(col("n") >= min_runs)
    )
