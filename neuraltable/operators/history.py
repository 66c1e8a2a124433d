"""Clean and order the epochs logged by training runs.

A log can contain duplicate rows, missing epochs and non-finite metrics, and run lengths can be
heavily skewed. Rows are deduplicated within each task first. No window partition holds more than
``STRETCH_EPOCHS`` epochs: longer runs are split into buckets of that many epoch numbers (the
``stretch`` column), which are sorted in parallel. Only buckets of long runs get a summary row,
which propagates row counts and lag values across bucket boundaries without an extra shuffle of the
full history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from neuraltable.functions.numbers import all_finite, finite_or_null, is_finite
from neuraltable.operators.skew import broadcast_if_small, join_group_table
from neuraltable.schema import METRICS
from neuraltable.sources.scratch import checkpointed

STRETCH_EPOCHS = 4096

STRETCH_KEY = ["run_id", "stretch"]

_BYTES_PER_RUN = 256
_RUN = "PARTITION BY run_id"
_STRETCH = "PARTITION BY run_id, stretch"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def epoch_bucket() -> Column:
    """Return the bucket index of a row's epoch as the ``stretch`` column."""
    # Must be non-nullable, or a join would add a null filter to one side and prevent shuffle reuse.
    return expr(f"coalesce(int(epoch div {STRETCH_EPOCHS}), 0)").alias("stretch")


def filter_finite_rows(history: DataFrame) -> DataFrame:
    """Return the rows whose four metrics are all finite, without deduplicating."""
    return history.where(all_finite(METRICS)).select("run_id", "epoch", *METRICS)


def ordered_epochs(history: DataFrame) -> DataFrame:
    """Deduplicate the rows with finite metrics and number them consecutively within each run.

    Adds ``pos`` (1-based), the run's length ``n``, ``prev_val_acc`` and ``prev_val_loss``.
    """

    def add_window_columns(df: DataFrame, partition_by: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"bigint(row_number() OVER ({partition_by} ORDER BY epoch)) AS pos",
            f"count(*) OVER ({partition_by} ORDER BY epoch {_ALL_ROWS}) AS n",
            f"lag(val_acc) OVER ({partition_by} ORDER BY epoch) AS prev_val_acc",
            f"lag(val_loss) OVER ({partition_by} ORDER BY epoch) AS prev_val_loss",
        )

    valid_df = filter_finite_rows(history)
    if not _has_long_runs(history):
        return add_window_columns(valid_df.distinct(), _RUN)
    buckets = _deduplicate_and_bucket(_filter_long_runs(valid_df)).groupBy(*STRETCH_KEY)
    buckets = buckets.agg(
        count("*").alias("size"),
        max_by("val_acc", "epoch").alias("last_acc"),
        max_by("val_loss", "epoch").alias("last_loss"),
    )
    offsets_df = buckets.selectExpr(
        *STRETCH_KEY,
        f"sum(size) OVER ({_RUN} ORDER BY stretch) - size AS rows_before",
        f"sum(size) OVER ({_RUN} ORDER BY stretch {_ALL_ROWS}) AS run_rows",
        f"lag(last_acc) OVER ({_RUN} ORDER BY stretch) AS acc_before",
        f"lag(last_loss) OVER ({_RUN} ORDER BY stretch) AS loss_before",
    )
    adjustments = {
        "pos": col("rows_before") + col("pos"),
        "n": coalesce("run_rows", "n"),
        "prev_val_acc": coalesce("prev_val_acc", "acc_before"),
        "prev_val_loss": coalesce("prev_val_loss", "loss_before"),
    }
    return _apply_bucket_offsets(
        add_window_columns(_deduplicate_and_bucket(valid_df), _STRETCH),
        offsets_df,
        adjustments,
    )


def with_running_best(accuracies: DataFrame) -> DataFrame:
    """Deduplicate ``(run_id, epoch, val_acc)`` and add ``pos`` and the running best per run.

    ``best`` holds the ``pos``, ``epoch`` and ``val_acc`` of the earliest row with the highest
    accuracy so far.
    """

    def add_window_columns(df: DataFrame, partition_by: str) -> DataFrame:
        pos_expr = f"bigint(row_number() OVER ({partition_by} ORDER BY epoch)) AS pos"
        # Negated accuracy is the first struct field, so min() selects the highest accuracy.
        best_expr = f"min(struct(-val_acc, pos, epoch, val_acc)) OVER ({partition_by} ORDER BY epoch) AS best"
        return df.selectExpr("*", pos_expr).selectExpr("*", best_expr)

    epochs_df = accuracies.select("run_id", "epoch", "val_acc")
    if not _has_long_runs(accuracies):
        return add_window_columns(epochs_df.distinct(), _RUN)
    prior_buckets = (
        f"{_RUN} ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    best_in_run = col("best").withField("pos", col("rows_before") + col("best.pos"))
    offsets_df = (
        add_window_columns(
            _deduplicate_and_bucket(_filter_long_runs(epochs_df)), _STRETCH
        )
        .groupBy(*STRETCH_KEY)
        .agg(count("*").alias("size"), F.min("best").alias("best"))
        .selectExpr(
            "*", f"coalesce(sum(size) OVER ({prior_buckets}), 0) AS rows_before"
        )
        .withColumn("best", best_in_run)
        .selectExpr(
            *STRETCH_KEY,
            "rows_before",
            f"min(best) OVER ({prior_buckets}) AS best_before",
        )
    )
    adjustments = {
        "pos": col("rows_before") + col("pos"),
        "best": least("best_before", best_in_run),
    }
    return _apply_bucket_offsets(
        add_window_columns(_deduplicate_and_bucket(epochs_df), _STRETCH),
        offsets_df,
        adjustments,
    )


def early_stops(accuracies: DataFrame, patience_values: Sequence[int]) -> DataFrame:
    """Simulate early stopping, returning the stopping and retained epochs per run and patience.

    A run stops at the first row that is ``patience`` rows past the running best, and retains that
    best epoch. A run that never stops retains its last epoch. Patience 0 disables early stopping.
    """
    rows_since_best = nullif(col("pos") - col("best.pos"), lit(0))
    stop_exprs = (
        struct(
            lit(patience).alias("patience"),
            F.min(
                when(rows_since_best == patience, struct("pos", "epoch", "best"))
            ).alias("stop"),
        )
        for patience in patience_values
    )
    return (
        with_running_best(accuracies)
        .groupBy("run_id")
        .agg(
            F.max(struct("pos", "epoch", "val_acc")).alias("last"),
            array(*stop_exprs).alias("all"),
        )
        .select("run_id", "last", inline("all"))
        .selectExpr(
            "run_id",
            "patience",
            "stop.epoch AS stopped_epoch",
            "coalesce(stop.pos - 1, last.pos) AS kept_rows",
            "coalesce(stop.best.epoch, last.epoch) AS kept_epoch",
            "coalesce(stop.best.val_acc, last.val_acc) AS kept_val_acc",
        )
    )


def final_rows(history: DataFrame) -> DataFrame:
    """Return ``final_epoch`` and the four ``final_`` metrics of each run's last all-finite row."""
    final_metrics = (max_by(name, "epoch").alias(f"final_{name}") for name in METRICS)
    return (
        filter_finite_rows(history)
        .groupBy("run_id")
        .agg(F.max("epoch").alias("final_epoch"), *final_metrics)
    )


def log_summary(history: DataFrame) -> DataFrame:
    """Count the distinct, duplicate, missing and invalid epochs of each run.

    The result also includes the ``final_rows`` columns.
    """
    epochs_df = history.groupBy("run_id", "epoch").agg(
        count("*").alias("copies"), *(F.max(name).alias(name) for name in METRICS)
    )
    valid_epoch = when(all_finite(METRICS), col("epoch"))
    return epochs_df.groupBy("run_id").agg(
        count("*").alias("n_epochs"),
        (F.sum("copies") - count("*")).alias("n_repeats"),
        (F.max("epoch") - count("*")).alias("n_missing"),
        (count("*") - count(valid_epoch)).alias("n_bad"),
        F.max(valid_epoch).alias("final_epoch"),
        *(max_by(name, valid_epoch).alias(f"final_{name}") for name in METRICS),
    )


def nullify_non_finite_metrics(history: DataFrame) -> DataFrame:
    """Replace non-finite metric values with null, keeping all rows including duplicates."""
    metrics = (finite_or_null(col(name)).alias(name) for name in METRICS)
    return history.select("run_id", "epoch", *metrics)


def learning_curves(history: DataFrame) -> DataFrame:
    """Unpivot each logged epoch into four rows of ``split``, ``metric`` and ``metric_value``."""
    return (
        nullify_non_finite_metrics(history)
        .dropDuplicates(["run_id", "epoch"])
        .selectExpr(
            "run_id",
            "epoch",
            """stack(
                4,
                'train', 'loss', train_loss,
                'train', 'accuracy', train_acc,
                'val', 'loss', val_loss,
                'val', 'accuracy', val_acc
            ) AS (split, metric, metric_value)""",
        )
    )


def validation_accuracies(history: DataFrame) -> DataFrame:
    """Return each epoch's finite ``val_acc``, deduplicated, regardless of its other metrics."""
    return (
        history.where(is_finite("val_acc"))
        .select("run_id", "epoch", "val_acc")
        .distinct()
    )


def _has_long_runs(history: DataFrame) -> bool:
    """Check whether any run extends past its first bucket. Parquet statistics prune the scan."""
    return not history.where(f"epoch >= {STRETCH_EPOCHS}").isEmpty()


def _filter_long_runs(df: DataFrame) -> DataFrame:
    long_runs_df = (
        df.where(f"epoch >= {STRETCH_EPOCHS}")
        .groupBy("run_id")
        .agg(count("*").alias("n"))
    )
    return join_group_table(
        df, checkpointed(long_runs_df), "run_id", "epoch", _BYTES_PER_RUN
    )


def _deduplicate_and_bucket(df: DataFrame) -> DataFrame:
    return df.distinct().select("*", epoch_bucket())


def _apply_bucket_offsets(
    bucketed_df: DataFrame, offsets_df: DataFrame, adjustments: dict[str, Column]
) -> DataFrame:
    """Convert per-bucket window results to run-level values using each bucket's offsets."""
    lookup_df = broadcast_if_small(checkpointed(offsets_df), _BYTES_PER_RUN)
    joined_df = bucketed_df.join(lookup_df, STRETCH_KEY, "left").fillna(
        0, ["rows_before"]
    )
    return joined_df.withColumns(adjustments).drop(*offsets_df.columns[1:])
