"""Emit early stopping signals for training runs whose epochs may arrive out of order.

A late epoch can move or retract a stop. Streaming state therefore holds each run's accuracies per
epoch bucket (the ``stretch`` column), which bounds the size of every state row. A table stores the
run's stopping state after each bucket: its best epoch and the number of rows since. A micro-batch
recomputes a run only from its earliest changed bucket onward.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from neuraltable.operators.history import (
    STRETCH_KEY,
    filter_finite_rows,
    epoch_bucket,
    with_running_best,
)
from neuraltable.sources.scratch import cached
from neuraltable.streaming.runner import StreamingJob, make_idempotent_writer, start
from neuraltable.streaming.upserts import UpsertTable

_EPOCH_CHUNKS_SCHEMA = (
    "run_id string, stretch int, epochs array<struct<epoch: int, val_acc: double>>"
)
_STOPPING_STATE_SCHEMA = (
    "run_id string, stretch int, best_epoch int, best_val_acc double, rows_since int, "
    "stop struct<stopped_epoch: int, best_epoch: int, best_val_acc: double>"
)


def signal_early_stops(
    history: DataFrame, folder: str, patience: int = 5, every: str | None = None
) -> StreamingJob:
    """Maintain a stop signal, with the epoch to restore, for each run that reaches ``patience``."""
    spark = history.sparkSession
    bucket_table = UpsertTable(
        spark, f"{folder}/later_stretches", STRETCH_KEY, _EPOCH_CHUNKS_SCHEMA
    )
    state_table = UpsertTable(
        spark, f"{folder}/table", STRETCH_KEY, _STOPPING_STATE_SCHEMA
    )

    def update_stopping_states(changed_df: DataFrame, version: int) -> None:
        with cached(changed_df):
            # Skip bucket 0: it has no predecessor, so it is only needed when it changes itself.
            bucket_table.upsert(changed_df.where("stretch > 0"), version)
            first_changed_df = changed_df.groupBy("run_id").agg(
                F.min("stretch").alias("first")
            )
            with cached(
                state_table.read().join(first_changed_df, "run_id")
            ) as stored_df:
                affected_df, unchanged_df = changed_df, stored_df.where(
                    "stretch > first"
                ).select(*STRETCH_KEY)
                unchanged_df = unchanged_df.join(changed_df, STRETCH_KEY, "anti")
                if not unchanged_df.isEmpty():
                    affected_df = changed_df.union(
                        bucket_table.read().join(unchanged_df, STRETCH_KEY)
                    )
                last_state = max_by(struct(*stored_df.columns), "stretch").alias("last")
                prior_df = (
                    stored_df.where("stretch < first")
                    .groupBy("run_id")
                    .agg(last_state)
                    .select("last.*")
                )
                states_df = _compute_stopping_states(
                    affected_df, prior_df, patience
                ).join(first_changed_df, "run_id")
                state_table.upsert(
                    states_df.where("stretch >= first").drop("first"), version
                )

    def read_signals() -> DataFrame:
        stops_by_run = state_table.read().where("stop IS NOT NULL").groupBy("run_id")
        return stops_by_run.agg(F.min("stop").alias("stop")).select("run_id", "stop.*")

    epochs = collect_set(struct("epoch", "val_acc")).alias("epochs")
    buckets_df = (
        filter_finite_rows(history).groupBy("run_id", epoch_bucket()).agg(epochs)
    )
    process_batch = make_idempotent_writer(state_table.versions, update_stopping_states)
    writer = buckets_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(
        start(spark, writer, folder, every, large_state=True), read_signals
    )


def _compute_stopping_states(
    buckets_df: DataFrame, prior_df: DataFrame, patience: int
) -> DataFrame:
    """Return the stopping state after each epoch bucket and the first ``stop`` within it.

    Earlier epochs are replaced by equivalent placeholder rows built from ``prior_df``: the best
    epoch so far, followed by ``rows_since`` epochs that tie with it.
    """
    placeholder_df = prior_df.selectExpr(
        "run_id",
        "explode(sequence(best_epoch, best_epoch + rows_since))",
        "best_val_acc",
    )
    epochs_df = buckets_df.select("run_id", inline("epochs")).union(placeholder_df)
    rows_since = col("pos") - col("best.pos")
    best_cols = col("best.epoch").alias("best_epoch"), col("best.val_acc").alias(
        "best_val_acc"
    )
    state = struct(
        *best_cols, least(rows_since, lit(patience)).cast("int").alias("rows_since")
    )
    stop = struct(col("epoch").alias("stopped_epoch"), *best_cols)
    return (
        with_running_best(epochs_df)
        .groupBy("run_id", epoch_bucket())
        .agg(
            max_by(state, "pos").alias("standing"),
            F.min(when((rows_since == patience) & (rows_since > 0), stop)).alias(
                "stop"
            ),
        )
        .select(*STRETCH_KEY, "standing.*", "stop")
    )
