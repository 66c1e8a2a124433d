"""Monitor training runs and saved models from streams whose rows may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from neuraltable.operators.bundles import latest_save_agg, valid_bundles
from neuraltable.operators.diagnostics import OVERFITTING, PEAKS
from neuraltable.operators.history import filter_finite_rows
from neuraltable.schema import METRICS
from neuraltable.settings import DEFAULT_OPTIMIZER
from neuraltable.streaming.runner import StreamingJob, deduplicate_stream
from neuraltable.streaming.upserts import start_upsert_stream


def monitor_training(
    history: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Keep each run's latest metrics, its best validation accuracy and the onset of overfitting."""
    status_df = (
        deduplicate_stream(filter_finite_rows(history), ["run_id", "epoch"])
        .groupBy("run_id")
        .agg(
            count("*").alias("n_epochs"),
            F.max("epoch").alias("last_epoch"),
            *(max_by(name, "epoch").alias(name) for name in METRICS),
            expr(PEAKS["best_val_acc"]).alias("best_val_acc"),
            expr(PEAKS["best_val_acc_epoch"]).alias("best_epoch"),
            expr(OVERFITTING["overfitting_onset_epoch"]).alias(
                "overfitting_onset_epoch"
            ),
        )
    )
    return start_upsert_stream(status_df, "run_id", folder, every, large_state=True)


def catalog_models(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain a summary of each run's latest valid bundle.

    An older save that arrives late only increments ``n_versions``. Bundles are summarized before
    the shuffle, so their weights never enter the state store.
    """
    summary_exprs = {
        "optimizer": f"coalesce(optimizer, '{DEFAULT_OPTIMIZER}')",
        "n_parameters": "aggregate(layers, 0L, (n, l) -> n + size(l.b) * (size(l.w[0]) + 1L))",
        "epochs_completed": "coalesce(array_size(training_history), 0)",
        "final_val_acc": "nanvl(get(try_element_at(training_history, -1), 3), NULL)",
    }
    catalog_df = (
        valid_bundles(files)
        .withColumns({name: expr(sql) for name, sql in summary_exprs.items()})
        .groupBy("run_id")
        .agg(
            latest_save_agg("save_id", *summary_exprs).alias("newest"),
            count("*").alias("n_versions"),
        )
        .select("run_id", "newest.*", "n_versions")
    )
    return start_upsert_stream(catalog_df, "run_id", folder, every, large_state=True)
