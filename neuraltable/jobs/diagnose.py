"""Job that reports training diagnostics and recommendations for saved runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from neuraltable.operators.diagnostics import recommendations, training_report
from neuraltable.operators.history import learning_curves
from neuraltable.operators.run_catalog import unusable_runs
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report, publish_report
from neuraltable.sources.scratch import cached
from neuraltable.sources.tables import create_local_df


def diagnose_runs(
    store: ModelStore, output_folder: str, run_ids: str | Sequence[str] | None = None
) -> Report:
    """Diagnose one, several or all runs. Missing runs or histories do not fail the job.

    Writes ``report`` (settings and metrics per run), ``recommendations`` (ordered per run) and
    ``problems`` (runs that could not be diagnosed). Also writes ``curves`` if ``run_ids`` is given.
    """
    run_ids = [run_ids] if isinstance(run_ids, str) else run_ids
    runs_df = store.table("runs", run_ids)
    history_df = store.table("run_history", run_ids)
    if run_ids is None:
        requested_df = runs_df.select("run_id").union(history_df.select("run_id"))
        curve_tables = {}
    else:
        requested_df = create_local_df(
            store.spark, [(run_id,) for run_id in run_ids], "run_id string"
        )
        curve_tables = {"curves": learning_curves(history_df)}
    with cached(training_report(history_df, runs_df)) as report_df:
        tables = {
            "report": report_df,
            "recommendations": recommendations(report_df),
            "problems": unusable_runs(requested_df, runs_df, report_df),
        }
        return publish_report(tables | curve_tables, output_folder)


def summarize_diagnosis(report_df: DataFrame) -> DataFrame:
    """Select the summary columns of a diagnosis report."""
    return report_df.selectExpr(
        "run_id",
        "architecture",
        "learning_rate",
        "n_epochs",
        "final_val_acc",
        "final_val_loss",
        "best_val_acc",
        "best_val_acc_epoch AS best_epoch",
        "loss_plateau_epochs AS plateau_epochs",
        "overfitting_grade",
        "progress_grade",
    )
