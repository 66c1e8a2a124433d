"""Job that compares the final metrics and learning curves of pairs of saved runs."""

from pyspark.sql import DataFrame

from neuraltable.operators.comparison import (
    compare_curves,
    compare_finals,
    requested_runs,
)
from neuraltable.operators.run_catalog import model_summary, unusable_runs
from neuraltable.schema import TABLES
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report, publish_report
from neuraltable.sources.scratch import cached
from neuraltable.sources.tables import create_local_df


def compare_models(
    store: ModelStore, pairs: DataFrame | tuple[str, str], output_folder: str
) -> Report:
    """Compare two named runs, or each pair in a table of ``pair_id``, ``run_1`` and ``run_2``.

    Writes ``summaries`` (settings and final metrics per run), ``results`` (differences and winners
    per pair), ``problems`` (runs that are missing or have no history) and ``curves`` (each pair's
    four learning curves, aligned by epoch).
    """
    run_ids = None
    if not isinstance(pairs, DataFrame):
        run_ids = pairs
        pairs = create_local_df(store.spark, [(1, *pairs)], TABLES["run_pairs"])
    runs_df = store.table("runs", run_ids)
    history_df = store.table("run_history", run_ids)
    requested_df = requested_runs(pairs).distinct()
    with cached(
        model_summary(runs_df.join(requested_df, "run_id", "semi"), history_df)
    ) as summaries_df:
        final_metrics_df = summaries_df.dropna(subset=["final_epoch"])
        tables = {
            "summaries": summaries_df,
            "results": compare_finals(pairs, final_metrics_df),
            "problems": unusable_runs(requested_df, runs_df, final_metrics_df),
            "curves": compare_curves(pairs, history_df),
        }
        return publish_report(tables, output_folder)
