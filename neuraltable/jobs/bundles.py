"""Jobs that unpack newly saved model bundles or merge them into a model store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    struct,
    when,
)

from neuraltable.operators.bundles import (
    bundle_history,
    bundle_weights,
    latest_bundles,
    latest_and_rejected_bundles,
)
from neuraltable.operators.skew import find_hot_keys, salted_join
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report, publish_report
from neuraltable.sources.scratch import cached, staging

_SETTINGS_COLUMNS = [
    "architecture",
    "learning_rate",
    "epochs",
    "optimizer",
    "saved_at",
    "save_id",
]


def load_models(model_files_df: DataFrame, output_folder: str) -> Report:
    """Write the ``weights`` of each run's latest valid bundle, and list the ``rejected`` bundles."""
    with cached(latest_and_rejected_bundles(model_files_df, ["layers"])) as bundles_df:
        weights_df = bundle_weights(
            bundles_df.where("reason IS NULL"), ["run_id", "save_id"]
        )
        return publish_report(
            {"weights": weights_df, "rejected": _get_rejected_bundles(bundles_df)},
            output_folder,
        )


def load_histories(model_files_df: DataFrame, output_folder: str) -> Report:
    """Write the ``history`` of each run's latest bundle, and list the runs ``without_history``."""
    with cached(
        latest_bundles(model_files_df, ["save_id", "training_history"])
    ) as latest_df:
        no_history_df = latest_df.where(get("training_history", 0).isNull()).drop(
            "training_history"
        )
        history_df = bundle_history(latest_df, ["run_id", "save_id"])
        return publish_report(
            {"history": history_df, "without_history": no_history_df}, output_folder
        )


def merge_bundles(
    model_files_df: DataFrame, source: ModelStore, target: ModelStore | None = None
) -> Report:
    """Upsert valid bundles into a store, or into a copy of it at ``target``.

    Returns a post-merge summary of all ``runs`` and the ``rejected`` bundles. A bundle replaces its
    run's settings, history and weights unless the stored run is newer. Bundles have no scaler, so
    the run's existing scaler is dropped. Unchanged runs are rewritten only when copying. The merge
    is idempotent and publishes one version atomically: an interruption leaves the store unchanged.
    """
    with staging(source.spark, "merge") as stage:
        bundles_df = stage(
            latest_and_rejected_bundles(
                model_files_df, [*_SETTINGS_COLUMNS, "layers", "training_history"]
            )
        )
        upserts_df = _select_bundles_to_upsert(bundles_df, source.table("runs"))
        outcomes_df = upserts_df.select("run_id", "outcome")
        tables = _unpack_bundles(
            upserts_df if target else upserts_df.where("NOT is_stored")
        )
        if target:
            for name, retained_df in _get_retained_tables(source, outcomes_df).items():
                incoming_df = tables.get(name, retained_df.limit(0))
                tables[name] = retained_df.unionByName(
                    incoming_df, allowMissingColumns=True
                )
        tables |= {
            "outcomes": outcomes_df,
            "rejected": _get_rejected_bundles(bundles_df),
        }
        saved = (target or source).save_tables(tables, replace_all=target is not None)
    runs_df = _summarize_stored_runs(target or source, saved["outcomes"])
    return Report(saved.path, {"runs": runs_df, "rejected": saved["rejected"]})


def _get_rejected_bundles(bundles_df: DataFrame) -> DataFrame:
    return bundles_df.where("reason IS NOT NULL").select("save_id", "run_id", "reason")


def _select_bundles_to_upsert(bundles_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return valid bundles with their ``outcome``, excluding any older than the stored run."""
    version = struct("saved_at", "save_id")
    stored_version = col("stored")
    stored_df = runs_df.select("run_id", "sweep", version.alias("stored"))
    outcome = when(stored_version.isNull(), "inserted").when(
        version >= stored_version, "replaced"
    )
    return (
        bundles_df.where("reason IS NULL")
        .join(stored_df, "run_id", "left")
        .withColumns(
            {"outcome": outcome, "is_stored": version.eqNullSafe(col("stored"))}
        )
        .dropna(subset=["outcome"])
    )


def _unpack_bundles(bundles_df: DataFrame) -> dict[str, DataFrame]:
    history_df = bundle_history(bundles_df, ["run_id", "saved_at"])
    return {
        "runs": bundles_df.select("run_id", "sweep", *_SETTINGS_COLUMNS),
        "run_history": history_df.withColumnRenamed("saved_at", "logged_at"),
        "weights": bundle_weights(bundles_df, ["run_id"]),
    }


def _get_retained_tables(
    store: ModelStore, outcomes_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the store's tables without replaced runs, with history deduplicated by run and epoch."""
    history_df = store.table("run_history")
    deduped_df = history_df.dropDuplicates(["run_id", "epoch"])
    hot_keys = find_hot_keys(history_df, "run_id")
    joined_df = salted_join(
        deduped_df, outcomes_df, ["run_id"], hot_keys, spread_by="epoch", how="left"
    )
    return {
        "run_history": joined_df.where("outcome IS NULL").drop("outcome"),
        **{
            name: store.table(name).join(outcomes_df, "run_id", "anti")
            for name in ("runs", "weights", "scalers")
        },
    }


def _summarize_stored_runs(store: ModelStore, outcomes_df: DataFrame) -> DataFrame:
    report_df = store.table("runs").join(outcomes_df, "run_id", "left")
    for table_name, column, count_expr in (
        ("run_history", "history_rows", count_distinct("epoch")),
        ("weights", "weight_rows", count("*")),
    ):
        counts_df = (
            store.table(table_name).groupBy("run_id").agg(count_expr.alias(column))
        )
        report_df = report_df.join(counts_df, "run_id", "left").fillna(0, [column])
    return report_df.select(
        "run_id",
        coalesce("outcome", lit("kept")).alias("outcome"),
        when(col("outcome").isNotNull(), col("save_id")).alias("save_id"),
        "optimizer",
        "learning_rate",
        "history_rows",
        "weight_rows",
    )
