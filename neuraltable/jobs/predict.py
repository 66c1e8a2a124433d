"""Jobs that score new samples with saved models and write prediction reports and metrics."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from neuraltable.errors import MissingInputError
from neuraltable.functions.columns import typed_literal
from neuraltable.model import Model, batch_models
from neuraltable.operators.attribution import explain
from neuraltable.operators.evaluation import (
    accuracy,
    confusion_cells,
    confusion_counts,
    evaluate,
    mean_binary_loss,
    prediction_counts,
)
from neuraltable.operators.prepare import (
    check_preview_size,
    coerce_numeric,
    encode_labels,
    head,
    select_features,
    scorable_rows,
    with_integer_id,
)
from neuraltable.operators.scaling import fit_scaler
from neuraltable.operators.scoring import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    prediction_report,
    report_as_scored,
    score,
    score_self_scaled,
    score_with_models,
)
from neuraltable.schema import FEATURES
from neuraltable.sources.csv_files import read_written, write_csv
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report, publish_report
from neuraltable.sources.sample_files import read_sample_rows
from neuraltable.sources.scratch import cached
from neuraltable.sources.tables import (
    create_local_df,
    map_concurrently,
    table_path,
    write_tables,
)
from neuraltable.sources.versions import Versions

log = logging.getLogger(__name__)

# Source of the standardization statistics: the model's saved scaler or the data being scored.
SAVED, OWN = SCALINGS = ("saved", "own")

PREVIEW_ROWS = 10
CSV_REPORT = "predictions.csv"

_RUN_REPORT_SCHEMA = (
    f"run_id string, scaling string, save_id bigint, row_id bigint, {REPORT_SCHEMA}"
)


@dataclass(frozen=True)
class PredictionResult(Report):
    """One model's prediction tables and the ``scaling`` mode used to produce them."""

    scaling: str


def predict_dataset(
    store: ModelStore,
    model_name: str,
    data_path: str,
    output_folder: str,
    preview_size: int | None = None,
    scaling: str | None = None,
) -> PredictionResult:
    """Score a sample file, and write the report as ``predictions.csv`` next to five tables.

    These are the ``report`` with line ids, its ``preview``, the ``counts`` per predicted class, the
    ``metrics`` and the ``confusion`` cells. Unless ``scaling`` says otherwise, the saved scaler is
    used if there is one, and else the data's own statistics.

    Lines with too many fields are skipped. Any other line that can't be scored stays in the report
    without a prediction, and enters neither the metrics nor the statistics.
    """
    if scaling not in (None, *SCALINGS):
        raise ValueError(f"Unknown scaling {scaling!r}; choose from {SCALINGS}")
    spark = store.spark
    network, scaler = store.network_and_scaler(
        model_name, needs_scaler=scaling == SAVED
    )
    if scaler is None and scaling is None:
        log.info(
            "%s has no saved scaler, so the data is scaled by its own statistics",
            model_name,
        )
    scaling, features = (
        (scaling or SAVED, scaler.features) if scaler else (OWN, FEATURES)
    )
    df = coerce_numeric(
        encode_labels(with_integer_id(read_sample_rows(spark, data_path)))
    )
    df = select_features(df, features).drop("file_name", "n_fields")
    with Versions(spark, output_folder).publish() as version_path:
        with cached(df):
            check_preview_size(df, preview_size)
            if scaling == OWN:
                scored_df = score_self_scaled(df, network, features)
            else:
                scored_df = score(df, Model(network, scaler))
            tables = write_tables(
                {"report": prediction_report(scored_df, "line_id")}, version_path
            )
        csv_df = (
            tables["report"].sortWithinPartitions("line_id").select(*REPORT_COLUMNS)
        )
        writers = [
            lambda: write_tables(
                _build_summaries(tables["report"], preview_size), version_path
            ),
            lambda: write_csv(csv_df, f"{version_path}/{CSV_REPORT}"),
        ]
        tables |= map_concurrently(spark, lambda write: write(), writers)[0]
    log.info("Wrote %s, %s to %s", CSV_REPORT, ", ".join(tables), version_path)
    return PredictionResult(version_path, tables, scaling)


def predict_with_runs(
    store: ModelStore,
    run_ids: Sequence[str] | None,
    samples_df: DataFrame,
    output_folder: str,
) -> Report:
    """Score the scorable samples with the given runs (all runs if None) and write three tables.

    The tables are ``predictions`` (one row per run and sample), ``quality`` (loss, accuracy and
    confusion matrix per run) and ``problems`` (stored or requested runs without weights). Runs with
    no saved scaler fall back to the samples' statistics; the ``scaling`` column records the mode.
    """
    spark = store.spark
    scorable_df = scorable_rows(samples_df)
    scaling_by_run = {}
    get_fallback_scaler = cache(lambda: fit_scaler(scorable_df))

    def iter_models() -> Iterator[tuple[str, Model]]:
        for run_id, network, scaler in store.each_network(run_ids):
            scaling_by_run[run_id] = SAVED if scaler else OWN
            yield run_id, Model(network, scaler or get_fallback_scaler())

    with Versions(spark, output_folder).publish() as version_path:
        path = table_path(version_path, "predictions")
        for model_batch in batch_models(iter_models()):
            save_ids = dict(
                store.table("runs", list(model_batch))
                .select("run_id", "save_id")
                .collect()
            )
            metadata = {
                run: {"scaling": scaling_by_run[run], "save_id": save_ids.get(run)}
                for run in model_batch
            }
            metadata_map = typed_literal(
                metadata, "map<string, struct<scaling: string, save_id: bigint>>"
            )
            input_df = select_features(
                scorable_df, next(iter(model_batch.values())).scaler.features
            )
            scored_df = score_with_models(input_df, model_batch).withColumn(
                "origin", metadata_map[col("run_id")]
            )
            prediction_report(scored_df, "run_id", "origin.*", "row_id").write.parquet(
                path, "append"
            )
        if not scaling_by_run:
            raise MissingInputError(
                f"{store.folder} holds the weights of none of these runs"
            )
        predictions_df = spark.read.schema(_RUN_REPORT_SCHEMA).parquet(path)
        metric_exprs = (
            mean_binary_loss().alias("loss"),
            accuracy(),
            *confusion_cells(),
        )
        tables = {
            "quality": report_as_scored(predictions_df)
            .groupBy("run_id", "scaling")
            .agg(*metric_exprs),
            "problems": _find_runs_without_weights(store, run_ids or ()),
        }
        tables = {"predictions": predictions_df, **write_tables(tables, version_path)}
    log.info("Wrote %s to %s", ", ".join(tables), version_path)
    return Report(version_path, tables)


def explain_dataset(
    store: ModelStore, model_name: str, data_path: str, output_folder: str
) -> Report:
    """Write a sample file's feature attributions for the malignant probability as ``explanations``."""
    model = store.model(model_name)
    df = coerce_numeric(with_integer_id(read_sample_rows(store.spark, data_path)))
    df = select_features(df.drop("file_name", "n_fields"), model.scaler.features)
    return publish_report(
        {"explanations": explain(df, model).drop("features")}, output_folder
    )


def write_predictions(report_df: DataFrame, folder: str) -> str:
    """Write the six report columns as CSV, replacing any previous report, and return the path."""
    with Versions(report_df.sparkSession, folder).publish() as version_path:
        write_csv(report_df.select(*REPORT_COLUMNS), f"{version_path}/{CSV_REPORT}")
    return f"{version_path}/{CSV_REPORT}"


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV prediction report, keeping empty labels distinct from nulls."""
    return read_written(spark, path, REPORT_SCHEMA)


def _build_summaries(
    report_df: DataFrame, preview_size: int | None
) -> dict[str, DataFrame]:
    scored_df = report_as_scored(report_df)
    return {
        "preview": head(report_df, "line_id", default=preview_size or PREVIEW_ROWS),
        "counts": prediction_counts(scored_df),
        "metrics": evaluate(scored_df.dropna(subset=["Predicted"])),
        "confusion": confusion_counts(scored_df).coalesce(1),
    }


def _find_runs_without_weights(store: ModelStore, run_ids: Sequence[str]) -> DataFrame:
    requested_df = create_local_df(
        store.spark, [(run_id,) for run_id in run_ids], "run_id string"
    )
    all_runs_df = store.table("runs").select("run_id").union(requested_df)
    no_weights_df = all_runs_df.subtract(
        store.table("weights").select("run_id").distinct()
    )
    return no_weights_df.withColumn("problem", lit("no_weights"))
