"""Scheduled retraining job that scores each month with a model trained on all earlier months."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, year

from neuraltable.functions.columns import rows_digest
from neuraltable.functions.labels import class_name
from neuraltable.functions.network import class_probabilities_for_selected_model
from neuraltable.model import Model, Network, batch_by_parameter_count
from neuraltable.operators.evaluation import accuracy, confusion_cells, mean_binary_loss
from neuraltable.operators.prepare import scorable_rows
from neuraltable.operators.scoring import probability_of, with_prediction
from neuraltable.operators.training import train_runs
from neuraltable.operators.training_set import MAX_PARTS, training_set
from neuraltable.run import Run
from neuraltable.schema import FEATURES, MALIGNANT
from neuraltable.settings import Settings
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report
from neuraltable.sources.tables import create_local_df, table_path, write_tables
from neuraltable.sources.versions import Versions

log = logging.getLogger(__name__)

DEFAULT_SERIES = "monthly"


@dataclass(frozen=True)
class _MonthPlan:
    """Training plan for a month that has data. ``number`` counts months since year 0."""

    number: int
    run_id: str
    train_months: tuple[int, ...]
    n_train: int
    trained_on: str


def retrain_monthly(
    store: ModelStore,
    samples: DataFrame,
    output_folder: str,
    settings: Settings = Settings(),
    series: str = DEFAULT_SERIES,
    start: Network | None = None,
) -> Report:
    """Train, save and apply a model for each calendar month of ``received_at``.

    Each model, such as ``monthly-2025-03``, is trained from scratch on the labelled rows of all
    earlier months. It is saved with a digest of those rows, the settings and the initial weights,
    and is retrained only if the digest changes. All pending months share one data pass per epoch.

    Writes ``predictions`` for all scorable rows, ``metrics`` for each scored month, and ``months``
    with a ``status`` of ``trained``, ``unchanged`` or ``no_training_rows``. Rows in a
    ``no_training_rows`` month get no prediction.
    """
    spark = store.spark
    month_index = 12 * year("received_at") + F.month("received_at") - 1
    rows = scorable_rows(samples).withColumn("part", month_index)
    config_bytes = repr(settings).encode() + (
        start.parameters.tobytes() if start else b""
    )
    months = _plan_months(rows, series, config_bytes)
    unchanged = _load_unchanged_models(store, months)
    pending = [
        month for month in months if month.n_train and month.number not in unchanged
    ]
    models = unchanged | (
        _train_monthly_models(store, rows, pending, settings, series, start)
        if pending
        else {}
    )

    def to_status_row(month: _MonthPlan) -> tuple:
        if not month.n_train:
            log.warning("There are no training rows for %s", month.run_id)
            return month.number, None, 0, "no_training_rows"
        return (
            month.number,
            month.run_id,
            month.n_train,
            "trained" if month in pending else "unchanged",
        )

    status_schema = "part int, run_id string, n_train bigint, status string"
    statuses = create_local_df(
        spark, map(to_status_row, months), status_schema
    ).selectExpr("add_months(DATE '0000-01-01', part) AS month_start", "*")
    with Versions(spark, output_folder).publish() as version_path:
        inputs = rows.select("row_id", "diagnosis", "label", "features", "part")
        scored = _write_monthly_predictions(
            inputs.join(broadcast(statuses), "part"), models, version_path
        )
        metric_exprs = (
            mean_binary_loss().alias("loss"),
            accuracy(),
            *confusion_cells(),
        )
        metrics = (
            scored.where("n_train > 0")
            .groupBy("month_start", "run_id")
            .agg(*metric_exprs)
        )
        tables = {"metrics": metrics, "months": statuses.drop("part").coalesce(1)}
        tables = write_tables(tables, version_path)
    log.info("Wrote predictions, metrics, months to %s", version_path)
    return Report(version_path, {"predictions": scored, **tables})


def _plan_months(rows: DataFrame, series: str, config_bytes: bytes) -> list[_MonthPlan]:
    """Build a plan per month, in order. Raises if there are more than ``MAX_PARTS`` months."""
    labelled_digest = rows_digest(
        "row_id", "label", "features", where=col("label").isNotNull()
    )
    monthly_stats = rows.groupBy("part").agg(count("label"), labelled_digest)
    stats_rows = monthly_stats.orderBy("part").limit(MAX_PARTS + 1).collect()
    if len(stats_rows) > MAX_PARTS:
        raise ValueError(
            f"The samples arrived in more than {MAX_PARTS} different months"
        )
    months = []
    train_months = ()
    n_train = 0
    digest = 0
    for month_index, n_labelled, month_digest in stats_rows:
        run_id = f"{series}-{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        trained_on = sha256(f"{n_train} {digest}".encode() + config_bytes).hexdigest()
        months.append(
            _MonthPlan(month_index, run_id, train_months, n_train, trained_on)
        )
        if n_labelled:
            train_months = (*train_months, month_index)
            n_train = n_train + n_labelled
            digest = digest ^ month_digest
    return months


def _load_unchanged_models(
    store: ModelStore, months: list[_MonthPlan]
) -> dict[int, Model]:
    if not (months and store.exists()):
        return {}
    saved_runs = store.table("runs", [month.run_id for month in months])
    digests = dict(saved_runs.select("run_id", "trained_on").collect())
    unchanged = (
        month for month in months if digests.get(month.run_id) == month.trained_on
    )
    month_by_run = {month.run_id: month.number for month in unchanged}
    return {
        month_by_run[run_id]: model
        for run_id, model in store.each_model(list(month_by_run))
    }


def _train_monthly_models(
    store: ModelStore,
    rows: DataFrame,
    months: list[_MonthPlan],
    settings: Settings,
    series: str,
    start: Network | None,
) -> dict[int, Model]:
    train_rows = rows.where(
        col("label").isNotNull() & (col("part") < months[-1].number)
    )
    with training_set(train_rows, FEATURES) as data:

        def create_run(month: _MonthPlan) -> Run:
            parts = month.train_months
            return Run.begin(
                month.run_id, settings, data.scaler(parts), start, train_parts=parts
            )

        runs = list(map(create_run, months))
        train_runs(data, runs, history=False)
    store.save(runs, series, {month.run_id: month.trained_on for month in months})
    return {month.number: run.model for month, run in zip(months, runs, strict=True)}


def _write_monthly_predictions(
    rows: DataFrame, models: Mapping[int, Model], folder: str
) -> DataFrame:
    """Score and write the months in groups, sized so each group's models fit in one pass."""
    path = table_path(folder, "predictions")
    month_groups = list(
        batch_by_parameter_count(
            sorted(models), lambda month: models[month].network.parameters.size
        )
    )
    for group in month_groups or [[]]:
        if group:
            group_rows = rows.where(col("part") <= group[-1])
            rows = rows.where(col("part") > group[-1])
            probabilities = class_probabilities_for_selected_model(
                {month: models[month] for month in group}, "part"
            )
        else:
            group_rows = rows
            probabilities = lit(None).cast("array<double>")
        output_columns = {
            "malignant_probability": probability_of(MALIGNANT),
            "predicted_class": class_name("predicted_label"),
        }
        predictions = with_prediction(group_rows, probabilities).withColumns(
            output_columns
        )
        predictions = predictions.drop("part", "features", "status")
        predictions.write.parquet(path, "append")
    return rows.sparkSession.read.schema(predictions.schema).parquet(path)
