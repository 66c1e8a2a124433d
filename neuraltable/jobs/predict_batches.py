"""Jobs that score each data file (batch) of a sample table, scaled with per-batch statistics."""

import logging
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, struct

from neuraltable.functions.columns import rows_digest
from neuraltable.functions.labels import class_name
from neuraltable.operators.bundles import join_version_as_of, valid_bundles
from neuraltable.operators.evaluation import accuracy, mean_binary_loss
from neuraltable.operators.prepare import scorable_rows
from neuraltable.operators.scaling import group_scalers
from neuraltable.operators.scoring import (
    REPORT_SCHEMA,
    prediction_report,
    probability_of,
    report_as_scored,
    score_group_scaled,
    score_with_group_models,
)
from neuraltable.operators.skew import find_hot_keys, join_group_table, salted_join
from neuraltable.schema import FEATURES, MALIGNANT
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.reports import Report, publish_report
from neuraltable.sources.scratch import checkpointed, staging
from neuraltable.sources.tables import write_tables
from neuraltable.sources.versions import Versions

log = logging.getLogger(__name__)

# An interruption means rescoring about this many rows (~50 GB). A batch never spans commits.
ROWS_PER_COMMIT = 200_000_000

# Commit boundaries are chosen from sample points spread evenly over the rows, this many per commit.
MARKS_PER_COMMIT = 64

# A model version used by more batches than this is salted to spread the join across tasks.
BATCHES_PER_SALT = 2000

_BATCH_REPORT_SCHEMA = f"batch_id bigint, row_id bigint, {REPORT_SCHEMA}"
_SUMMARY_SCHEMA = (
    "batch_id bigint, n_scored bigint, n_predicted_malignant bigint, accuracy double, "
    "loss double, n_rows bigint, content bigint, model string"
)


def predict_batches(
    store: ModelStore,
    name: str,
    samples: DataFrame,
    output_folder: str,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> Report:
    """Incrementally score new or changed batches and return all results in ``output_folder``.

    The results are the ``report`` rows and a ``batches`` summary. Each commit publishes a range of
    batches with digests of their rows and the model. Batches with late or corrected rows are
    rescored, and a folder containing another model's results is rejected. Rows are stored in batch
    order, so filtering to one batch is cheap without partitioning the output by batch.
    """
    network, scaler = store.network_and_scaler(name)
    features = scaler.features if scaler else FEATURES
    model_hash = sha256(
        repr((network.sizes, features)).encode() + network.parameters.tobytes()
    )
    output = Versions(store.spark, output_folder)
    content_digest = rows_digest("row_id", "id", "diagnosis", *features).alias(
        "content"
    )
    pending = samples.groupBy("batch_id").agg(
        count("*").alias("n_rows"), content_digest
    )
    if is_rerun := bool(output.current()):
        committed = _read_latest_summaries(output)
        if not committed.where(col("model") != model_hash.hexdigest()).isEmpty():
            raise ValueError(f"{output_folder} holds the predictions of another model")
        pending = pending.join(committed, ["batch_id", "n_rows", "content"], "anti")
    with staging(store.spark, "pending") as stage:
        pending = stage(pending.withColumn("model", lit(model_hash.hexdigest())))
        for in_range in _build_batch_range_filters(pending, rows_per_commit):
            batches, rows = pending.where(in_range), scorable_rows(
                samples.where(in_range), features
            )
            pending_rows = rows
            if is_rerun:
                batch_sizes = batches.selectExpr("batch_id", "n_rows AS n")
                pending_rows = join_group_table(
                    rows, batch_sizes, "batch_id", "row_id", 16
                )
            scalers = stage(group_scalers(pending_rows, "batch_id"))
            scored = score_group_scaled(rows, network, scalers, "batch_id", "row_id")
            report = prediction_report(scored, "batch_id", "row_id")
            with output.publish(full=False) as folder:
                report = {"report": report.sortWithinPartitions("batch_id", "row_id")}
                summary = _summarize_batches(
                    report_as_scored(write_tables(report, folder)["report"])
                )
                write_tables(
                    {"batches": summary.join(batches, "batch_id", "right")}, folder
                )
            log.info("Wrote report, batches to %s", folder)
    summaries = _read_latest_summaries(output).drop("n_rows", "content", "model")
    tables = {
        "report": _read_latest_predictions(output),
        "batches": summaries.dropna(subset=["n_scored"]),
    }
    return Report(output_folder, tables)


def backfill_predictions(
    name: str, bundle_files: DataFrame, samples: DataFrame, output_folder: str
) -> Report:
    """Score each batch with the run's latest valid bundle as of the batch's arrival time.

    A batch's arrival time is that of its last scorable row. Writes ``predictions``, including the
    batch and ``save_id``, and ``batches_without_version``, whose rows are not scored. Supports any
    number of model versions, since they go directly from the bundles to the tasks that need them.
    """
    rows = scorable_rows(samples)
    with staging(samples.sparkSession, "backfill") as stage:
        versions = valid_bundles(bundle_files.where(col("run_id") == name))
        versions = stage(versions.select("save_id", "saved_at", "layers"))
        arrivals = stage(
            rows.groupBy("batch_id").agg(F.max("received_at").alias("arrived_at"))
        )
        batch_versions = join_version_as_of(arrivals, "arrived_at", versions)
        batches = stage(
            batch_versions.join(group_scalers(rows, "batch_id"), "batch_id")
        )
        hot_keys = find_hot_keys(batches, "save_id", rows_per_salt=BATCHES_PER_SALT)
        models = salted_join(
            batches, versions, ["save_id"], hot_keys, "batch_id", "left"
        )
        scored = score_with_group_models(
            rows, models, batches, "batch_id", "row_id", ["save_id"]
        )
        tables = {
            "predictions": scored.select(
                "row_id",
                "batch_id",
                "save_id",
                probability_of(MALIGNANT).alias("malignant_probability"),
                class_name("predicted_label").alias("predicted_class"),
            ),
            "batches_without_version": batches.where("save_id IS NULL").selectExpr(
                "batch_id", "arrived_at", "n AS n_rows"
            ),
        }
        return publish_report(tables, output_folder)


def _summarize_batches(scored: DataFrame) -> DataFrame:
    return scored.groupBy("batch_id").agg(
        count("*").alias("n_scored"),
        count_if(col("predicted_label") == MALIGNANT).alias("n_predicted_malignant"),
        accuracy(),
        mean_binary_loss().alias("loss"),
    )


def _build_batch_range_filters(
    pending: DataFrame, rows_per_commit: int
) -> list[Column]:
    """Build disjoint ``batch_id`` pushdown filters of about ``rows_per_commit`` rows each."""
    n_rows, min_id, max_id = pending.agg(
        F.sum("n_rows"), F.min("batch_id"), F.max("batch_id")
    ).first()
    if not n_rows:
        return []
    starts = [min_id]
    if n_rows > rows_per_commit:
        # Stochastic rounding gives small batches a proportional share of the sample points.
        step = max(1, rows_per_commit // MARKS_PER_COMMIT)
        points_expr = f"(n_rows + pmod(xxhash64(batch_id), {step})) div {step} AS marks"
        sampled = pending.selectExpr("batch_id", points_expr).where("marks > 0")
        rows_in_range = 0
        for batch_id, n_points in sorted(sampled.collect()):
            if rows_in_range and rows_in_range + n_points * step > rows_per_commit:
                starts.append(batch_id)
                rows_in_range = 0
            rows_in_range += n_points * step
    bounds = pairwise([*starts, max_id + 1])
    return [col("batch_id").between(start, end - 1) for start, end in bounds]


def _read_latest_summaries(output: Versions) -> DataFrame:
    summaries = output.read("batches", _SUMMARY_SCHEMA)
    if len(output.current()) > 1:
        latest = max_by(struct(*summaries.columns), "version").alias("newest")
        summaries = summaries.groupBy("batch_id").agg(latest).select("newest.*")
    return summaries.drop("version")


def _read_latest_predictions(output: Versions) -> DataFrame:
    predictions = output.read("report", _BATCH_REPORT_SCHEMA)
    if len(output.current()) > 1:
        agg_exprs = (
            "min(version) AS oldest",
            "max(version) AS newest",
            "sum(n_rows) AS n",
        )
        versions = (
            output.read("batches", _SUMMARY_SCHEMA)
            .groupBy("batch_id")
            .agg(*map(expr, agg_exprs))
        )
        rescored = checkpointed(versions.where("oldest < newest").drop("oldest"))
        predictions = join_group_table(
            predictions, rescored, "batch_id", "row_id", 80, "left"
        )
        predictions = predictions.where("newest IS NULL OR version = newest")
    return predictions.drop("version", "newest")
