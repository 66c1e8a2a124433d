"""Queries that score samples with saved models and evaluate the predictions.

Unless stated otherwise, queries use the default model and its saved scaler. Queries that run a job
write all of the job's tables to ``output``, which defaults to a new folder in shared storage.
"""

from collections.abc import Callable, Sequence
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from neuraltable.jobs import predict as jobs
from neuraltable.jobs import predict_batches as batch_jobs
from neuraltable.jobs.bundles import merge_bundles
from neuraltable.model import NamedModels
from neuraltable.operators import attribution, evaluation, ranking, scoring
from neuraltable.operators.prepare import (
    all_rows,
    first_by_key,
    labelled_rows,
    scorable_rows,
)
from neuraltable.operators.sampling import stratified_sample
from neuraltable.schema import FEATURES
from neuraltable.settings import DEFAULT_MODEL
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import read_table, table_path

# Large enough that an accuracy estimate has a margin of error below 0.01 at three standard errors.
SAMPLE_PER_CLASS = 25_000

_OUTPUTS = (
    "predicted_class",
    "predicted_label",
    "benign_probability",
    "malignant_probability",
)

_RowSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


def predict_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the prediction job on the CSV lines with a scaler refitted on them; return its report."""
    store = ModelStore(spark, folder)
    input_path = table_path(folder, "sample_lines")
    output = output or new_scratch_path(spark, "predictions")
    return jobs.predict_dataset(
        store, DEFAULT_MODEL, input_path, output, scaling=jobs.OWN
    )["report"]


def predict_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each batch with a scaler refitted on it, write the results and summarize per batch."""
    store = ModelStore(spark, folder)
    samples_df = read_table(spark, folder, "samples")
    output = output or new_scratch_path(spark, "batches")
    return batch_jobs.predict_batches(store, DEFAULT_MODEL, samples_df, output)[
        "batches"
    ]


def backfill_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each batch with the default model's latest bundle as of the batch's arrival time."""
    model_files_df, samples_df = (
        read_table(spark, folder, name) for name in ("model_files", "samples")
    )
    output = output or new_scratch_path(spark, "backfill")
    return batch_jobs.backfill_predictions(
        DEFAULT_MODEL, model_files_df, samples_df, output
    )["predictions"]


def merge_and_predict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the new bundles into a copy of the store, and predict with each released model."""
    output = output or new_scratch_path(spark, "merged")
    store = ModelStore(spark, folder)
    merged_store = ModelStore(spark, f"{output}/models")
    merge_bundles(read_table(spark, folder, "model_files"), store, merged_store)
    run_ids = [
        row.run_id
        for row in store.table("weights").select("run_id").distinct().collect()
    ]
    samples_df = read_table(spark, folder, "samples")
    tables = jobs.predict_with_runs(
        merged_store, run_ids, samples_df, f"{output}/predictions"
    )
    output_exprs = (
        "Malignant_Prob AS malignant_probability",
        "Predicted AS predicted_class",
    )
    return tables["predictions"].selectExpr(
        "run_id", "row_id", "save_id", "scaling", *output_exprs
    )


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class probabilities for each scorable sample."""
    return _load_and_score(spark, folder, scorable_rows).select(
        "row_id", "probabilities"
    )


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted label for each scorable sample."""
    return _load_and_score(spark, folder, scorable_rows).select(
        "row_id", "predicted_label"
    )


def score_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's predicted class and probabilities, or nulls if it can't be scored."""
    scored_df = scoring.with_named_outputs(_load_and_score(spark, folder, all_rows))
    return scored_df.select("row_id", "id", *_OUTPUTS)


def score_self_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Score as in ``score_samples``, but with the scaler refitted on the scorable samples."""
    samples_df = all_rows(read_table(spark, folder, "samples"))
    scored_df = scoring.score_self_scaled(
        samples_df, ModelStore(spark, folder).network()
    )
    return scoring.with_named_outputs(scored_df).select("row_id", "id", *_OUTPUTS)


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prediction report, with one row per sample."""
    return scoring.prediction_report(_load_and_score(spark, folder, all_rows), "row_id")


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prediction report as CSV and read it back."""
    report_df = prediction_report(spark, folder).drop("row_id")
    path = jobs.write_predictions(report_df, new_scratch_path(spark, "predictions"))
    return jobs.read_predictions(spark, path)


def first_predictions(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Score only the first ``limit`` samples (default ten) and mark each as correct or wrong."""
    model = ModelStore(spark, folder).model()
    head_df = first_by_key(
        read_table(spark, folder, "samples"), "row_id", limit, jobs.PREVIEW_ROWS
    )
    scored_df = scoring.score(all_rows(head_df, model.scaler.features), model)
    return scoring.with_named_outputs(scored_df).select(
        "row_id",
        "id",
        "diagnosis",
        "predicted_class",
        "benign_probability",
        "malignant_probability",
        scoring.verdict().alias("verdict"),
    )


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and categorical and binary cross-entropy over all scorable samples."""
    return evaluation.evaluate(_load_and_score(spark, folder, scorable_rows))


def accuracy_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy over each batch's scorable samples."""
    return (
        _load_and_score(spark, folder, scorable_rows)
        .groupBy("batch_id")
        .agg(evaluation.accuracy())
    )


def categorical_loss_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute categorical cross-entropy over each batch's labelled samples."""
    loss = evaluation.mean_categorical_loss().alias("loss")
    return _load_and_score(spark, folder, labelled_rows).groupBy("batch_id").agg(loss)


def binary_loss_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute binary cross-entropy over each batch's labelled samples."""
    loss = evaluation.mean_binary_loss().alias("loss")
    return _load_and_score(spark, folder, labelled_rows).groupBy("batch_id").agg(loss)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix, with one row per pair of actual and predicted classes."""
    return evaluation.confusion_counts(_load_and_score(spark, folder, labelled_rows))


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per predicted class and the unscorable rows in each batch."""
    return evaluation.prediction_counts(
        _load_and_score(spark, folder, all_rows), by=["batch_id"]
    )


def worst_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most confident misclassifications for each class."""
    worst_df = evaluation.worst_predictions(
        _load_and_score(spark, folder, labelled_rows), "row_id"
    )
    return worst_df.select("row_id", "id", "batch_id", "diagnosis", "true_probability")


def threshold_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix and accuracy at each malignant probability threshold."""
    return evaluation.threshold_confusion(_load_and_score(spark, folder, labelled_rows))


def scaling_mode_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each batch's predictions under the saved scaler and one refitted on that batch."""
    model = ModelStore(spark, folder).model()
    scorable_df = scorable_rows(
        read_table(spark, folder, "samples"), model.scaler.features
    )
    return evaluation.scaling_mode_gap(scorable_df, model, "batch_id", "row_id")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how ablating each feature changes the loss, accuracy and predictions."""
    model = ModelStore(spark, folder).model()
    labelled_df = labelled_rows(
        read_table(spark, folder, "samples"), model.scaler.features
    )
    return evaluation.feature_importance(labelled_df, model)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each released model."""
    return ranking.roc_auc(*_load_rows_and_models(spark, folder, labelled_rows))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all released models on the same labelled samples."""
    return ranking.leaderboard(*_load_rows_and_models(spark, folder, labelled_rows))


def model_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count disagreements for each pair of released models, and how often each one is correct."""
    return ranking.disagreement(*_load_rows_and_models(spark, folder, scorable_rows))


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measurement's contribution to every scorable sample's malignant probability."""
    model = ModelStore(spark, folder).model()
    scorable_df = scorable_rows(
        read_table(spark, folder, "samples"), model.scaler.features
    )
    attributions_df = attribution.explain(
        scorable_df.select("row_id", "features"), model
    ).drop("features")
    return attributions_df.withColumnRenamed("probability", "malignant_probability")


def approx_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each released model's accuracy from a shared stratified sample."""
    labelled_df, models = _load_rows_and_models(spark, folder, labelled_rows)
    sampled_df = stratified_sample(labelled_df, "row_id", SAMPLE_PER_CLASS)
    return ranking.estimated_accuracy(sampled_df, models)


def _load_and_score(
    spark: SparkSession, folder: str, select_rows: _RowSelector
) -> DataFrame:
    model = ModelStore(spark, folder).model()
    return scoring.score(
        select_rows(read_table(spark, folder, "samples"), model.scaler.features), model
    )


def _load_rows_and_models(
    spark: SparkSession, folder: str, select_rows: _RowSelector
) -> tuple[DataFrame, NamedModels]:
    models = ModelStore(spark, folder).each_model()
    peeked = list(islice(models, 1))
    features = peeked[0][1].scaler.features if peeked else FEATURES
    return select_rows(read_table(spark, folder, "samples"), features), chain(
        peeked, models
    )
