"""Streaming scoring, evaluation and scaler fitting for typed samples, using the batch operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, to_date

from neuraltable.model import Model
from neuraltable.operators.evaluation import quality_metrics
from neuraltable.operators.prepare import assemble_features, labelled_rows
from neuraltable.operators.scaling import feature_moments, scaler_table
from neuraltable.operators.scoring import score, with_named_outputs
from neuraltable.streaming.runner import StreamingJob, start
from neuraltable.streaming.upserts import start_upsert_stream


def score_samples(
    samples: DataFrame, model: Model, folder: str, every: str | None = None
) -> StreamingJob:
    """Append one prediction per sample to a Parquet table. The job is stateless."""
    spark = samples.sparkSession
    path = f"{folder}/predictions"
    scored_df = score(assemble_features(samples, model.scaler.features), model)
    predictions_df = with_named_outputs(scored_df).select(
        "row_id", "id", "predicted_class", "malignant_probability"
    )
    writer = predictions_df.writeStream.format("parquet").option("path", path)
    query = start(spark, writer, folder, every)
    return StreamingJob(
        query, lambda: spark.read.schema(predictions_df.schema).parquet(path)
    )


def evaluate_daily(
    samples: DataFrame, model: Model, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain a model's quality metrics per measurement date. Late rows update their own date.

    Samples with a null ``measured_at`` fall back to ``received_at``.
    """
    day = to_date(coalesce("measured_at", "received_at")).alias("measured_on")
    scored_df = score(labelled_rows(samples, model.scaler.features), model)
    return start_upsert_stream(
        scored_df.groupBy(day).agg(*quality_metrics()), "measured_on", folder, every
    )


def fit_scaler(
    samples: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Track each feature's mean and standard deviation. State is one set of moments per feature."""
    moments_job = start_upsert_stream(
        feature_moments(assemble_features(samples)), "pos", folder, every
    )
    return StreamingJob(moments_job.query, lambda: scaler_table(moments_job.result()))
