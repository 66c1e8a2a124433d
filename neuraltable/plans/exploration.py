"""Queries that profile the sample data."""

from pyspark.sql import DataFrame, SparkSession

from neuraltable.jobs.explore import explore
from neuraltable.operators import correlation, counts, profiling
from neuraltable.operators.prepare import all_rows
from neuraltable.schema import FEATURES
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import read_table, table_path


def explore_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the exploration job on the CSV lines and return label correlations and class means."""
    output = output or new_scratch_path(spark, "exploration")
    profile_df = explore(spark, table_path(folder, "sample_lines"), output)["profile"]
    return profile_df.select(
        "feature", "n", "correlation", "benign_mean_z", "malignant_mean_z"
    )


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples per diagnosis, ranked by descending count."""
    return counts.class_distribution(_read_samples(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per class and the base measurements present across all samples."""
    return counts.dataset_summary(_read_samples(spark, folder))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per class and the base measurements present in each batch."""
    return counts.dataset_summary(_read_samples(spark, folder), by=["batch_id"])


def label_correlation(
    spark: SparkSession, folder: str, include_id: bool = False
) -> DataFrame:
    """Rank features by correlation with the diagnosis. Set ``include_id`` to check for leakage."""
    columns = ("id", *FEATURES) if include_id else FEATURES
    samples_df = all_rows(read_table(spark, folder, "samples"), columns)
    return profiling.label_correlation(profiling.feature_profile(samples_df, columns))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant measurements."""
    return correlation.feature_correlations(_read_samples(spark, folder))


def describe_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each standardized feature by class, including exact quartiles."""
    return profiling.describe_by_class(_read_samples(spark, folder))


def approx_class_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each unscaled feature by class in a single pass."""
    return profiling.approx_class_quartiles(_read_samples(spark, folder))


def family_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-class mean z-score for each base measurement and feature family."""
    return profiling.family_means(
        profiling.feature_profile(_read_samples(spark, folder))
    )


def batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the feature in each batch with the largest drift from the default model's scaler."""
    scaler = ModelStore(spark, folder).scaler()
    samples_df = all_rows(read_table(spark, folder, "samples"), scaler.features)
    return profiling.group_drift(samples_df, "batch_id", scaler)


def _read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return all_rows(read_table(spark, folder, "samples"))
