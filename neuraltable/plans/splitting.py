"""Queries that split, shuffle and check training and validation sets."""

from pyspark.sql import DataFrame, SparkSession

from neuraltable.jobs import split
from neuraltable.operators import counts, profiling, sampling
from neuraltable.operators.prepare import encode_labels, filter_labels, training_rows
from neuraltable.sources import sample_files
from neuraltable.sources.sample_files import read_split, read_splits
from neuraltable.sources.scratch import new_scratch_path
from neuraltable.sources.tables import read_table, table_path


def split_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Run the split job on the CSV lines and summarize the two output files."""
    lines_path = table_path(folder, "sample_lines")
    return split.split_dataset(
        spark, lines_path, new_scratch_path(spark, "splits")
    ).summary


def write_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Export the labelled rows of both split tables as CSV files and read them back."""
    output = new_scratch_path(spark, "splits")
    train_df, val_df = (
        filter_labels(read_split(spark, folder, name)) for name in counts.SPLITS
    )
    sample_files.write_splits(train_df, val_df, output)
    return read_splits(spark, output).drop("row_id")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign exactly 20% of each class to the validation split."""
    split_df = sampling.stratified_split(_read_encoded_labels(spark, folder), "row_id")
    return split_df.select("row_id", "diagnosis", "split")


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out exactly 20% of each class for testing and shuffle both sets."""
    split_df = sampling.stratified_holdout(
        _read_encoded_labels(spark, folder), "row_id"
    )
    return split_df.select("row_id", "diagnosis", "split", "shuffle_pos")


def union_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Union both splits and number the rows in a reproducible random order."""
    columns = ["split", "row_id", "id", "diagnosis"]
    split_dfs = [
        read_split(spark, folder, name).select(columns) for name in counts.SPLITS
    ]
    return sampling.union_shuffle(split_dfs, key=["split", "row_id"])


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled row counts, percentages and class counts per split and in total."""
    return counts.split_summary(
        encode_labels(filter_labels(read_splits(spark, folder)))
    )


def split_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and share of the overall total for each split and class."""
    return counts.split_class_distribution(encode_labels(read_splits(spark, folder)))


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's validation mean and std, standardized with training statistics."""
    return profiling.split_balance(training_rows(read_splits(spark, folder)))


def _read_encoded_labels(spark: SparkSession, folder: str) -> DataFrame:
    return encode_labels(
        read_table(spark, folder, "samples").select("row_id", "diagnosis")
    )
