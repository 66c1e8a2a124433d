"""Queries that read, clean, encode and standardize samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from neuraltable.functions import labels
from neuraltable.operators import prepare, scaling
from neuraltable.schema import FEATURES
from neuraltable.sources import sample_files
from neuraltable.sources.model_store import ModelStore
from neuraltable.sources.tables import read_table, table_path


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse distinct, non-blank CSV lines into the 32 typed columns; invalid values become null."""
    raw_df = sample_files.read_raw_samples(spark, table_path(folder, "sample_lines"))
    return prepare.typed_samples(raw_df)


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read both split files as strings, keeping invalid rows, and tag each row with its split."""
    return sample_files.read_splits(spark, folder)


def head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five samples in ingestion order."""
    return prepare.head(read_table(spark, folder, "samples"), "row_id")


def filter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the samples whose diagnosis is exactly B or M."""
    return prepare.filter_labels(read_table(spark, folder, "samples"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the features in both splits to numbers; invalid values become null."""
    return prepare.expand_features(prepare.coerce_numeric(read_splits(spark, folder)))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows with any missing value from both splits, without validating labels."""
    numeric_df = prepare.coerce_numeric(read_splits(spark, folder))
    return prepare.expand_features(prepare.drop_incomplete(numeric_df))


def clean_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete rows with a valid label from both splits, with numeric features."""
    return prepare.filter_labels(drop_incomplete(spark, folder))


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows excluded from training in each split, and report the column responsible."""
    return prepare.cleaning_losses(read_splits(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each sample's 30 features into one array without changing their values."""
    return prepare.assemble_features(_read_features(spark, folder))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's diagnosis with its class index."""
    return prepare.encode_labels(
        read_table(spark, folder, "samples").select("row_id", "diagnosis")
    )


def name_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's diagnosis with its display name."""
    class_name_col = labels.class_name("label").alias("class_name")
    return encode_labels(spark, folder).select("row_id", "diagnosis", class_name_col)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each embedding's label over ten classes."""
    one_hot_col = labels.one_hot(col("label"), n_classes=10).alias("one_hot")
    return read_table(spark, folder, "embeddings").select(
        "vec_id", "label", one_hot_col
    )


def encode_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each sample as model input: features, class index, class name and one-hot target."""
    inputs_df = prepare.model_inputs(read_table(spark, folder, "samples"))
    return inputs_df.select("row_id", "features", "label", "class_name", "one_hot")


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's mean and population deviation over the usable training rows."""
    train_df = prepare.training_rows(sample_files.read_split(spark, folder, "train"))
    return scaling.scaler_table(scaling.feature_moments(train_df)).drop("n_skipped")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each sample with the default model's saved scaler."""
    features_df = prepare.nullify_non_finite(_read_features(spark, folder))
    return scaling.standardize(features_df, ModelStore(spark, folder).scaler())


def standardize_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the valid rows of both splits with a scaler fitted on the training split only."""
    valid_df = prepare.training_rows(read_splits(spark, folder)).drop("id", "label")
    scaler = scaling.fit_scaler(valid_df.where(col("split") == "train"))
    return scaling.standardize(prepare.expand_features(valid_df), scaler)


def standardize_self(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each sample with a scaler fitted on the full samples table."""
    features_df = prepare.nullify_non_finite(_read_features(spark, folder))
    return scaling.standardize(
        features_df, scaling.fit_scaler(assemble_features(spark, folder))
    )


def _read_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "samples").selectExpr("row_id", *FEATURES)
