"""Readers and writers for raw sample CSV files and the train/validation splits.

A raw file has no header and 32 fields per record: id, diagnosis and the 30 features.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from neuraltable.errors import MissingInputError
from neuraltable.schema import SAMPLE_COLUMNS, TABLES
from neuraltable.sources.csv_files import parse_lines, read_csv, write_csv
from neuraltable.sources.files import exists, require_path
from neuraltable.sources.tables import read_table, map_concurrently, table_path
from neuraltable.sources.versions import Versions

log = logging.getLogger(__name__)

# File name of each split, without the extension.
SPLIT_FILES = {"train": "train_data", "val": "val_data"}


def is_blank() -> Column:
    """Return a predicate that is true when ``line_text`` is empty or contains only spaces."""
    return trim("line_text") == ""


def split_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``n_fields`` and the 32 sample columns as strings."""
    return parse_lines(lines, SAMPLE_COLUMNS)


def read_raw_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank records as ``line_id``, ``file_name``, ``n_fields`` and 32 string columns.

    ``path`` is a CSV file, a folder or glob of CSV files, or a ``.parquet`` table of lines already
    numbered by a loader. The loader may deliver a line twice, so that table is deduplicated on
    ``line_id``. Empty and missing fields are null; if a record has extra fields, all 32 are null.
    """
    require_path(spark, path, "Sample data")
    if not path.rstrip("/").endswith(".parquet"):
        return read_csv(spark, path, SAMPLE_COLUMNS)
    lines = spark.read.schema(TABLES["sample_lines"]).parquet(path).drop("received_at")
    return split_fields(lines.where(~is_blank()).dropDuplicates(["line_id"])).drop(
        "line_text"
    )


def read_sample_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read samples with ``read_raw_samples``, dropping records that have too many fields."""
    return read_raw_samples(spark, path).where(col("n_fields") <= len(SAMPLE_COLUMNS))


def read_split(
    spark: SparkSession, folder: str, split: str, in_order: bool = False
) -> DataFrame:
    """Read one split as ``split``, a unique ``row_id`` and 32 string columns.

    ``folder`` is the output of the split job, or contains the split as CSV or Parquet. CSV is
    parsed like a raw file, with an optional header. Its ids follow file order only with
    ``in_order``, which requires an extra counting pass.
    """
    name = SPLIT_FILES[split]
    folder = (Versions(spark, folder).current() or [folder])[-1]
    if exists(spark, path := f"{folder}/{name}.csv"):
        records = read_csv(spark, path, SAMPLE_COLUMNS, header=True, in_order=in_order)
        df = records.withColumnRenamed("line_id", "row_id")
    elif exists(spark, table_path(folder, name)):
        df = read_table(spark, folder, name)
    else:
        raise MissingInputError(
            f"{folder} holds neither {name}.csv nor {name}.parquet; run the split job first"
        )
    return df.selectExpr(f"'{split}' AS split", "row_id", *SAMPLE_COLUMNS)


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the train and validation splits, raising if either is missing."""
    return read_split(spark, folder, "train").unionByName(
        read_split(spark, folder, "val")
    )


def write_splits(train_df: DataFrame, val_df: DataFrame, folder: str) -> str:
    """Write both splits as CSV with headers, replacing previous ones; return the version path."""
    spark = train_df.sparkSession
    dfs_by_name = dict(zip(SPLIT_FILES.values(), (train_df, val_df)))
    with Versions(spark, folder).publish() as version_path:

        def write_split(name: str) -> None:
            write_csv(
                dfs_by_name[name].selectExpr(*SAMPLE_COLUMNS),
                f"{version_path}/{name}.csv",
            )

        map_concurrently(spark, write_split, dfs_by_name)
    log.info(
        "Wrote %s to %s",
        " and ".join(f"{name}.csv" for name in dfs_by_name),
        version_path,
    )
    return version_path
