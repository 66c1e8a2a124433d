"""Job that splits a sample file into stratified, shuffled training and validation files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from neuraltable.operators.counts import SPLITS, split_class_distribution, split_summary
from neuraltable.operators.prepare import encode_labels
from neuraltable.operators.sampling import (
    DEFAULT_SEED,
    check_split_sizes,
    shuffle_rows,
    stratified_split,
)
from neuraltable.sources.sample_files import read_raw_samples, read_splits, write_splits
from neuraltable.sources.scratch import cached


@dataclass(frozen=True)
class Split:
    """The retained input ``lines`` with their ``split``, and the rows ``written`` to ``path``."""

    lines: DataFrame
    path: str
    written: DataFrame

    @property
    def summary(self) -> DataFrame:
        """Row count, percentage and classes for each output file and in total."""
        return split_summary(self.written).orderBy(col("split") == "total", "split")

    @property
    def classes(self) -> DataFrame:
        """Row count and overall share of each class in each output file."""
        return split_class_distribution(self.written)


def split_dataset(
    spark: SparkSession,
    data_path: str,
    output_folder: str,
    train_size: float = 0.8,
    val_size: float | None = None,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split the rows with a known label and write both sets, overwriting any existing output.

    Values are written unchanged, even if invalid; they are cleaned during training. ``val_size``
    defaults to the remainder, rounded because ``1 - 0.8`` is just under 0.2 and would drop a row.
    """
    val_size = round(1 - train_size, 12) if val_size is None else val_size
    check_split_sizes(train_size, val_size)
    parsed = encode_labels(read_raw_samples(spark, data_path))
    with cached(parsed.drop("file_name", "n_fields")) as labelled:
        lines = stratified_split(labelled, "line_id", train_size, val_size, seed)
        train, val = (
            shuffle_rows(lines.where(col("split") == name), "line_id", seed)
            for name in SPLITS
        )
        path = write_splits(train, val, output_folder)
    return Split(lines, path, encode_labels(read_splits(spark, path)))
