"""Labelled training data, partitioned and cached for fast per-epoch scans.

The input is read and parsed once. Rows are packed into column-major binary blocks that NumPy reads
without copying. The blocks are written to shared storage and cached from there, so losing an
executor only requires re-reading its blocks, and each epoch's query plan is a plain scan.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from neuraltable.errors import UnusableDataError
from neuraltable.functions.arrow import to_matrix
from neuraltable.model import BLOCK_ROWS, Scaler, row_blocks
from neuraltable.operators.reduction import (
    KeyedVectors,
    collect_vectors,
    compute_moments,
    pooled,
)
from neuraltable.run import TRAIN, VAL
from neuraltable.schema import CLASSES
from neuraltable.session import small_batches
from neuraltable.sources.scratch import cached, temporary_folder

# Capped because every part's statistics are collected to the driver.
MAX_PARTS = 1024

PARTITION_BYTES = 128 * 2**20

# With more tasks per core than this, uneven partition sizes average out without repartitioning.
_MAX_BALANCED_WAVES = 4

_BLOCKS = "part bigint, n int, low_label int, high_label int, y binary, x binary"
_UNENCODED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "4",
    "parquet.block.size": str(4 * 2**20),
}


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Blocks of unscaled rows, each belonging to one *part*: a split, a fold or a data file.

    Each model specifies its training and validation parts and has its own scaler, so one copy of
    the data serves a whole sweep or cross-validation. A part's ``moments`` array has a column per
    feature and five rows: count, mean, sum of squared deviations, minimum and maximum.
    """

    blocks: DataFrame
    n_partitions: int
    features: tuple[str, ...]
    moments: dict[int, np.ndarray]

    @property
    def parts(self) -> list[int]:
        """The sorted IDs of the non-empty parts."""
        return sorted(self.moments)

    def n_rows(self, parts: Iterable[int]) -> int:
        """Return the total row count of the given parts."""
        return sum(
            int(self.moments[part][0, 0]) for part in parts if part in self.moments
        )

    def scaler(self, parts: Iterable[int] = (TRAIN,)) -> Scaler:
        """Build a scaler from the pooled moments of the given parts."""
        part_moments = [self.moments[part] for part in parts if part in self.moments]
        if not part_moments:
            raise UnusableDataError("There are no usable training rows")
        n, mean, sum_sq_dev, minimum, maximum = reduce(pooled, part_moments)
        return Scaler.fitted(
            self.features, mean, np.sqrt(sum_sq_dev / n), minimum, maximum
        )


def union_train_val(train_df: DataFrame, val_df: DataFrame | None = None) -> DataFrame:
    """Union training and optional validation rows, tagged as parts ``TRAIN`` and ``VAL``."""
    tagged_df = train_df.select(lit(TRAIN).alias("part"), "label", "features")
    return (
        tagged_df
        if val_df is None
        else tagged_df.union(val_df.select(lit(VAL), "label", "features"))
    )


@contextmanager
def training_set(
    rows: DataFrame, features: Sequence[str], n_classes: int = len(CLASSES)
) -> Iterator[TrainingSet]:
    """Pack and cache rows of ``part``, ``label`` and ``features`` until the context exits."""
    spark = rows.sparkSession
    n_features = len(features)
    typed_df = rows.selectExpr(
        "bigint(part)", "coalesce(int(label), -1) AS label", "features"
    )
    packed_df = typed_df.mapInArrow(
        lambda batches: _pack_blocks(batches, n_features), _BLOCKS
    )
    with temporary_folder(spark, "training-set") as temp_dir:
        blocks = _stored(packed_df, f"{temp_dir}/packed")
        n_rows = _validate_and_count_rows(blocks, n_classes)
        n_cores = spark.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(
            n_rows * n_features * 8 / (n_cores * PARTITION_BYTES)
        )
        n_partitions = max(2, min(tasks_per_core * n_cores, n_rows // BLOCK_ROWS))
        if tasks_per_core <= _MAX_BALANCED_WAVES:
            # Every epoch waits for its slowest task, so rebalance to avoid stragglers.
            blocks = _stored(blocks.repartition(n_partitions), f"{temp_dir}/balanced")
        with cached(blocks.select("part", "y", "x")) as blocks, small_batches(spark):
            yield TrainingSet(
                blocks,
                n_partitions,
                tuple(features),
                _compute_part_moments(blocks, n_partitions),
            )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's part ID and zero-copy views of its labels and feature matrix."""
    for batch in batches:
        for part, y, x in zip(batch["part"].to_pylist(), batch["y"], batch["x"]):
            labels = np.frombuffer(y.as_buffer(), np.int32)
            yield part, labels, np.frombuffer(x.as_buffer()).reshape(-1, len(labels)).T


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, labels = batch["part"].to_numpy(), batch["label"].to_numpy()
        matrix = to_matrix(batch["features"], n_features)
        for part in np.unique(parts):
            row_indices = np.flatnonzero(parts == part)
            blocks = [row_indices[block] for block in row_blocks(len(row_indices))]
            yield pa.record_batch(
                {
                    "part": np.full(len(blocks), part),
                    "n": pa.array(map(len, blocks), pa.int32()),
                    "low_label": [labels[block].min() for block in blocks],
                    "high_label": [labels[block].max() for block in blocks],
                    "y": [labels[block].tobytes() for block in blocks],
                    "x": [matrix[block].T.tobytes() for block in blocks],
                }
            )


def _stored(blocks: DataFrame, path: str) -> DataFrame:
    blocks.write.options(**_UNENCODED_WRITE_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(_BLOCKS).parquet(path)


def _validate_and_count_rows(blocks: DataFrame, n_classes: int) -> int:
    stats_df = blocks.selectExpr(
        "sum(n)", "count(DISTINCT part)", "min(low_label)", "max(high_label)"
    )
    n_rows, n_parts, min_label, max_label = (stat or 0 for stat in stats_df.first())
    if n_parts > MAX_PARTS:
        raise ValueError(
            f"A training set can have at most {MAX_PARTS} parts, got {n_parts}"
        )
    if min_label < 0 or max_label >= n_classes:
        raise UnusableDataError(
            f"Every training row needs a label from 0 to {n_classes - 1}"
        )
    return n_rows


def _compute_part_moments(
    blocks: DataFrame, n_partitions: int
) -> dict[int, np.ndarray]:
    def compute_block_moments(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        for part, _, matrix in unpack_blocks(batches):
            yield part, compute_moments(matrix)

    moment_vectors = collect_vectors(
        blocks, n_partitions, compute_block_moments, pooled
    )
    moments = {part: vector.reshape(5, -1) for part, vector in moment_vectors.items()}
    if not all(
        np.isfinite(part_moments[3:]).all() for part_moments in moments.values()
    ):
        raise UnusableDataError(
            "Every training row needs a finite value for every feature"
        )
    return moments
