"""Aggregate NumPy results across partitions.

Each task first reduces its partition to one partial result whose size depends only on the model.
Shuffle size therefore scales with the number of partitions rather than the number of rows.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

# Above this partition count, partial results are tree-reduced on the executors before collection,
# using enough levels that each task merges at most about ``MAX_FAN_IN`` of them.
MAX_COLLECTED_PARTITIONS = 64
MAX_FAN_IN = 64

_VECTORS = StructType(
    [
        StructField("origin", IntegerType()),
        StructField("key", LongType()),
        StructField("vector", BinaryType()),
    ]
)

KeyedVectors = Iterable[tuple[int, np.ndarray]]


def sum_per_cell(
    df: DataFrame,
    cells: Mapping[str, Collection],
    measures: Mapping[str, type],
    measure: Callable[[pa.RecordBatch], Iterable[Mapping[str, np.ndarray]]],
    largest: Collection[str] = (),
) -> DataFrame:
    """Sum each measure over all rows, returning one row per cell (e.g. a weight or an edge).

    ``cells`` holds the key columns and ``measures`` maps each measure to its NumPy dtype.
    ``measure`` yields per-cell values for chunks of a batch. Measures in ``largest`` are
    aggregated with max instead of sum. All measures are initialized to zero.
    """
    n_cells = len(next(iter(cells.values())))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {name: np.zeros(n_cells, dtype) for name, dtype in measures.items()}
        for values in (values for batch in batches for values in measure(batch)):
            for name, total in totals.items():
                (np.maximum if name in largest else np.add)(
                    total, values[name], out=total
                )
        yield pa.record_batch({**cells, **totals})

    zeros_df = df.sparkSession.createDataFrame(
        pa.Table.from_batches(aggregate_partition([]))
    )
    return (
        df.mapInArrow(aggregate_partition, zeros_df.schema)
        .unionByName(zeros_df)
        .groupBy(*cells)
        .agg(
            *(
                (F.max if name in largest else F.sum)(name).alias(name)
                for name in measures
            )
        )
    )


def collect_vectors(
    df: DataFrame,
    n_partitions: int,
    measure: Callable[[Iterable[pa.RecordBatch]], KeyedVectors],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> dict[int, np.ndarray]:
    """Run ``measure`` on each partition, reduce its vectors by key and collect them to the driver."""

    def reduce_by_key(vectors: KeyedVectors) -> dict[int, np.ndarray]:
        totals: dict[int, np.ndarray] = {}
        for key, vector in vectors:
            totals[key] = combine(totals[key], vector) if key in totals else vector
        return totals

    partial_df = df.mapInArrow(
        lambda batches: _encode_vectors(reduce_by_key(measure(batches))), _VECTORS
    )
    while n_partitions > MAX_COLLECTED_PARTITIONS:
        n_partitions = max(math.isqrt(n_partitions), n_partitions // MAX_FAN_IN)
        partial_df = (
            partial_df.repartition(n_partitions, "origin")
            .sortWithinPartitions("origin")
            .mapInArrow(
                lambda batches: _encode_vectors(
                    reduce_by_key(_decode_vectors(batches))
                ),
                _VECTORS,
            )
        )
    return reduce_by_key(_decode_vectors(partial_df.toArrow().to_batches()))


def compute_moments(matrix: np.ndarray) -> np.ndarray:
    """Return each column's count, mean, sum of squared deviations, min and max as five rows."""
    n = np.full(matrix.shape[1], len(matrix))
    return np.stack(
        [n, matrix.mean(0), n * matrix.var(0), matrix.min(0), matrix.max(0)]
    )


def pooled(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n, mean, m2, low, high = np.stack(
        [one.reshape(5, -1), other.reshape(5, -1)], axis=1
    )
    delta, weight = mean[1] - mean[0], n[1] / n.sum(0)
    m2 = m2.sum(0) + delta * delta * n[0] * weight
    return np.stack([n.sum(0), mean[0] + delta * weight, m2, low.min(0), high.max(0)])


def _encode_vectors(vectors: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {
            "origin": pa.array(
                [TaskContext.get().partitionId()] * len(vectors), pa.int32()
            ),
            "key": pa.array(list(vectors), pa.int64()),
            "vector": pa.array(
                [vector.tobytes() for vector in vectors.values()], pa.binary()
            ),
        }
    )


def _decode_vectors(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
    for batch in batches:
        for key, vector in zip(batch["key"].to_pylist(), batch["vector"].to_pylist()):
            yield key, np.frombuffer(vector)
