"""Compute approximate quantiles per class and feature in a single pass.

Each task sorts its values and keeps ``POINTS`` of them at evenly spaced ranks per class and feature.
These summaries are merged in two stages, per shard and then globally, so no single task receives
all of them. Each merge adds a rank error of less than ``1 / POINTS`` of the value count.

``percentile_approx`` has a similar error bound, but processes values one at a time. Across 30
features, that is more expensive than computing the exact quartiles.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, element_at, size

from neuraltable.functions.arrow import to_matrix

POINTS = 4096
SHARDS = 1024
PARTITIONS_PER_SHARD = 64

# Approximate number of values a task buffers before sorting.
SORTED_VALUES = 8_000_000

_SUMMARY = "label int, pos int, shard int, n bigint, low double, points array<double>"


def quantile_summaries(df: DataFrame, n_features: int) -> DataFrame:
    """Summarize finite values per ``label`` and ``pos``: count ``n``, minimum ``low`` and ``points``."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() // PARTITIONS_PER_SHARD % SHARDS
        for label, chunks in _buffer_by_label(batches, n_features):
            for pos in range(n_features):
                column = np.concatenate([chunk[pos] for chunk in chunks])
                values = np.sort(column[np.isfinite(column)])
                if n := len(values):
                    yield _build_summary_batch(
                        label, pos, shard, n, values[0], values[_summary_ranks(n) - 1]
                    )

    labelled_df = df.where(col("label").isNotNull()).select("label", "features")
    return (
        labelled_df.mapInArrow(summarize_partition, _SUMMARY)
        .groupBy("label", "pos", "shard")
        .applyInArrow(_merged, _SUMMARY)
        .groupBy("label", "pos")
        .applyInArrow(_merged, _SUMMARY)
        .drop("shard")
    )


def quantile(share: float) -> Column:
    """Estimate the quantile for ``share`` in (0, 1] from a summary; 1 gives the exact maximum."""
    return element_at("points", ceil(size("points") * share).cast("int"))


def _buffer_by_label(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[tuple[int, list]]:
    """Buffer chunks (one row per feature) by label, flushing after about ``SORTED_VALUES`` values."""
    buffers, n_values = defaultdict(list), 0
    for batch in batches:
        matrix = to_matrix(batch["features"], n_features)
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            buffers[label].append(matrix[labels == label].T.copy())
        n_values += matrix.size
        if n_values >= SORTED_VALUES:
            yield from buffers.items()
            buffers, n_values = defaultdict(list), 0
    yield from buffers.items()


def _merged(summaries: pa.Table) -> pa.Table:
    counts = summaries["n"].to_pylist()
    values = summaries["points"].combine_chunks().flatten().to_numpy()
    weights = np.concatenate([np.diff(_summary_ranks(n), prepend=0) for n in counts])
    order = values.argsort()
    points = values[order][
        np.searchsorted(weights[order].cumsum(), _summary_ranks(sum(counts)))
    ]
    key = (summaries[name][0].as_py() for name in ("label", "pos", "shard"))
    return pa.table(
        _build_summary_batch(
            *key, sum(counts), min(summaries["low"].to_pylist()), points
        )
    )


def _summary_ranks(n: int) -> np.ndarray:
    """Return the 1-based ranks retained in a summary of ``n`` values."""
    n_points = min(n, POINTS)
    return (np.arange(1, n_points + 1) * n + n_points - 1) // n_points


def _build_summary_batch(
    label: int, pos: int, shard: int, n: int, low: float, points: np.ndarray
) -> pa.RecordBatch:
    key_columns = dict(
        zip(("label", "pos", "shard"), np.int32([[label], [pos], [shard]]))
    )
    return pa.record_batch({**key_columns, "n": [n], "low": [low], "points": [points]})
