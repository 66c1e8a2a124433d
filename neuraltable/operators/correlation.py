"""Pairwise feature correlations, each computed over the rows where both features are finite."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from neuraltable.functions.arrow import to_matrix
from neuraltable.functions.columns import name_at
from neuraltable.model import row_blocks
from neuraltable.schema import FEATURES

# Summary statistics for a feature pair (x, y). xx, yy and xy are sums of mean-centred products.
_SUMMARY = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "low_x",
    "low_y",
    "high_x",
    "high_y",
)


def feature_correlations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the row count and Pearson's r for each feature pair.

    The correlation is null if either feature is constant over the rows where both are finite.

    Each task reduces its partition to one centred summary per pair, using a matrix product
    instead of hundreds of ``corr`` aggregates. Centred summaries merge without losing precision.
    """
    width = len(features)
    x, y = (indices.astype(np.int32) for indices in np.triu_indices(width, k=1))

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = _summarize_incomplete_rows(np.full((1, width), np.nan), x, y)
        for batch in batches:
            matrix = to_matrix(batch["features"], width)
            is_complete = np.isfinite(matrix).all(axis=1)
            incomplete = matrix[~is_complete]
            parts = [
                _summarize_incomplete_rows(incomplete[block], x, y)
                for block in row_blocks(len(incomplete))
            ]
            if is_complete.any():
                parts.append(_summarize_complete_rows(matrix[is_complete], x, y))
            summary = _merged(np.stack([summary, *parts], axis=1))
        yield pa.record_batch({"x": x, "y": y, **dict(zip(_SUMMARY, summary))})

    zero_stats = df.sparkSession.createDataFrame(pa.Table.from_batches(summarize([])))
    partials = (
        df.select("features").mapInArrow(summarize, zero_stats.schema).union(zero_stats)
    )
    n = col("n")
    window = Window.partitionBy("x", "y")

    def mean_offset(name: str) -> Column:
        return col(name) - try_divide(
            F.sum(n * col(name)).over(window), F.sum(n).over(window)
        )

    dx, dy = col("dx"), col("dy")
    norm_x = sqrt(F.sum(col("xx") + n * dx * dx))
    norm_y = sqrt(F.sum(col("yy") + n * dy * dy))
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    correlation = try_divide(F.sum(col("xy") + n * dx * dy), norm_x * norm_y)
    return (
        partials.withColumns({"dx": mean_offset("mean_x"), "dy": mean_offset("mean_y")})
        .groupBy("x", "y")
        .agg(
            name_at(features, "x").alias("feature_1"),
            name_at(features, "y").alias("feature_2"),
            F.sum(n).cast("bigint").alias("n"),
            when(both_vary, correlation).alias("correlation"),
        )
        .drop("x", "y")
    )


def _summarize_complete_rows(
    rows: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    mean = rows.mean(axis=0)
    mins = rows.min(axis=0)
    maxs = rows.max(axis=0)
    centred = rows - mean
    products = centred.T @ centred
    comoments = [products[x, x], products[y, y], products[x, y]]
    n = np.full(len(x), len(rows))
    return np.stack(
        [n, mean[x], mean[y], *comoments, mins[x], mins[y], maxs[x], maxs[y]]
    )


def _summarize_incomplete_rows(
    rows: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    is_finite = np.isfinite(rows.T)
    both_finite = is_finite[x] & is_finite[y]
    n = both_finite.sum(axis=1)
    values = np.where(both_finite, rows.T[[x, y], :], np.nan)
    means = np.nansum(values, axis=2) / np.maximum(n, 1)
    dx, dy = np.where(both_finite, values - means[:, :, None], 0)
    comoments = [np.vecdot(dx, dx), np.vecdot(dy, dy), np.vecdot(dx, dy)]
    mins = np.fmin.reduce(values, axis=2, initial=np.inf)
    maxs = np.fmax.reduce(values, axis=2, initial=-np.inf)
    return np.vstack([n, means, comoments, mins, maxs])


def _merged(parts: np.ndarray) -> np.ndarray:
    """Merge partial summaries stacked along axis 1."""
    n = parts[0]
    means = parts[1:3]
    comoments = parts[3:6]
    mins = parts[6:8]
    maxs = parts[8:]
    mean = (n * means).sum(axis=1) / np.maximum(n.sum(axis=0), 1)
    dx, dy = means - mean[:, None]
    merged_comoments = (comoments + n * np.stack([dx * dx, dy * dy, dx * dy])).sum(
        axis=1
    )
    return np.vstack(
        [n.sum(axis=0), mean, merged_comoments, mins.min(axis=1), maxs.max(axis=1)]
    )
