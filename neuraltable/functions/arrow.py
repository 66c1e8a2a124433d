"""Move vectors between Arrow columns and NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector. Nulls become NaN, and so does a whole vector of another length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    fits = vectors.value_lengths().fill_null(-1).to_numpy() == width
    if fits.all():
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    matrix = np.full((len(vectors), width), np.nan)
    matrix[fits] = to_matrix(vectors.filter(fits), width)
    return matrix


def to_lists(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """One list per row, nested as deeply as ``values`` is; null where ``missing``."""
    if values.ndim == 1:
        return pa.array(values)
    n_rows, length, *inner = values.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * length,
        to_lists(values.reshape(n_rows * length, *inner)),
        mask=None if missing is None else pa.array(missing),
    )


def true_positions(flags: np.ndarray) -> pa.ListArray:
    """For each row of a boolean matrix, the ascending positions that are true."""
    offsets = np.concatenate([[0], flags.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(flags)[1].astype(np.int32))
