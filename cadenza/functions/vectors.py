"""Conversions between Arrow list columns and NumPy matrices.

Used inside ``mapInArrow`` tasks so that wide vectors move between the JVM
and NumPy as contiguous buffers, without a Python object per element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Numbers of the differences that are held at a time.
DIFFERENCES = 2**19
# Bytes of a batch that a task works on at a time.
PORTION_BYTES = 2**23


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in small parts, so that copies made while working on them stay small."""
    for batch in batches:
        rows = max(1, PORTION_BYTES * batch.num_rows // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def by_portions(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to small parts of each batch."""
    return lambda batches: map(work, portions(batches))


def list_column_to_matrix(col: pa.Array | pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """A list<double> column of equal-length, null-free rows as an (n, dim) array."""
    if isinstance(col, pa.ChunkedArray):
        col = pa.concat_arrays(col.chunks) if col.num_chunks != 1 else col.chunk(0)
    n = len(col)
    if n == 0:
        return np.zeros((0, dim or 0), dtype=np.float64)
    offsets = np.asarray(col.offsets)
    start = offsets[0]
    width = (offsets[-1] - start) // n
    if dim is not None and width != dim:
        raise ValueError(f"expected vectors of {dim} values, got rows of width {width}")
    flat = col.values[start:offsets[-1]].to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if not np.all(np.diff(offsets) == width):
        raise ValueError("vectors in one batch have different lengths")
    return flat.reshape(n, width)


def matrix_to_list_array(mat: np.ndarray, value_type: pa.DataType = pa.float64()) -> pa.ListArray:
    """An (n, d) matrix as a list column with one list per row."""
    n, d = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32) if n else np.zeros(1, np.int32))
    values = pa.array(np.ascontiguousarray(mat).reshape(-1), type=value_type)
    return pa.ListArray.from_arrays(offsets, values)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance from every point to every center, (n, k).

    Differences are formed explicitly, one center at a time, so a point that
    equals a center gets exactly zero instead of a cancellation residue. A few
    points are taken at a time, so memory doesn't grow with the batch.
    """
    out = np.empty((points.shape[0], centers.shape[0]), dtype=np.float64)
    rows = max(1, DIFFERENCES // max(1, points.shape[1]))
    for at in range(0, points.shape[0], rows):
        for j in range(centers.shape[0]):
            diff = points[at:at + rows] - centers[j]
            out[at:at + rows, j] = np.einsum("ij,ij->i", diff, diff)
    return out
