"""Quantiles of every position of wide vectors from mergeable sketches.

A task turns the vectors it reads into matrices with one sorted row per
position. Matrices of the same positions are merged a few dozen at a time. One
that grows beyond ``POINTS`` values keeps evenly spaced ones, each standing for
as many values as lie around it. So neither a row per value nor all values of a
position ever exist, and a merge shifts a rank by at most ``1 / (2 * POINTS)`` of
the count. The last merge is exact, so up to ``CHUNK * FAN_IN`` vectors give exact
quantiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import list_column_to_matrix, matrix_to_list_array
from cadenza.session import ship_package

POINTS = 400
# Positions of one matrix, vectors that a task turns over at a time, and matrices merged at a time.
POSITIONS, CHUNK, FAN_IN = 512, 128, 64
SKETCH = "block int, lane long, n long, positions int, points array<double>"


def merged(matrices: list[np.ndarray], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All points of sorted matrices in order, and how many values lie at or below each, row by row."""
    points = np.concatenate(matrices, axis=1)
    weights = np.concatenate([np.full(m.shape[1], n / m.shape[1]) for m, n in zip(matrices, counts, strict=True)])
    order = np.argsort(points, axis=1, kind="stable")
    return np.take_along_axis(points, order, axis=1), np.cumsum(weights[order], axis=1)


def at_ranks(points: np.ndarray, below: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The first point of each row that has at least ``ranks`` values at or below it."""
    places = np.stack([(below < r - 1e-6).sum(axis=1) for r in ranks], axis=1)
    return np.take_along_axis(points, np.minimum(places, points.shape[1] - 1), axis=1)


def compressed(matrices: list[np.ndarray], counts: list[int], size: int) -> np.ndarray:
    """One sorted matrix of at most ``size`` points per row for all of them."""
    points, below = merged(matrices, counts)
    if points.shape[1] <= size and sum(counts) == points.shape[1]:
        return points
    return at_ranks(points, below, (np.arange(size) + 0.5) / size * sum(counts))


def _matrices(table: pa.Table) -> tuple[list[np.ndarray], list[int]]:
    """Each sketch as a matrix with one row per position, and the number of values it stands for."""
    return [p.values.to_numpy().reshape(k.as_py(), -1) for p, k in zip(table["points"], table["positions"], strict=True)], table["n"].to_pylist()


def position_quantiles(vectors: DataFrame, quantiles: Sequence[float], rows: int | None = None, column: str = "features",
                       size: int = POINTS, chunk: int = CHUNK, fan_in: int = FAN_IN) -> DataFrame:
    """``pos`` and ``values``, the given quantiles of the values at each position of equally long vectors.

    Each result is a value that occurs: the first one with the wanted share of
    values at or below it. ``rows`` is a bound on the number of vectors, if known.
    Without vectors there is no row.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.count() if rows is None else rows
    lanes = max(1, -(-rows // (chunk * fan_in)))

    def turned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * 7919
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                part = np.sort(list_column_to_matrix(batch[column].slice(at, chunk)).T, axis=1)
                number += 1
                for block in range(0, len(part), POSITIONS):
                    own = part[block:block + POSITIONS]
                    yield pa.RecordBatch.from_pydict({"block": pa.array([block // POSITIONS], pa.int32()), "lane": [number % lanes], "n": [part.shape[1]],
                                                      "positions": pa.array([len(own)], pa.int32()), "points": matrix_to_list_array(own.reshape(1, -1))})

    def merge(table: pa.Table) -> pa.Table:
        found, counts = _matrices(table)
        out = compressed(found, counts, size)
        block, lane = table["block"].slice(0, 1), table["lane"].slice(0, 1)
        return pa.table({"block": block, "lane": lane, "n": [sum(counts)], "positions": pa.array([len(out)], pa.int32()),
                         "points": matrix_to_list_array(out.reshape(1, -1))})

    def finish(table: pa.Table) -> pa.Table:
        found, counts = _matrices(table)
        values = at_ranks(*merged(found, counts), np.array([max(1.0, q * sum(counts)) for q in quantiles]))
        first = table["block"][0].as_py() * POSITIONS
        return pa.table({"pos": pa.array(np.arange(first, first + len(values)), pa.int32()), "values": matrix_to_list_array(values)})

    sketches = vectors.select(column).mapInArrow(turned, SKETCH)
    while lanes > 1:
        sketches = sketches.groupBy("block", "lane").applyInArrow(merge, SKETCH)
        lanes = -(-lanes // fan_in)
        sketches = sketches.withColumn("lane", F.col("lane") % lanes)
    return sketches.groupBy("block").applyInArrow(finish, "pos int, values array<double>")
