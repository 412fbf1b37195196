"""Exact lists of the most similar directions among short vectors, without scoring every pair.

Candidates are sorted into tiles of neighbouring directions. No member of a tile
can be more similar to a query than the tile's edge is, so a query only scores
tiles that may still improve its list. Candidates go out in portions of bounded
size, as broadcasts, to where the queries lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import list_column_to_matrix
from cadenza.session import ship_package
from cadenza.sources.tables import stored

# Numbers in one broadcast of candidates (32 MB).
PORTION_VALUES = 2**22
# Candidates in a tile, queries scored at a time and queries of one task.
TILE, ROWS, TASK_ROWS = 256, 2048, 8192
# Digits of a similarity; less is rounding, which must not decide between equal vectors.
DIGITS = 12


def _directions(x: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return np.where(norm > 0, x / np.where(norm > 0, norm, 1.0), 0.0)


def tiles(x: np.ndarray) -> list[np.ndarray]:
    """The rows of ``x`` in groups of at most ``TILE``, halved again and again along the widest position."""
    groups, done = [np.arange(len(x))], []
    while groups:
        rows = groups.pop()
        if len(rows) <= TILE:
            done.append(rows)
            continue
        part, half = x[rows], len(rows) // 2
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], half)
        groups += [rows[order[:half]], rows[order[half:]]]
    return done


def nearest(queries: np.ndarray, candidates: np.ndarray, groups: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``n`` most similar candidates of each query, ties to the earlier one.

    All vectors have length 1 or 0. Returns similarities (``-inf`` where there are too
    few candidates), positions, and the number of pairs that were scored.
    """
    middle = _directions(np.stack([candidates[rows].mean(axis=0) for rows in groups]))
    # The least similarity to the middle of any member; a zero vector has 0, as with every query.
    edge = np.clip([(candidates[rows] @ m).min() for rows, m in zip(groups, middle, strict=True)], -1.0, 1.0)
    to_middle = np.clip(queries @ middle.T, -1.0, 1.0)
    most = to_middle * edge + np.sqrt((1 - to_middle**2) * (1 - edge**2))
    most = np.where(to_middle >= edge, 1.0, most) + 1e-9
    best, at, scored = np.full((len(queries), n), -np.inf), np.full((len(queries), n), len(candidates)), 0

    def score(rows: np.ndarray, tile: int) -> None:
        nonlocal scored
        members = groups[tile]
        found = queries[rows] @ candidates[members].T
        scored += found.size
        better = found.max(axis=1) >= best[rows, -1] - 10.0**-DIGITS
        rows, found = rows[better], np.round(found[better], DIGITS)
        both = np.concatenate([best[rows], found], axis=1)
        places = np.concatenate([at[rows], np.broadcast_to(members, found.shape)], axis=1)
        order = np.lexsort((places, -both), axis=1)[:, :n]
        best[rows], at[rows] = np.take_along_axis(both, order, axis=1), np.take_along_axis(places, order, axis=1)

    first = to_middle.argmax(axis=1)
    for tile in np.unique(first):
        score(np.flatnonzero(first == tile), tile)
    for tile in range(len(groups)):
        rows = np.flatnonzero((most[:, tile] >= best[:, -1]) & (first != tile))
        if len(rows):
            score(rows, tile)
    return best, at, scored


def most_similar(queries: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """The ``n`` other items with the highest cosine similarity to each query: ``query, neighbor, score, rank``.

    Both tables have a ``key`` of one type and a vector ``vec`` of one length.
    Equal similarities go to the smaller key. A zero vector has similarity 0
    with everything. An item with the query's own key isn't listed.
    """
    spark = queries.sparkSession
    ship_package(spark)
    key = T.StructField("query", queries.schema["key"].dataType)
    found = T.StructType([key, T.StructField("neighbor", key.dataType), T.StructField("score", T.DoubleType())])
    items = stored(items.select("key", "vec"), "similar-items")
    size = items.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    portions = math.ceil(size[0] * (size[1] or 0) / PORTION_VALUES)
    asked = queries.select("key", "vec").repartition(max(spark.sparkContext.defaultParallelism, math.ceil(queries.count() / TASK_ROWS)))

    def search(portion: int) -> DataFrame:
        table = items.filter(F.pmod(F.xxhash64("key"), F.lit(portions)) == portion).toArrow().sort_by("key").combine_chunks()
        vectors = _directions(list_column_to_matrix(table["vec"]))
        part = spark.sparkContext.broadcast((vectors, tiles(vectors), table["key"].combine_chunks()))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, groups, keys = part.value
            for whole in batches:
                for begin in range(0, whole.num_rows if len(keys) else 0, ROWS):
                    batch = whole.slice(begin, ROWS)
                    # One more, because a query may find itself.
                    best, at, _ = nearest(_directions(list_column_to_matrix(batch["vec"])), vectors, groups, n + 1)
                    row, place = np.nonzero(np.isfinite(best))
                    yield pa.RecordBatch.from_arrays(
                        [batch["key"].take(pa.array(row)), keys.take(pa.array(at[row, place])), pa.array(best[row, place])], names=found.names)

        return asked.mapInArrow(run, found)

    lists = reduce(DataFrame.unionByName, map(search, range(portions)), spark.createDataFrame([], found))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), "neighbor")
    return lists.filter("query <> neighbor").withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
