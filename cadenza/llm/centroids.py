"""K-means over integer vectors with a vantage-point tree, exact to the last digit.

Each round puts the centroids into a vantage-point tree and broadcasts it. A
node holds one centroid and splits the others into those near it and those far
from it. A vector looks first where its nearest centroid may be closest, and
leaves out every part of the tree that is too far away by the triangle
inequality. Parts at exactly the best distance are still searched, so ties go to
the smaller number. Distances are sums of integers: the result doesn't depend on
how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import ship_package
from cadenza.sources.tables import read_table, stored

# Scaled components are held within this, so that squared distances of up to 64 components fit 64 bits.
LIMIT = 2**27
# Vectors searched at a time within a task.
ROWS = 4096


@dataclass
class VantageTree:
    """Centroids by node: node ``i`` holds centroid ``centroid[i]``.

    ``children[i]`` lists its subtrees as ``(node, least, greatest)``, with the
    range of distances from the node's centroid to those in the subtree.
    """

    points: np.ndarray
    centroid: list[int]
    children: list[list[tuple[int, float, float]]]

    @staticmethod
    def build(points: np.ndarray) -> "VantageTree":
        tree = VantageTree(points, [], [])
        if len(points):
            tree._grow(np.arange(len(points)))
        return tree

    def _grow(self, members: np.ndarray) -> int:
        node, rest = len(self.centroid), members[1:]
        self.centroid.append(int(members[0]))
        self.children.append([])
        away = np.sqrt(squared(self.points[rest], self.points[members[0]]))
        order = np.argsort(away, kind="stable")
        for part in (order[:(len(order) + 1) // 2], order[(len(order) + 1) // 2:]):
            if len(part):
                child = self._grow(rest[part])
                self.children[node].append((child, float(away[part[0]]), float(away[part[-1]])))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector (ties: the smaller), and the squared distance.

        All vectors search at the same time, each in its own order: every step
        takes the open node with the lowest bound for each vector.
        """
        n = len(vectors)
        best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.points))
        bound = np.full((n, len(self.centroid)), np.inf)
        bound[:, 0] = 0
        searching = np.arange(n)
        while len(searching):
            node = bound[searching].argmin(axis=1)
            low = bound[searching, node]
            # A little slack for rounded square roots; a node at the same distance is still searched.
            may = low <= np.sqrt(best[searching].astype(np.float64)) * (1 + 1e-12) + 1e-6
            searching, node, low = searching[may], node[may], low[may]
            for at in np.unique(node):
                here = node == at
                rows, centroid = searching[here], self.centroid[at]
                exact = squared(vectors[rows], self.points[centroid])
                closer = (exact < best[rows]) | ((exact == best[rows]) & (centroid < number[rows]))
                best[rows[closer]], number[rows[closer]] = exact[closer], centroid
                bound[rows, at] = np.inf
                away = np.sqrt(exact)
                for child, least, greatest in self.children[at]:
                    bound[rows, child] = np.maximum(low[here], np.maximum(away - greatest, least - away))
        return number, best


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of integer vectors to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def integer_points(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the vector times ``scale`` rounded down; others than whole finite vectors are left out."""
    whole = (F.size("embedding") == dimension) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    point = F.transform("embedding", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.filter(whole).select("vec_id", point.alias("point"))


def _assigned(batches: Iterable[pa.RecordBatch], tree: VantageTree) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            vectors = batch["point"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            yield batch, vectors, *tree.nearest(vectors)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of the vectors nearest to each, rounded down; one without vectors stays."""
    tree = points.sparkSession.sparkContext.broadcast(VantageTree.build(centroids))
    k, dimension = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimension), np.int64), np.zeros(k, np.int64)
        for _, vectors, number, _ in _assigned(batches, tree.value):
            np.add.at(total, number, vectors)
            count += np.bincount(number, minlength=k)
        some = np.repeat(np.flatnonzero(count), dimension)
        yield pa.RecordBatch.from_pydict({"cluster": some, "at": np.tile(np.arange(dimension), len(some) // dimension),
                                          "total": total[count > 0].ravel(), "n": count[some]})

    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    out = centroids.copy()
    for r in points.select("point").mapInArrow(sums, "cluster long, at long, total long, n long").groupBy("cluster", "at").agg(exact("total"), exact("n")).collect():
        out[r["cluster"], r["at"]] = int(r["total"]) // int(r["n"])
    tree.unpersist()
    return out


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimension: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the rows ``vec_id, embedding`` around ``k`` centroids.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared,
    on the integer grid), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256``. The first centroids
    are the vectors whose ids have the smallest hashes with the ``seed``.

    Null vectors, and those with another length or with a null, infinite or NaN
    component, give no row. Repeated rows and ids count each time, and a null id
    is an id like others. With fewer than ``k`` vectors, each is a centroid; an
    empty table gives an empty result. Components beyond 2**27 after scaling are
    set to that. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = stored(integer_points(vectors, dimension, scale), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(k).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(len(first), dimension)
    for _ in range(rounds if len(first) else 0):
        centroids = moved(points, centroids)
    tree = spark.sparkContext.broadcast(VantageTree.build(centroids))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, number, distance in _assigned(batches, tree.value):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    found = stored(points.mapInArrow(assign, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "assigned")
    marks = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row per centroid.
    clusters = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), mark) for i, mark in marks],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
