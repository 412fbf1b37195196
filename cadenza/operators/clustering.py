"""Min-max scaling, k-means and silhouette over wide feature vectors.

Fitting uses MLlib (``MinMaxScaler``, ``KMeans``), whose aggregations
combine partial results on the executors and bring only model-sized data
(``dim`` or ``k * dim`` values) to the driver. Applying a fitted model, and
the fixed-start Lloyd rounds used for reproducible clusterings, run as
``mapInArrow`` tasks that read the model from a broadcast variable and do the
arithmetic in NumPy on whole Arrow batches.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import by_portions, list_column_to_matrix, matrix_to_list_array, portions, squared_distances
from cadenza.session import ship_package

log = logging.getLogger(__name__)


class NoValidVectors(ValueError):
    """There is no usable feature vector to fit on."""


# --------------------------------------------------------------------------- scaling


@dataclass
class Bounds:
    """Per-position minimum and maximum of the training vectors."""

    mins: np.ndarray
    maxs: np.ndarray

    @property
    def dim(self) -> int:
        return int(self.mins.shape[0])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per position; built from a single row of two arrays."""
        one = spark.createDataFrame([(self.mins.tolist(), self.maxs.tolist())],
                                    "mins array<double>, maxs array<double>")
        return (one.select(F.posexplode(F.arrays_zip("mins", "maxs")).alias("pos", "b"))
                .select(F.col("pos").cast("int").alias("pos"), F.col("b.mins").alias("min_value"),
                        F.col("b.maxs").alias("max_value")))

    @staticmethod
    def from_frame(stats: DataFrame) -> "Bounds":
        """Read bounds back from a ``pos, min_value, max_value`` table."""
        pdf = stats.orderBy("pos").toPandas()
        return Bounds(pdf["min_value"].to_numpy(np.float64), pdf["max_value"].to_numpy(np.float64))


def fit_scaler(points: DataFrame, features_col: str = "features"):
    """Fit MLlib's ``MinMaxScaler`` on an array column; returns the model.

    Raises ``NoValidVectors`` when there is no row to fit.
    """
    if points.select(features_col).isEmpty():
        raise NoValidVectors("no valid feature vector to fit the scaler on")
    vec = points.select(array_to_vector(F.col(features_col)).alias("_vec"))
    return MinMaxScaler(inputCol="_vec", outputCol="_scaled").fit(vec)


def bounds_of(model) -> Bounds:
    """The per-position bounds of a fitted MLlib ``MinMaxScalerModel``."""
    return Bounds(model.originalMin.toArray().astype(np.float64),
                  model.originalMax.toArray().astype(np.float64))


def _scaler(bounds: Bounds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_scaled`` needs: minimums, ranges, and where the range is zero."""
    rng = bounds.maxs - bounds.mins
    return bounds.mins, np.where(rng == 0, 1.0, rng), rng == 0


def _scaled(x: np.ndarray, scaler: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    mins, safe, const = scaler
    s = x - mins
    s /= safe
    s[:, const] = 0.5
    return s


def scale_rows(points: DataFrame, bounds: Bounds, features_col: str = "features",
               out_col: str = "scaled", keep: list[str] | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` per position, 0.5 where max = min.

    Values outside the bounds are not clipped. Exact division keeps every
    training value inside [0, 1].
    """
    keep = [c for c in (keep if keep is not None else points.columns) if c != features_col]
    dim = bounds.dim
    model = points.sparkSession.sparkContext.broadcast(_scaler(bounds))

    def scale(b):
        s = _scaled(list_column_to_matrix(b.column(features_col), dim), model.value)
        return pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [matrix_to_list_array(s)], names=keep + [out_col])

    schema = T.StructType([points.schema[c] for c in keep]
                          + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    ship_package(points.sparkSession)
    return points.select(*keep, features_col).mapInArrow(by_portions(scale), schema)


# --------------------------------------------------------------------------- k-means


def kmeans_mllib(points: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20,
                 tol: float = 1e-4, vec_col: str = "scaled"):
    """MLlib k-means (k-means|| start) on an array column; returns the model."""
    vec = points.select(array_to_vector(F.col(vec_col)).alias("_vec"))
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    km = KMeans(featuresCol="_vec", predictionCol="_cluster", k=k, seed=seed,
                maxIter=max_iter, tol=tol, solver="row")
    return km.fit(vec)


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = squared_distances(x, centers)
    idx = d.argmin(axis=1)  # first minimum: ties go to the lower cluster number
    return idx.astype(np.int32), d[np.arange(d.shape[0]), idx]


def assign(points: DataFrame, centers: np.ndarray, vec_col: str = "scaled",
           keep: list[str] | None = None, bounds: Bounds | None = None) -> DataFrame:
    """Nearest centre (ties to the lower number) and its squared distance.

    ``keep`` lists the columns carried through; it may include ``vec_col``.
    With ``bounds``, vectors are scaled first.
    """
    keep = list(keep if keep is not None else [c for c in points.columns if c != vec_col])
    dim = centers.shape[1]
    model = points.sparkSession.sparkContext.broadcast((centers, None if bounds is None else _scaler(bounds)))

    def run(b):
        centers, scaler = model.value
        x = list_column_to_matrix(b.column(vec_col), dim)
        idx, dist = _nearest(x if scaler is None else _scaled(x, scaler), centers)
        return pa.RecordBatch.from_arrays(
            [b.column(c) for c in keep] + [pa.array(idx, pa.int32()), pa.array(dist, pa.float64())],
            names=keep + ["cluster", "distance"])

    schema = T.StructType([points.schema[c] for c in keep]
                          + [T.StructField("cluster", T.IntegerType()),
                             T.StructField("distance", T.DoubleType())])
    ship_package(points.sparkSession)
    return points.select(*dict.fromkeys(keep + [vec_col])).mapInArrow(by_portions(run), schema)


def predict_clusters(vectors: DataFrame, bounds: Bounds, centers: np.ndarray,
                     features_col: str = "features", keep: list[str] | None = None,
                     scale: bool = True) -> DataFrame:
    """Cluster of each raw vector from a fitted scaler and centres, without refitting.

    With ``scale=False`` the raw vector goes straight to the centres, which
    were fitted on scaled vectors; that can pick a different cluster than the
    stored one and is kept only to reproduce such results.
    """
    keep = list(keep if keep is not None else [c for c in vectors.columns if c != features_col])
    return assign(vectors, centers, vec_col=features_col, keep=keep, bounds=bounds if scale else None)


def _cluster_sums(points: DataFrame, centers: np.ndarray, vec_col: str, key_col: str) -> DataFrame:
    """Per-cluster count, vector sum and sum of squared norms, plus an
    order-independent signature of the assignment.

    Each task gives at most ``k`` partial rows; the final combine is a small
    aggregate.
    """
    k, dim = centers.shape
    model = points.sparkSession.sparkContext.broadcast(centers)

    def run(batches):
        n, sig, total, sq = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dim)), np.zeros(k)
        for b in portions(batches):
            x = list_column_to_matrix(b.column(vec_col), dim)
            idx, _ = _nearest(x, model.value)
            h = b.column(key_col).to_numpy(zero_copy_only=False).astype(np.int64)
            mix = ((h ^ (idx.astype(np.int64) * 0x9E3779B1)) & 0xFFFFFFFF)
            norms = np.einsum("ij,ij->i", x, x)
            for c in np.unique(idx):
                m = idx == c
                n[c] += m.sum()
                sig[c] += mix[m].sum()
                total[c] += x[m].sum(axis=0)
                sq[c] += norms[m].sum()
        cl = np.flatnonzero(n)
        if len(cl):
            yield pa.RecordBatch.from_arrays(
                [pa.array(cl, pa.int32()), pa.array(n[cl]), pa.array(sig[cl]), matrix_to_list_array(total[cl]), pa.array(sq[cl])],
                names=["cluster", "n", "sig", "total", "sq"])

    schema = "cluster int, n long, sig long, total array<double>, sq double"
    ship_package(points.sparkSession)
    return (points.select(vec_col, key_col).mapInArrow(run, schema)
            .groupBy("cluster")
            .agg(F.sum("n").alias("n"), F.sum("sig").alias("sig"), F.sum("sq").alias("sq"),
                 Summarizer.sum(array_to_vector("total")).alias("total")))


@dataclass
class ClusterStats:
    """Per-cluster count, vector sum and sum of squared norms, and the assignment fingerprint."""

    clusters: np.ndarray  # cluster numbers present
    n: np.ndarray
    total: np.ndarray  # (len(clusters), dim)
    sq: np.ndarray
    sig: int


def _collect_stats(stats: DataFrame) -> ClusterStats:
    rows = sorted(stats.collect(), key=lambda r: r["cluster"])
    if not rows:
        return ClusterStats(np.zeros(0, np.int32), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0)
    return ClusterStats(np.array([r["cluster"] for r in rows], np.int32),
                        np.array([r["n"] for r in rows], np.float64),
                        np.vstack([r["total"].toArray() for r in rows]),
                        np.array([r["sq"] for r in rows], np.float64),
                        int(sum(r["sig"] for r in rows)))


def point_keys(points: DataFrame, id_col: str, out_col: str = "_key") -> DataFrame:
    """Add a 64-bit hash of the point id, used to fingerprint assignments."""
    return points.withColumn(out_col, F.xxhash64(F.col(id_col)))


@dataclass
class LloydResult:
    """Centres after Lloyd rounds, the rounds taken and whether the assignment settled."""

    centers: np.ndarray
    rounds: int
    converged: bool
    stats: "ClusterStats"  # per-cluster sums of the assignment under ``centers``

    @property
    def sizes(self) -> dict[int, int]:
        return {int(c): int(n) for c, n in zip(self.stats.clusters, self.stats.n)}


def lloyd(points: DataFrame, centers: np.ndarray, vec_col: str = "scaled",
          key_col: str = "_key", max_rounds: int | None = 20) -> LloydResult:
    """Lloyd rounds from the given centres until no assignment changes.

    Each round is one pass: assign every point to its nearest centre (ties to
    the lower number) and sum the members of each cluster; an empty cluster
    keeps its centre. The loop stops when an assignment repeats or after
    ``max_rounds`` rounds; ``None`` sets no limit, and the rounds still end,
    because each one lowers the cost. ``points`` should be materialised
    first, since every round reads it.
    """
    centers = np.array(centers, dtype=np.float64, copy=True)
    seen: set[int] = set()
    while True:
        st = _collect_stats(_cluster_sums(points, centers, vec_col, key_col))
        if st.sig in seen or len(seen) == max_rounds:
            return LloydResult(centers, len(seen), st.sig in seen, st)
        seen.add(st.sig)
        for c, n, tot in zip(st.clusters, st.n, st.total):
            centers[c] = tot / n


def lloyd_no_empty(points: DataFrame, centers: np.ndarray, vec_col: str = "scaled",
                   key_col: str = "_key", max_rounds: int | None = None, k: int | None = None) -> LloydResult:
    """Lloyd rounds to ``k`` clusters that refill a cluster left empty.

    An empty cluster's centre moves to the point farthest from its own
    centre (found with a top-m query, so only m vectors reach the driver) and
    the rounds continue, so all clusters stay populated unless there are
    fewer distinct points than centres. Fewer than ``k`` starting centres
    count as empty clusters.
    """
    missing = max(0, (k or 0) - len(centers))
    res = lloyd(points, np.vstack([centers, np.repeat(centers[:1], missing, axis=0)]), vec_col, key_col, max_rounds)
    while True:
        present = {int(c) for c in res.stats.clusters}
        empty = [c for c in range(len(res.centers)) if c not in present]
        if not empty:
            break
        far = (assign(points, res.centers, vec_col=vec_col, keep=[vec_col])
               .orderBy(F.col("distance").desc()).limit(len(empty)).collect())
        far = [r for r in far if r["distance"] > 0]
        if not far:
            break
        moved = res.centers.copy()
        for c, row in zip(empty, far):
            moved[c] = np.asarray(row[vec_col], dtype=np.float64)
        res = lloyd(points, moved, vec_col, key_col, max_rounds)
    return res


def stats_cost(st: ClusterStats) -> float:
    """Sum of squared distances of points to their cluster means, from cluster sums."""
    if not len(st.n):
        return 0.0
    return float(np.sum(st.sq - np.einsum("ij,ij->i", st.total, st.total) / st.n))


def bisecting_mllib(points: DataFrame, k: int = 5, seed: int = 42, vec_col: str = "scaled"):
    """MLlib bisecting k-means on an array column; returns the model."""
    vec = points.select(array_to_vector(F.col(vec_col)).alias("_vec"))
    return BisectingKMeans(featuresCol="_vec", predictionCol="_cluster", k=k, seed=seed, maxIter=BISECTING_ROUNDS).fit(vec)


# MLlib runs all of these rounds at every split; those that follow the last split settle the rest.
BISECTING_ROUNDS = 5

# Ways to place the starting centres before Lloyd rounds.
STARTS = ("kmeans||", "bisecting")


def kmeans_best_start(points: DataFrame, k: int, seed: int = 42, starts: tuple[str, ...] = STARTS,
                      max_iter: int = 20, tol: float = 1e-4, vec_col: str = "scaled",
                      refine_rounds: int | None = None, parallel: int = 2):
    """K-means from several starts, each refined to a fixed point; the lowest
    cost wins (ties to the earlier start).

    ``kmeans||`` is MLlib's k-means with its k-means|| initialisation;
    ``bisecting`` takes the centres of MLlib's bisecting k-means. On wide,
    noisy vectors a k-means|| start often puts two centres in one group and
    one centre over two groups, a fixed point Lloyd rounds cannot leave;
    splitting the largest cluster first avoids it. The starts run
    concurrently from driver threads. Returns ``(LloydResult, MLlib model)``.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(kind: str):
        if kind == "kmeans||":
            model = kmeans_mllib(points, k=k, seed=seed, max_iter=max_iter, tol=tol, vec_col=vec_col)
        elif kind == "bisecting":
            model = bisecting_mllib(points, k=k, seed=seed, vec_col=vec_col)
        else:
            raise ValueError(f"unknown start {kind!r}; use one of {STARTS}")
        res = lloyd_no_empty(points, np.array(model.clusterCenters(), dtype=np.float64),
                             vec_col=vec_col, max_rounds=refine_rounds, k=k)
        return stats_cost(res.stats), res, model

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(starts)))) as pool:
        results = list(pool.map(one, starts))
    best = min(range(len(results)), key=lambda i: (results[i][0], i))
    return results[best][1], results[best][2]


def drop_empty(res: LloydResult) -> tuple[np.ndarray, ClusterStats]:
    """Centres and stats of the non-empty clusters, renumbered 0..m-1 in order.

    An empty cluster's centre is nearer to no point than its assigned centre
    (else that point would have joined it), so dropping it keeps every
    assignment.
    """
    keep = [int(c) for c in res.stats.clusters]
    st = res.stats
    return res.centers[keep], ClusterStats(np.arange(len(keep), dtype=np.int32), st.n, st.total, st.sq, st.sig)


def centers_frame(spark: SparkSession, centers: np.ndarray, sizes: dict[int, int] | None = None) -> DataFrame:
    """Centres as a ``cluster, center, size`` table (k rows)."""
    rows = [(int(i), [float(v) for v in c], int(sizes.get(i, 0)) if sizes is not None else None)
            for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size long")


def centers_from_frame(centers: DataFrame) -> np.ndarray:
    """Centres read back from a ``cluster, center`` table, in cluster order."""
    rows = sorted(centers.select("cluster", "center").collect(), key=lambda r: r["cluster"])
    return np.array([r["center"] for r in rows], dtype=np.float64)


def _silhouette_kernel(st: ClusterStats):
    """A function scoring the silhouette of a batch of points from cluster sums."""
    k = len(st.clusters)
    pos = {int(c): i for i, c in enumerate(st.clusters)}
    n, tot, sq = st.n, st.total, st.sq

    def score(x: np.ndarray, cl: np.ndarray) -> np.ndarray | None:
        rows = len(cl)
        if k < 2:
            return None
        xx = np.einsum("ij,ij->i", x, x)
        mean_d = xx[:, None] + (sq / n)[None, :] - 2.0 * (x @ tot.T) / n[None, :]
        own = np.array([pos[int(c)] for c in cl], dtype=np.int64)
        own_n = n[own]
        a = np.where(own_n > 1, mean_d[np.arange(rows), own] * own_n / np.maximum(own_n - 1, 1), 0.0)
        other = mean_d.copy()
        other[np.arange(rows), own] = np.inf
        bmin = other.min(axis=1)
        den = np.maximum(a, bmin)
        sv = np.where(den > 0, (bmin - a) / np.where(den > 0, den, 1.0), 0.0)
        return np.where(own_n > 1, sv, 0.0)
    return score


def assign_with_silhouette(points: DataFrame, centers: np.ndarray, stats: ClusterStats,
                           vec_col: str = "scaled", keep: list[str] | None = None) -> DataFrame:
    """Nearest centre, squared distance and silhouette of each point in one pass.

    ``stats`` must be the cluster sums of the assignment these centres give
    (as returned by ``lloyd``), so no separate statistics pass is needed.
    """
    keep = list(keep if keep is not None else [c for c in points.columns if c != vec_col])
    dim = centers.shape[1]
    model = points.sparkSession.sparkContext.broadcast((centers, stats))

    def run(b):
        centers, stats = model.value
        x = list_column_to_matrix(b.column(vec_col), dim)
        idx, dist = _nearest(x, centers)
        sv = _silhouette_kernel(stats)(x, idx)
        sil = pa.nulls(len(idx), pa.float64()) if sv is None else pa.array(sv, pa.float64())
        return pa.RecordBatch.from_arrays(
            [b.column(c) for c in keep] + [pa.array(idx, pa.int32()), pa.array(dist, pa.float64()), sil],
            names=keep + ["cluster", "distance", "silhouette"])

    schema = T.StructType([points.schema[c] for c in keep]
                          + [T.StructField("cluster", T.IntegerType()),
                             T.StructField("distance", T.DoubleType()),
                             T.StructField("silhouette", T.DoubleType())])
    ship_package(points.sparkSession)
    return points.select(*dict.fromkeys(keep + [vec_col])).mapInArrow(by_portions(run), schema)


def silhouette_summary(scored: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Mean silhouette per cluster and over all points (the row with null cluster)."""
    return (scored.rollup(cluster_col)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("silhouette").alias("silhouette"))
            .select(F.col(cluster_col).alias("cluster"), "n", "silhouette"))
