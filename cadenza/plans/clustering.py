"""The track clustering job and the queries that read its stored outputs.

``run_clustering`` profiles the feature store, quarantines unusable
documents, fits a min-max scaler and k-means (MLlib's k-means|| start,
refined by Lloyd rounds until no assignment changes, so the result is a
k-means fixed point), scores the silhouette and writes everything as tables:

* ``profile``, ``feature_sizes``, ``quarantine``
* ``scaler_stats`` (pos, min_value, max_value) and the saved MLlib scaler
* ``scaled`` (one scaled vector per valid document)
* ``assignments`` (partitioned by cluster) and ``centers``
* ``silhouette`` (per cluster and overall) and the saved MLlib k-means model

Queries such as recommendations read these tables rather than refitting.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.columns import FEATURE_DIM, is_valid_vector
from cadenza.operators import clustering as C
from cadenza.operators import featurestore as FS
from cadenza.operators.quantiles import position_quantiles
from cadenza.operators.joins import join_splitting_hot
from cadenza.plans.workspace import once, run_concurrently, run_folder, write_table
from cadenza.sources.tables import read_table, stored, table_path

log = logging.getLogger(__name__)

POINT_COLUMNS = ["oid", "filename", "extracted_at", "genre"]


def vector_problem(dim: int):
    """Why a document's vector cannot be clustered, or null when it can."""
    return (F.when(F.col("features").isNull(), F.lit("no_features"))
            .when(F.size("features") != dim, F.lit("wrong_length"))
            .when(F.exists("features", lambda x: x.isNull()), F.lit("null_element"))
            .when(~is_valid_vector("features", dim), F.lit("not_finite")))


@dataclass
class ScaledStore:
    """Fitted bounds and the scaled vectors of every valid document."""

    folder: str
    bounds: C.Bounds
    n_points: int

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "ScaledStore":
        """A store that an earlier run wrote to ``folder``."""
        store = ScaledStore(folder, C.Bounds.from_frame(spark.read.parquet(f"{folder}/scaler_stats")), 0)
        store.n_points = store.scaled(spark).count()
        return store

    def scaled(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/scaled")

    def scaler_stats(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/scaler_stats")


@dataclass
class ClusteringRun:
    """Where a clustering run wrote its tables, with model-sized results."""

    folder: str
    store: ScaledStore
    centers: np.ndarray
    sizes: dict[int, int]
    rounds: int
    converged: bool
    silhouette: float | None
    report: dict = field(default_factory=dict)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "ClusteringRun":
        """A clustering that an earlier run wrote to ``folder``, ready to answer requests."""
        report = json.loads(spark.read.text(f"{folder}/report").first()[0])
        return ClusteringRun(folder, ScaledStore.load(spark, report["scaled_folder"]),
                             C.centers_from_frame(spark.read.parquet(f"{folder}/centers")),
                             {int(c): n for c, n in report["clusters"].items()}, report["refine_rounds"],
                             report["converged"], report["silhouette"], report)

    def assignments(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/assignments")

    def centers_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/centers")

    def silhouette_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/silhouette")


def fit_and_scale(spark: SparkSession, docs: DataFrame, folder: str,
                  dim: int = FEATURE_DIM) -> ScaledStore:
    """Fit the scaler on valid documents and store their scaled vectors."""
    valid = FS.valid_documents(docs, dim).select(*POINT_COLUMNS, "features")
    model = C.fit_scaler(valid)
    bounds = C.bounds_of(model)
    pts = C.point_keys(valid, "oid")
    n_points, _, _ = run_concurrently(
        lambda: write_table(C.scale_rows(pts, bounds, keep=POINT_COLUMNS + ["_key"]), f"{folder}/scaled").count(),
        lambda: write_table(bounds.to_frame(spark), f"{folder}/scaler_stats"),
        lambda: model.write().save(f"{folder}/scaler_model"))
    return ScaledStore(folder, bounds, n_points)


def check_documents(docs: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """One narrow row per document: oid, filename, vector length and the
    reason its vector cannot be clustered (null when it can)."""
    return FS.with_oid(docs).select("oid", "filename", FS.feature_size("features").alias("feature_size"),
                                    vector_problem(dim).alias("reason"))


def run_clustering(spark: SparkSession, docs: DataFrame, folder: str, dim: int = FEATURE_DIM,
                   k: int = 5, seed: int = 42, max_iter: int = 20, tol: float = 1e-4,
                   refine_rounds: int | None = None, store: ScaledStore | None = None,
                   starts: tuple[str, ...] = C.STARTS) -> ClusteringRun:
    """Profile, validate, scale, cluster, evaluate and store the feature store.

    Wide vectors are read four times: once to check every document (the
    narrow result gives the profile, the length histogram and the
    quarantine), once to fit the scaler, once to scale, and once more for
    the final assignment and silhouette; k-means reads the stored scaled
    vectors. K-means runs from each of ``starts`` (MLlib's k-means|| and
    bisecting k-means) to a fixed point and keeps the one of lowest cost.
    Raises ``ValueError`` when no valid vector remains.
    """
    schema = [(f.name, f.dataType.simpleString()) for f in docs.schema.fields]
    checked = write_table(check_documents(docs, dim), f"{folder}/checked")
    counts = checked.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("reason").isNull()).alias("valid")).first()
    profile = [(i + 1, name, dtype, counts["rows"]) for i, (name, dtype) in enumerate(schema)]
    profile_df = spark.createDataFrame(profile, "position int, column_name string, data_type string, row_count long")
    run_concurrently(
        lambda: write_table(profile_df, f"{folder}/profile"),
        lambda: write_table(checked.groupBy("feature_size").agg(F.count(F.lit(1)).alias("n")),
                            f"{folder}/feature_sizes"),
        lambda: write_table(checked.filter(F.col("reason").isNotNull()), f"{folder}/quarantine"))
    if not counts["valid"]:
        raise C.NoValidVectors(f"no feature vector of exactly {dim} finite values; nothing to cluster")

    if store is None:
        store = fit_and_scale(spark, docs, folder, dim)
    scaled = store.scaled(spark)

    res, model = C.kmeans_best_start(scaled, k, seed, starts, max_iter=max_iter, tol=tol,
                                     refine_rounds=refine_rounds)
    model.write().save(f"{folder}/kmeans_model")
    centers, stats = C.drop_empty(res)
    sizes = {int(c): int(n) for c, n in zip(stats.clusters, stats.n)}

    assigned = write_table(C.assign_with_silhouette(scaled, centers, stats, keep=POINT_COLUMNS),
                           f"{folder}/assignments", partition_by=["cluster"])
    _, sil = run_concurrently(
        lambda: write_table(C.centers_frame(spark, centers, sizes), f"{folder}/centers"),
        lambda: write_table(C.silhouette_summary(assigned), f"{folder}/silhouette"))
    overall = sil.filter(F.col("cluster").isNull()).select("silhouette").first()
    silhouette = None if overall is None else overall[0]

    report = {
        "schema": schema,
        "row_count": int(counts["rows"]),
        "feature_sizes_table": f"{folder}/feature_sizes",
        "scaled_folder": store.folder,
        "valid_points": store.n_points,
        "clusters": {str(c): n for c, n in sizes.items()},
        "refine_rounds": res.rounds,
        "converged": res.converged,
        "silhouette": silhouette,
    }
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1) \
        .write.text(f"{folder}/report")
    log.info("clustering report: %s", report)
    return ClusteringRun(folder, store, centers, sizes, res.rounds, res.converged, silhouette, report)


# --------------------------------------------------------------------------- shared stages


def scaled_store(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> ScaledStore:
    """Scaler fitted on the data folder's feature store, computed once; null without valid vectors."""
    def build(folder: str) -> ScaledStore | None:
        try:
            return fit_and_scale(spark, read_table(spark, data_dir, "track_features"), folder, dim)
        except C.NoValidVectors:
            log.warning("no valid feature vector in %s", data_dir)
            return None
    return once(spark, "scaled", [table_path(data_dir, "track_features")], [dim], build, ScaledStore.load)


def clustering(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM, k: int = 5,
               seed: int = 42) -> ClusteringRun:
    """The stored clustering of the data folder, run once for its present feature store."""
    def build(folder: str) -> ClusteringRun:
        return run_clustering(spark, read_table(spark, data_dir, "track_features"), folder, dim, k, seed,
                              store=scaled_store(spark, data_dir, dim))
    return once(spark, "clustering", [table_path(data_dir, "track_features")], [dim, k, seed], build, ClusteringRun.load)


# --------------------------------------------------------------------------- queries


def cluster_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the valid feature vectors into 5 groups; one row per clustered document."""
    return clustering(spark, data_dir).assignments(spark).select("oid", "filename", "cluster")


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position minimum and maximum over the valid vectors (empty when there are none)."""
    store = scaled_store(spark, data_dir)
    if store is None:
        log.warning("no valid feature vector: the scaler has no bounds")
        return spark.createDataFrame([], "pos int, min_value double, max_value double")
    return store.scaler_stats(spark)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid vector rescaled to [0, 1] per position."""
    store = scaled_store(spark, data_dir)
    if store is None:
        return spark.createDataFrame([], "oid string, scaled array<double>")
    return store.scaled(spark).select("oid", "scaled")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted cluster centres with their sizes."""
    return clustering(spark, data_dir).centers_table(spark).select("cluster", "center", "size")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centre and squared distance for every valid document."""
    return clustering(spark, data_dir).assignments(spark).select("oid", "filename", "cluster", "distance")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette per cluster and overall (null cluster)."""
    return clustering(spark, data_dir).silhouette_table(spark)


def cluster_members(spark: SparkSession, data_dir: str, cluster: int = 0) -> DataFrame:
    """The documents of one cluster with their unscaled vectors."""
    run = clustering(spark, data_dir)
    members = run.assignments(spark).filter(F.col("cluster") == cluster).select("oid", "filename", "cluster")
    docs = FS.with_oid(read_table(spark, data_dir, "track_features")).select("oid", "features")
    return members.join(docs, "oid").select("oid", "filename", "cluster", "features")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, distinct file names and distinct genres per cluster."""
    return (clustering(spark, data_dir).assignments(spark).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 F.count_distinct("filename").alias("n_filenames"),
                 F.count_distinct("genre").alias("n_genres")))


def cluster_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster by genre counts with each genre's share of its cluster."""
    counts = (clustering(spark, data_dir).assignments(spark)
              .groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("cluster")))


def kmeans_fixed_init(spark: SparkSession, data_dir: str, k: int = 5, max_rounds: int = 20) -> DataFrame:
    """Reproducible k-means: start from the points of the ``k`` smallest oids."""
    store = scaled_store(spark, data_dir)
    if store is None or store.n_points < k:
        raise ValueError(f"fixed-start k-means needs at least {k} valid points")
    scaled = store.scaled(spark)
    start_rows = scaled.orderBy("oid").limit(k).select("oid", "scaled").collect()
    start = np.array([r["scaled"] for r in sorted(start_rows, key=lambda r: r["oid"])], dtype=np.float64)
    res = C.lloyd(scaled, start, max_rounds=max_rounds)
    return C.assign(scaled, res.centers, keep=["oid"]).select("oid", "cluster")


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(2, 11)),
                   seed: int = 42, parallel: int = 3) -> DataFrame:
    """Cost and silhouette of a k-means fit for each cluster count in ``ks``.

    The fits are independent, so up to ``parallel`` of them are submitted
    at once from driver threads and share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    store = scaled_store(spark, data_dir)
    if store is None:
        return spark.createDataFrame([], "k int, cost double, silhouette double")
    scaled = store.scaled(spark)

    def fit(k: int) -> tuple[int, float, float | None]:
        res, _ = C.kmeans_best_start(scaled, k, seed, parallel=1)
        centers, stats = C.drop_empty(res)
        scored = C.assign_with_silhouette(scaled, centers, stats, keep=["oid"])
        agg = scored.agg(F.sum("distance").alias("cost"), F.avg("silhouette").alias("sil")).first()
        return int(k), float(agg["cost"] or 0.0), None if agg["sil"] is None else float(agg["sil"])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(ks)))) as pool:
        rows = list(pool.map(fit, ks))
    return spark.createDataFrame(rows, "k int, cost double, silhouette double")


def predict_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each request's seed from the stored bounds and centres, without refitting.

    The seed document of a name is its earliest-extracted valid document. Its
    raw vector is scaled with the fitted bounds (no clipping) and assigned to
    the nearest centre. Names are resolved once, then joined to requests.
    """
    run = clustering(spark, data_dir)
    docs = FS.valid_documents(read_table(spark, data_dir, "track_features"))
    requests = read_table(spark, data_dir, "track_requests").select("request_id", "music_file")
    names = requests.select(F.col("music_file").alias("filename")).filter(F.col("filename").isNotNull()).distinct()
    firsts = FS.first_per_filename(docs.join(names, "filename", "left_semi")).select("filename", "oid")
    seed_docs = docs.select("oid", "features").join(firsts, "oid")
    seeds = C.predict_clusters(seed_docs, run.store.bounds, run.centers, keep=["oid", "filename"])
    # Stored, as the join reads them twice and each row costs a wide vector.
    seeds = stored(seeds.withColumnRenamed("filename", "music_file"), "seed-clusters")
    return join_splitting_hot(requests, seeds, ["music_file"], "inner").select("request_id", "oid", "cluster")


def _before(cutoff: str):
    """Whether a document was extracted before ``cutoff`` (UTC)."""
    return F.unix_micros("extracted_at") < F.unix_micros(F.to_timestamp(F.lit(f"{cutoff}+00:00")))


def add_new_tracks(spark: SparkSession, docs: DataFrame, folder: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Assign documents to the clusters that a run saved in ``folder``, without refitting.

    Only tables in ``folder`` are read, so any process can do this. New
    assignments join the stored ones once, even if the same documents are
    given again; the model and the earlier assignments stay as they are.
    """
    run = ClusteringRun.load(spark, folder)
    valid = FS.valid_documents(docs, dim).select(*POINT_COLUMNS, "features")
    found = stored(C.predict_clusters(valid, run.store.bounds, run.centers, keep=POINT_COLUMNS), "new-assignments")
    new = found.join(run.assignments(spark).select("oid"), "oid", "left_anti")
    (new.withColumn("silhouette", F.lit(None).cast("double")).write.mode("append").partitionBy("cluster")
     .parquet(f"{folder}/assignments"))
    return found.select("oid", "filename", "cluster", "distance")


def assign_new_tracks(spark: SparkSession, data_dir: str, fitted_until: str = "2024-12-01 00:00:00",
                      model_folder: str | None = None) -> DataFrame:
    """Clusters of the documents stored since ``fitted_until`` (UTC), from a saved clustering.

    ``model_folder`` names the folder of a clustering run over the earlier
    documents. Without it, that run is made first.
    """
    docs = read_table(spark, data_dir, "track_features")
    folder = model_folder or run_clustering(spark, docs.filter(_before(fitted_until)), run_folder(spark, "clustering-until")).folder
    return add_new_tracks(spark, docs.filter(~_before(fitted_until)), folder)


def cluster_drift(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """How far each centre moved since the documents before ``cutoff`` (UTC) were clustered alone.

    Centres of both runs are means of the same scaled vectors, so distances
    compare. ``stayed`` is the share of a cluster's documents that the later
    run puts into the matched cluster. A large distance or a small share
    says that stored recommendations are due for a new fit.
    """
    docs = read_table(spark, data_dir, "track_features")
    later = clustering(spark, data_dir)
    earlier = run_clustering(spark, docs.filter(_before(cutoff)), run_folder(spark, "clustering-before"))
    old = earlier.assignments(spark).select("oid", "cluster")
    centres = (later.store.scaled(spark).select("oid", "scaled").join(old, "oid").groupBy("cluster")
               .agg(Summarizer.mean(array_to_vector("scaled")).alias("mean"))
               .select("cluster", vector_to_array("mean").alias("mean")))
    matched = C.assign(centres.withColumnRenamed("cluster", "earlier"), later.centers, "mean").select(
        F.col("earlier").alias("cluster"), F.col("cluster").alias("matched_cluster"), F.sqrt("distance").alias("distance"))
    both = old.join(later.assignments(spark).select("oid", F.col("cluster").alias("now")), "oid")
    moved = both.groupBy("cluster", "now").agg(F.count(F.lit(1)).alias("n"))
    return (moved.join(matched, "cluster").groupBy("cluster", "matched_cluster", "distance")
            .agg((F.sum(F.when(F.col("now") == F.col("matched_cluster"), F.col("n")).otherwise(0)) / F.sum("n")).alias("stayed")))


def export_cluster_listing(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Write (cluster, oid, filename) with one folder per cluster; returns the read-back rows."""
    from cadenza.sources.documents import export_results

    run = clustering(spark, data_dir)
    out = out_dir or f"{run_folder(spark, 'cluster-listing')}/listing_{fmt}"
    listing = run.assignments(spark).select("cluster", "oid", "filename")
    return export_results(listing, out, fmt=fmt, partition_by=["cluster"])


def feature_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5th, 50th and 95th percentiles of every vector position, with ranks within 1% of the count."""
    stored_docs = read_table(spark, data_dir, "track_features")
    # The number of stored documents, valid or not, comes from the files' footers.
    found = position_quantiles(FS.valid_documents(stored_docs), [0.05, 0.5, 0.95], rows=stored_docs.count())
    return found.select("pos", *[F.get("values", F.lit(i)).alias(name) for i, name in enumerate(("p05", "p50", "p95"))])
