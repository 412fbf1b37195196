"""Recommendation queries over a data folder's requests and stored clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import featurestore as FS
from cadenza.operators import recommend as R
from cadenza.plans.clustering import clustering
from cadenza.plans.workspace import once, run_folder, write_table
from cadenza.sources.tables import read_table, table_path


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_requests")


def recommend_for_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Answer every request with a status and up to ``n`` names from the seed's
    cluster, and store the answers as the recommendations table."""
    run = clustering(spark, data_dir)
    recs = R.recommend_for_requests(_requests(spark, data_dir), run.assignments(spark), n)
    return write_table(recs, f"{run_folder(spark, 'recommendations')}/recommendations")


def recommend_tracks(spark: SparkSession, data_dir: str, n: int = 10,
                     exclude_seed: bool = False) -> DataFrame:
    """The first ``n`` names of each distinct valid seed's cluster."""
    run = clustering(spark, data_dir)
    return R.recommend_tracks(_requests(spark, data_dir), run.assignments(spark), n, exclude_seed)


def same_cluster_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clustered document in each distinct requested seed's cluster."""
    run = clustering(spark, data_dir)
    return R.same_cluster_tracks(_requests(spark, data_dir), run.assignments(spark))


def usable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names with a usable vector; the vectors are read once for the present feature store."""
    def build(folder: str) -> str:
        names = FS.valid_documents(read_table(spark, data_dir, "track_features")).select("filename").distinct()
        write_table(names, f"{folder}/names")
        return folder
    folder = once(spark, "usable-names", [table_path(data_dir, "track_features")], [], build, lambda spark, folder: folder)
    return spark.read.parquet(f"{folder}/names")


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as ok, no_selection or no_recommendation."""
    return R.request_status(_requests(spark, data_dir), usable_names(spark, data_dir))


def recommendation_coverage(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per cluster and overall, the share of tracks that the answered requests list."""
    return R.recommendation_coverage(_requests(spark, data_dir), clustering(spark, data_dir).assignments(spark),
                                     read_table(spark, data_dir, "track_features").select("filename"), n)


def seed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct users and first/last request time per seed name."""
    return R.seed_popularity(_requests(spark, data_dir))


def lookup_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors of each distinct requested name, matched exactly."""
    return FS.lookup_track(_requests(spark, data_dir), read_table(spark, data_dir, "track_features"))


def request_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests, users and how many were answered or not, and why."""
    return R.request_outcomes_daily(_requests(spark, data_dir), usable_names(spark, data_dir))
