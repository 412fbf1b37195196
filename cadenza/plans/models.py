"""Genre classification and rating regression over the stored scaled vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import featurestore as FS
from cadenza.operators import history as H
from cadenza.operators import models as M
from cadenza.operators import ratings as RT
from cadenza.plans.clustering import scaled_store
from cadenza.plans.workspace import run_folder, write_table
from cadenza.sources.tables import read_table

log = logging.getLogger(__name__)


def genre_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train a genre classifier on labelled valid documents (80/20 split by a
    seeded hash of the oid), report held-out accuracy next to the majority
    share, save the model and label the documents whose genre is unknown."""
    store = scaled_store(spark, data_dir)
    if store is None:
        return spark.createDataFrame([], "oid string, predicted_genre string")
    scaled = store.scaled(spark)
    labelled = scaled.filter(F.col("genre").isNotNull())
    u = M.hash_fraction(seed, "genre", "oid")
    train, test = labelled.filter(u < 0.8), labelled.filter(u >= 0.8)
    if train.isEmpty():
        raise ValueError("no labelled document to train the genre classifier on")
    folder = run_folder(spark, "genre")
    centroids = write_table(M.fit_genre_centroids(train), f"{folder}/model_centroids")
    acc, share = M.genre_accuracy(centroids, test), M.majority_share(train)
    spark.createDataFrame([(acc, share)], "heldout_accuracy double, majority_share double") \
        .write.parquet(f"{folder}/metrics")
    log.info("genre classifier: held-out accuracy %s, majority share %s", acc, share)
    unknown = scaled.filter(F.col("genre").isNull())
    return M.predict_genre(centroids, unknown, ["oid"])


def rating_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regression of a track's mean current rating on its scaled feature vector.

    The forest learns from four fifths of the tracks, chosen by a hash of the
    track id. Its error on the others, next to that of always predicting the
    training mean, goes to the stored ``metrics`` table. Returns actual and
    predicted values of every track; a track with several documents is
    represented by its first.
    """
    store = scaled_store(spark, data_dir)
    if store is None:
        return spark.createDataFrame([], "track_id bigint, filename string, mean_rating double, prediction double")
    scaled = store.scaled(spark)
    scaled = scaled.join(FS.first_per_filename(scaled).select("oid"), "oid", "left_semi").withColumn(
        "track_id", F.regexp_extract("filename", r"^(\d+)\.mp3$", 1).try_cast("long"))
    stats = RT.track_rating_stats(RT.latest_ratings(read_table(spark, data_dir, "track_ratings")))
    data = scaled.join(stats.select("track_id", "mean_rating"), "track_id")
    if data.isEmpty():
        return spark.createDataFrame([], "track_id bigint, filename string, mean_rating double, prediction double")
    folder = run_folder(spark, "rating-forest")
    learned = M.hash_fraction(42, "forest", "track_id") < 0.8
    train = data.filter(learned)
    model = M.fit_rating_forest(data if train.isEmpty() else train)
    model.write().save(f"{folder}/model")
    pred = write_table(M.predict_rating_forest(model, data).select(
        "track_id", "filename", "mean_rating", "prediction", learned.alias("learned")), f"{folder}/predictions")
    mean = pred.filter("learned").agg(F.avg("mean_rating")).first()[0]
    metrics = write_table(pred.filter("not learned").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("prediction") - F.col("mean_rating"), 2)).alias("mse"),
        F.avg(F.pow(F.lit(mean) - F.col("mean_rating"), 2)).alias("baseline_mse")), f"{folder}/metrics")
    log.info("rating forest on held-out tracks: %s", metrics.first())
    return pred.drop("learned")


def rating_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with only what was known before it was given, stored as input for supervised models."""
    documents = FS.valid_documents(read_table(spark, data_dir, "track_features")).select("oid", "filename", "extracted_at")
    return write_table(H.rating_training_table(read_table(spark, data_dir, "track_ratings"), documents),
                       f"{run_folder(spark, 'rating-training')}/table")
