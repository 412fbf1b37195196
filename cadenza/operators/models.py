"""Supervised models over track feature vectors.

Genre classification is a nearest-centroid classifier: one grouped
aggregate gives each genre's mean scaled vector (a genre-by-dimension
model), and each document takes the genre of the nearest mean. Rating
regression uses MLlib's random forest.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.clustering import assign


def hash_fraction(seed: int, salt: str, col: str) -> Column:
    """A reproducible value in [0, 1) from a key, independent of row order."""
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(col))
    return F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))


def fit_genre_centroids(labelled: DataFrame) -> DataFrame:
    """Mean ``scaled`` vector per ``genre``: ``genre, n, centroid``."""
    return (labelled.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(array_to_vector("scaled")).alias("c"))
            .select("genre", "n", F.col("c").alias("centroid")))


def predict_genre(centroids: DataFrame, docs: DataFrame, keep: list[str]) -> DataFrame:
    """``predicted_genre``: the genre of the nearest centroid (ties to the first genre name)."""
    rows = sorted(centroids.collect(), key=lambda r: r["genre"])
    if not rows:
        raise ValueError("no genre centroid to predict with")
    names = [r["genre"] for r in rows]
    mat = np.vstack([r["centroid"].toArray() for r in rows])
    scored = assign(docs, mat, vec_col="scaled", keep=keep)
    lookup = docs.sparkSession.createDataFrame(list(enumerate(names)), "cluster int, predicted_genre string")
    # One row per genre seen in training: bounded by the number of labels.
    return scored.join(F.broadcast(lookup), "cluster").select(*keep, "predicted_genre")


def genre_accuracy(centroids: DataFrame, test: DataFrame) -> float | None:
    """Share of held-out documents whose predicted genre is their genre."""
    if test.isEmpty():
        return None
    pred = predict_genre(centroids, test, ["oid", "genre"])
    return pred.agg(F.avg((F.col("predicted_genre") == F.col("genre")).cast("double"))).first()[0]


def majority_share(train: DataFrame) -> float | None:
    """Share of the most common genre among training documents."""
    counts = train.groupBy("genre").count()
    return counts.agg((F.max("count") / F.sum("count")).alias("s")).first()["s"]


def fit_rating_forest(data: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = 42,
                      feature_subset: str = "sqrt"):
    """Random-forest regression from ``scaled`` vectors to ``mean_rating``.

    Each split considers a random ``sqrt`` subset of the 25,822 positions, the
    usual choice for very wide inputs, which keeps the per-node statistics
    small.
    """
    rf = RandomForestRegressor(featuresCol="_vec", labelCol="mean_rating", predictionCol="prediction",
                               numTrees=num_trees, maxDepth=max_depth, seed=seed,
                               featureSubsetStrategy=feature_subset)
    return rf.fit(data.withColumn("_vec", array_to_vector("scaled")))


def predict_rating_forest(model, data: DataFrame) -> DataFrame:
    """``prediction`` for each row of ``data`` (which needs ``scaled``)."""
    return model.transform(data.withColumn("_vec", array_to_vector("scaled"))).drop("_vec")
