"""Collaborative filtering with MLlib's ALS on explicit ratings.

ALS needs 32-bit integer ids, so user and track keys go through a dense
mapping table (``encode_ids``), saved next to the model. Factors are also
exposed as tables (``kind, key, factors``) so that scoring can be checked
and reused without the model object.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import list_column_to_matrix, matrix_to_list_array
from cadenza.operators.joins import join_splitting_hot
from cadenza.operators.products import top_products
from cadenza.operators.similar import most_similar
from cadenza.session import ship_package

# Ratings that one ALS block should hold; MLlib's default is ten blocks whatever the size.
RATINGS_PER_BLOCK = 1_000_000
MIN_BLOCKS = 10
# In every iteration the factors of a user go to each block of items that the user rated. There are
# far more users than items, so items lie in few blocks, each of which still fits into a task.
RATINGS_PER_ITEM_BLOCK = 20_000_000
MIN_ITEM_BLOCKS = 2


def attach_ids(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``item_id`` from the mapping; unmapped pairs are dropped."""
    users = mapping.filter(F.col("kind") == "user").select(F.col("key").alias("user_oid"),
                                                           F.col("id").alias("user_id"))
    items = mapping.filter(F.col("kind") == "track").select(F.col("key").cast("long").alias("track_id"),
                                                            F.col("id").alias("item_id"))
    # A popular track may hold a tenth of all ratings.
    return join_splitting_hot(pairs, items, ["track_id"], "inner").join(users, "user_oid")


def als_blocks(ratings: int, cores: int) -> tuple[int, int]:
    """Blocks of users and of items for ALS: of users enough to keep the cores busy, of items as few as fit."""
    return max(MIN_BLOCKS, min(cores, ratings // RATINGS_PER_BLOCK)), max(MIN_ITEM_BLOCKS, math.ceil(ratings / RATINGS_PER_ITEM_BLOCK))


def als_fit(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01,
            seed: int = 42, nonnegative: bool = False, implicit: bool = False) -> ALSModel:
    """ALS on ``user_id, item_id, rating``; cold-start pairs are dropped at scoring.

    With ``implicit`` the ratings are numbers of interactions: a pair that has
    any is preferred, with a confidence of one plus that number.
    """
    users, items = als_blocks(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=implicit, alpha=1.0,
              numUserBlocks=users, numItemBlocks=items, nonnegative=nonnegative, userCol="user_id", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop")
    return als.fit(train.select("user_id", "item_id", "rating"))


def with_folds(pairs: DataFrame, folds: int, seed: int = 42) -> DataFrame:
    """Deal pairs to ``fold`` 0 to ``folds - 1`` by a hash of their keys and the seed."""
    return pairs.withColumn("fold", F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), "user_oid", "track_id"), F.lit(folds)).cast("int"))


def cross_validate(pairs: DataFrame, folds: int, rank: int, reg: float, seed: int = 42) -> tuple[int, float | None]:
    """``(number, mean squared error)`` of the predictions for each fold by a model of the other folds."""
    n, total = 0, 0.0
    for fold in range(folds):
        train, rest = pairs.filter(F.col("fold") != fold), pairs.filter(F.col("fold") == fold)
        if train.isEmpty():
            continue
        error = als_fit(train, rank=rank, reg=reg, seed=seed).transform(rest).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("total")).first()
        n, total = n + error["n"], total + (error["total"] or 0.0)
    return n, total / n if n else None


def factor_table(model: ALSModel, mapping: DataFrame) -> DataFrame:
    """Learned factors keyed by the original keys: ``kind, key, factors``."""
    users = model.userFactors.join(
        mapping.filter(F.col("kind") == "user").select("key", "id"), "id").select(
        F.lit("user").alias("kind"), "key", F.col("features").alias("factors"))
    items = model.itemFactors.join(
        mapping.filter(F.col("kind") == "track").select("key", "id"), "id").select(
        F.lit("track").alias("kind"), "key", F.col("features").alias("factors"))
    return users.unionByName(items)


def predict_pairs(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """Dot product of stored user and track factors for each pair; unseen keys drop the pair.

    ``pairs`` has ``user_oid, track_id`` (and any other columns). The factor
    tables are joined by key, so the product is computed JVM-side with
    ``zip_with`` and ``aggregate``.
    """
    uf = factors.filter(F.col("kind") == "user").select(F.col("key").alias("user_oid"),
                                                        F.col("factors").alias("_uf"))
    tf = factors.filter(F.col("kind") == "track").select(F.col("key").cast("long").alias("track_id"),
                                                         F.col("factors").alias("_tf"))
    dot = F.aggregate(F.zip_with("_uf", "_tf", lambda a, b: a.cast("double") * b.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    return (join_splitting_hot(pairs, tf, ["track_id"], "inner").join(uf, "user_oid")
            .withColumn("prediction", dot).drop("_uf", "_tf"))


def fold_in(ratings: DataFrame, track_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """Factors for users that a model has never seen, from their ratings: ``user_oid, factors``.

    Track factors (``track_id, vec``) stay as they are. A user's factors are the
    vector ``x`` with the least ``sum((rating - x . v)**2) + reg * n * |x|**2`` over
    the ``n`` ratings of tracks with factors ``v``, as in a last half-step of the
    fit. The sums behind the equations are added up before they are shuffled, so
    one user may have any number of ratings. Users without such ratings give no row.
    """
    ship_package(ratings.sparkSession)
    vec = F.col("vec").cast("array<double>")
    squares = F.flatten(F.transform(vec, lambda x: F.transform(vec, lambda y: x * y)))
    right = F.transform(vec, lambda x: x * F.col("rating"))
    sums = (join_splitting_hot(ratings.select("user_oid", "track_id", "rating"), track_factors, ["track_id"], "inner")
            .groupBy("user_oid").agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(array_to_vector(F.concat(squares, right))).alias("sums"))
            .select("user_oid", "n", vector_to_array("sums").alias("sums")))

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table, n = list_column_to_matrix(batch["sums"]), batch["n"].to_numpy()
            rank = math.isqrt(table.shape[1])  # rank * rank squares and rank right sides
            left = table[:, :rank * rank].reshape(-1, rank, rank) + reg * n[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, table[:, rank * rank:, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch["user_oid"], matrix_to_list_array(found)], names=["user_oid", "factors"])

    return sums.mapInArrow(solve, "user_oid string, factors array<double>")


def rating_mse(predictions: DataFrame, train_mean: float) -> DataFrame:
    """``n_test, mse, baseline_mse``: the model's error next to always predicting the training mean."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
        F.avg(F.pow(F.col("rating") - F.lit(train_mean), 2)).alias("baseline_mse"))


def ranked_lists(owners: DataFrame, items: DataFrame, n: int, owner_key: DataFrame, item_key: DataFrame) -> DataFrame:
    """The ``n`` best items of each owner as ranked rows with the original keys.

    ``owners`` and ``items`` are factor tables of a model (``id, features``).
    Each key table has an ``id`` and one column with the key. Equal scores are
    ordered by id, so the ids of items must be in the order of their keys, as
    those of ``encode_ids`` are.
    """
    owner, item = (next(c for c in keys.columns if c != "id") for keys in (owner_key, item_key))
    asked = owners.join(owner_key, "id").select(F.col(owner).alias("id"), F.col("features").alias("vec"))
    top = top_products(asked, items.select("id", F.col("features").alias("vec")), n)
    return (top.join(item_key.withColumnRenamed("id", "item"), "item")
            .select(F.col("query").alias(owner), "rank", item, "score"))


def _user_keys(mapping: DataFrame) -> DataFrame:
    return mapping.filter(F.col("kind") == "user").select("id", F.col("key").alias("user_oid"))


def track_keys(mapping: DataFrame) -> DataFrame:
    """``id`` and ``track_id`` of every track in the mapping."""
    return mapping.filter(F.col("kind") == "track").select("id", F.col("key").cast("long").alias("track_id"))


def recommend_for_users(model: ALSModel, mapping: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` tracks per user: ``user_oid, rank, track_id, score``; rated tracks are kept."""
    return ranked_lists(model.userFactors, model.itemFactors, n, _user_keys(mapping), track_keys(mapping))


def recommendation_lists(model: ALSModel, mapping: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` per user in list form: ``user_oid, recommendations array<struct<track_id, score>>``."""
    ranked = recommend_for_users(model, mapping, n)
    return (ranked.groupBy("user_oid")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "track_id", "score"))).alias("l"))
            .select("user_oid", F.transform("l", lambda x: F.struct(x["track_id"].alias("track_id"),
                                                                    x["score"].alias("score")))
                    .alias("recommendations")))


def unnest_recommendations(lists: DataFrame) -> DataFrame:
    """One row per list element, ``rank`` = position + 1; empty lists give no row."""
    return (lists.select("user_oid", F.posexplode("recommendations").alias("pos", "r"))
            .select("user_oid", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.track_id").alias("track_id"), F.col("r.score").alias("score")))


def recommend_for_items(model: ALSModel, mapping: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` users per track: ``track_id, rank, user_oid, score``."""
    return ranked_lists(model.itemFactors, model.userFactors, n, track_keys(mapping), _user_keys(mapping))


def recommend_for_subset(model: ALSModel, mapping: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` tracks for the users in ``users`` (column ``user_oid``) only."""
    chosen = _user_keys(mapping).join(users.select("user_oid").distinct(), "user_oid")
    return ranked_lists(model.userFactors, model.itemFactors, n, chosen, track_keys(mapping))


def interactions(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each user chose each track: ``user_oid, filename, rating``; names outside the catalog are left out."""
    names = catalog.select("filename").filter("filename <> ''").distinct()
    counts = (requests.select("user_oid", F.col("music_file").alias("filename")).groupBy("user_oid", "filename")
              .agg(F.count(F.lit(1)).cast("float").alias("rating")))
    return counts.join(names, "filename", "left_semi").select("user_oid", "filename", "rating")


def similar_by_factors(factors: DataFrame, kind: str, k: int = 5, queries: DataFrame | None = None) -> DataFrame:
    """For each key of ``kind`` (or each key in ``queries``), the ``k`` most
    cosine-similar other keys: ``query, neighbor, score, rank``."""
    f = factors.filter(F.col("kind") == kind).select(
        F.col("key").alias("key"), F.col("factors").cast("array<double>").alias("vec"))
    if kind == "track":
        f = f.withColumn("key", F.col("key").cast("long"))
    q = f if queries is None else f.join(queries.select(F.col("key").cast(f.schema["key"].dataType)).distinct(), "key")
    return most_similar(q, f, k)
