"""Rating queries and the collaborative-filtering job over a data folder.

``prepared_ratings`` validates and deduplicates the rating events, keeps the
current rating per (user, track), maps keys to dense 32-bit ids and splits
pairs 80/20 by a hash of their keys. ``rating_model`` fits ALS on the training
side. Both run once for a state of the input table and store what they make.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import collaborative as CF
from cadenza.operators import ratings as RT
from cadenza.operators.intervals import mean_intervals
from cadenza.operators.joins import join_splitting_hot
from cadenza.operators.products import top_products
from cadenza.plans.workspace import once, run_concurrently, run_folder, write_table
from cadenza.sources.tables import id_table, read_table, stored, table_path

log = logging.getLogger(__name__)


@dataclass
class RatingModel:
    """Where a fitted rating model and its tables are stored, with the training mean."""

    folder: str
    train_mean: float
    n_train: int

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "RatingModel":
        """A model that an earlier run wrote to ``folder``."""
        stats = spark.read.parquet(f"{folder}/training").first()
        return RatingModel(folder, stats["train_mean"], stats["n_train"])

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")

    def model(self) -> ALSModel:
        return ALSModel.load(f"{self.folder}/als_model")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_ratings")


def prepare_ratings(events: DataFrame, folder: str, seed: int = 42) -> str:
    """Write the quarantine, the split current ratings and the id mapping to ``folder``."""
    run_concurrently(
        lambda: write_table(RT.validate_ratings(events).filter(~F.col("valid")), f"{folder}/quarantine"),
        lambda: write_table(RT.train_test_split(RT.latest_ratings(events), 0.8, seed), f"{folder}/split"),
        lambda: write_table(RT.encode_ids(events), f"{folder}/mapping"))
    return folder


def prepared_ratings(spark: SparkSession, data_dir: str) -> str:
    """The folder with the data folder's split ratings and id mapping, written once."""
    return once(spark, "ratings", [table_path(data_dir, "track_ratings")], [],
                lambda folder: prepare_ratings(_events(spark, data_dir), folder), lambda spark, folder: folder)


def fit_rating_model(spark: SparkSession, prepared: str, folder: str, rank: int = 10,
                     max_iter: int = 10, reg: float = 0.01, seed: int = 42) -> RatingModel:
    """Fit ALS on the training side of ``prepare_ratings`` and store model, factors and held-out predictions."""
    split, mapping = (spark.read.parquet(f"{prepared}/{name}") for name in ("split", "mapping"))
    train = stored(CF.attach_ids(split.filter(F.col("side") == "train"), mapping), "training-pairs")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m")).first()
    if not stats["n"]:
        raise ValueError("no valid rating to train on")
    model = CF.als_fit(train, rank=rank, max_iter=max_iter, reg=reg, seed=seed)
    model.write().save(f"{folder}/als_model")
    factors = write_table(CF.factor_table(model, mapping), f"{folder}/factors")
    test = split.filter(F.col("side") == "test").select("user_oid", "track_id", "rating")
    write_table(CF.predict_pairs(test, factors), f"{folder}/predictions")
    write_table(mapping, f"{folder}/mapping")
    write_table(spark.createDataFrame([(float(stats["m"]), int(stats["n"]))], "train_mean double, n_train long"),
                f"{folder}/training")
    log.info("ALS fitted on %d pairs, mean rating %.4f", stats["n"], stats["m"])
    return RatingModel(folder, float(stats["m"]), int(stats["n"]))


def rating_model(spark: SparkSession, data_dir: str) -> RatingModel:
    """The stored rating model of the data folder, fitted once for its present ratings."""
    return once(spark, "als", [table_path(data_dir, "track_ratings")], [],
                lambda folder: fit_rating_model(spark, prepared_ratings(spark, data_dir), folder), RatingModel.load)


# --------------------------------------------------------------------------- rating summaries


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event with validity and reason; invalid ones go to a quarantine table."""
    checked = write_table(RT.validate_ratings(_events(spark, data_dir)),
                          f"{run_folder(spark, 'rating-validation')}/checked")
    write_table(checked.filter(~F.col("valid")), f"{run_folder(spark, 'rating-quarantine')}/quarantine")
    return checked


def track_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, raters, mean, min and max of each track's current ratings."""
    return RT.track_rating_stats(RT.latest_ratings(_events(spark, data_dir)))


def top_rated_tracks(spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 20) -> DataFrame:
    """The best-rated tracks among those with at least ``min_ratings`` ratings."""
    return RT.top_rated_tracks(RT.latest_ratings(_events(spark, data_dir)), n, min_ratings)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity: events, tracks, mean current rating, first and last time."""
    return RT.user_rating_profile(_events(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per track."""
    return RT.approx_distinct_raters(_events(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating pairs split about 80/20 by a seeded hash of their keys."""
    return spark.read.parquet(f"{prepared_ratings(spark, data_dir)}/split").select("user_oid", "track_id", "rating", "side")


def stratified_sample(spark: SparkSession, data_dir: str, fractions: dict[str, float] | None = None) -> DataFrame:
    """Current ratings sampled per user (0.8 for every user unless ``fractions`` says otherwise)."""
    latest = RT.latest_ratings(_events(spark, data_dir))
    return RT.stratified_sample(latest, fractions, 0.8, 42).select("user_oid", "track_id", "rating")


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored key-to-id mapping of users and tracks."""
    return spark.read.parquet(f"{prepared_ratings(spark, data_dir)}/mapping")


ID_MAPPING = "kind string, key string, id int, added_in date"


def extend_mapping(events: DataFrame, folder: str, added_in: datetime.date) -> DataFrame:
    """Add the unknown keys of a batch of events to the mapping stored in ``folder`` and return all of it.

    Ids given before never change, so models fitted with them stay usable.
    Running a batch again finds no unknown key and writes nothing.
    """
    spark = events.sparkSession
    spark.createDataFrame([], ID_MAPPING).write.mode("append").parquet(folder)
    known = spark.read.schema(ID_MAPPING).parquet(folder)
    added = stored(RT.new_ids(events, known.drop("added_in")).withColumn("added_in", F.lit(added_in)), "new-ids")
    if added.isEmpty():
        return known
    added.write.mode("append").parquet(folder)
    return spark.read.schema(ID_MAPPING).parquet(folder)


def extend_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of users and tracks, given month by month as their first rating arrived.

    The mapping is saved after every month.
    """
    events = _events(spark, data_dir).select("user_oid", "track_id", "received_at")
    month = F.trunc("received_at", "month")
    months = sorted(r["month"] for r in events.select(month.alias("month")).distinct().collect())
    folder = f"{run_folder(spark, 'id-mapping')}/mapping"
    mapping = spark.createDataFrame([], ID_MAPPING)
    for start in months:
        # A plain range of times reaches the scan, unlike a condition on the month.
        inside = (F.col("received_at") >= F.lit(start).cast("timestamp")) & (F.col("received_at") < F.add_months(F.lit(start), 1).cast("timestamp"))
        mapping = extend_mapping(events.filter(inside), folder, start)
    return mapping


# --------------------------------------------------------------------------- model queries


def als_parameter_search(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (5, 10, 20),
                         regs: tuple[float, ...] = (0.01, 0.1, 1.0), folds: int = 3, seed: int = 42,
                         parallel: int = 3) -> DataFrame:
    """Cross-validated error of each rank and regularisation on the training side.

    Every setting predicts the same folds. The fits are independent, so
    ``parallel`` of them share the cluster. The best setting is then fitted on
    the whole training side and stored, and its error on the test side logged
    and written next to the model.
    """
    prepared = prepared_ratings(spark, data_dir)
    split, mapping = (spark.read.parquet(f"{prepared}/{name}") for name in ("split", "mapping"))
    pairs = stored(CF.with_folds(CF.attach_ids(split.filter("side = 'train'"), mapping), folds, seed), "folds")
    settings = [(rank, reg) for rank in ranks for reg in regs]
    errors = run_concurrently(*(lambda s=s: CF.cross_validate(pairs, folds, *s, seed=seed) for s in settings), workers=parallel)
    scored = [(rank, reg, n, error) for (rank, reg), (n, error) in zip(settings, errors, strict=True)]
    usable = [s for s in scored if s[3] is not None]
    best = min(usable, key=lambda s: (s[3], s[0], -s[1]), default=None)
    folder = run_folder(spark, "als-search")
    if best:
        model = fit_rating_model(spark, prepared, f"{folder}/best", rank=best[0], reg=best[1], seed=seed)
        test = write_table(CF.rating_mse(model.table(spark, "predictions"), model.train_mean), f"{folder}/test_error").first()
        log.info("best of %d settings: rank %d, regularisation %g; test error %s", len(settings), best[0], best[1], test["mse"])
    return write_table(spark.createDataFrame([(*s, s is best) for s in scored],
                                             "rank int, reg double, n_predicted long, mse double, best boolean"), f"{folder}/settings")


def ratings_model_backtest(spark: SparkSession, data_dir: str, parallel: int = 3) -> DataFrame:
    """How well models fitted up to each quarter predict that quarter and every later one.

    One row per model and tested quarter: ``trained_until``, ``quarter_start``,
    ``n_test`` pairs whose user and track the model knows, ``mse``, and
    ``baseline_mse`` of always predicting the training mean. The fits are
    independent, so ``parallel`` of them share the cluster.
    """
    quarters = stored(RT.latest_by_period(_events(spark, data_dir), "quarter"), "ratings-by-quarter")
    starts = sorted(r[0] for r in quarters.select("period").distinct().collect())  # four a year

    def test(start: datetime.datetime) -> DataFrame:
        pairs = stored(RT.latest_per_pair(quarters.filter(F.col("period") < F.lit(start))), "training-ratings")
        mapping = stored(RT.encode_ids(pairs), "training-ids")
        train = stored(CF.attach_ids(pairs, mapping), "training-pairs")
        mean = train.agg(F.avg("rating")).first()[0]
        factors = stored(CF.factor_table(CF.als_fit(train), mapping), "factors-until")
        predicted = CF.predict_pairs(quarters.filter(F.col("period") >= F.lit(start)), factors)
        return stored(predicted.groupBy("period").agg(
            F.count(F.lit(1)).alias("n_test"), F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
            F.avg(F.pow(F.col("rating") - F.lit(mean), 2)).alias("baseline_mse")).withColumn("trained_until", F.lit(start)), "quarter-errors")

    cells = spark.createDataFrame([(a, b) for a in starts[1:] for b in starts if b >= a], "trained_until timestamp, period timestamp")
    none = spark.createDataFrame([], "trained_until timestamp, period timestamp, n_test long, mse double, baseline_mse double")
    errors = reduce(DataFrame.unionByName, run_concurrently(*(lambda s=s: test(s) for s in starts[1:]), workers=parallel), none)
    return write_table(cells.join(errors, ["trained_until", "period"], "left").select(
        "trained_until", F.col("period").alias("quarter_start"), F.coalesce("n_test", F.lit(0)).alias("n_test"), "mse", "baseline_mse"),
        f"{run_folder(spark, 'ratings-backtest')}/errors")


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and track factors learned by ALS (rank 10, 10 iterations, regularisation 0.01)."""
    return rating_model(spark, data_dir).table(spark, "factors")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs with their predicted rating; unseen users or tracks are dropped."""
    return rating_model(spark, data_dir).table(spark, "predictions").select(
        "user_oid", "track_id", "rating", "prediction")


def rating_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out mean squared error next to that of the training mean."""
    m = rating_model(spark, data_dir)
    return CF.rating_mse(m.table(spark, "predictions"), m.train_mean)


def rating_error_intervals(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Held-out errors of the model and of the training mean, and how much the model gains, each with its margin.

    If the interval of ``gain`` lies above zero, the model is better than the
    mean by more than chance explains.
    """
    m = rating_model(spark, data_dir)
    model, mean = (F.pow(F.col("rating") - guess, 2) for guess in (F.col("prediction"), F.lit(m.train_mean)))
    errors = m.table(spark, "predictions").select("user_oid", model.alias("model"), mean.alias("mean"), (mean - model).alias("gain"))
    return mean_intervals(errors, "user_oid", ["model", "mean", "gain"], level)


def recommend_for_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring tracks for every user."""
    m = rating_model(spark, data_dir)
    return CF.recommend_for_users(m.model(), m.table(spark, "mapping"), n)


def recommend_for_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring users for every track."""
    m = rating_model(spark, data_dir)
    return CF.recommend_for_items(m.model(), m.table(spark, "mapping"), n)


def _requesting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_requests").select("user_oid").distinct()


def recommend_for_subset(spark: SparkSession, data_dir: str, n: int = 10, users: list[str] | None = None) -> DataFrame:
    """Top ``n`` tracks for the given ``users``, or for all who sent recommendation requests."""
    m = rating_model(spark, data_dir)
    chosen = _requesting_users(spark, data_dir) if users is None else id_table(spark, users, "user_oid", "string")
    return CF.recommend_for_subset(m.model(), m.table(spark, "mapping"), chosen, n)


def unnest_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per-user recommendation lists flattened to one row per element."""
    m = rating_model(spark, data_dir)
    lists = CF.recommendation_lists(m.model(), m.table(spark, "mapping"), n)
    return CF.unnest_recommendations(lists)


def similar_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` tracks with the most cosine-similar factors to each track."""
    m = rating_model(spark, data_dir)
    return CF.similar_by_factors(m.table(spark, "factors"), "track", k).select(
        F.col("query").alias("track_id"), "rank", F.col("neighbor").alias("similar_track_id"),
        F.col("score").alias("similarity"))


def similar_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` users with the most similar taste to each requesting user."""
    m = rating_model(spark, data_dir)
    queries = _requesting_users(spark, data_dir).select(F.col("user_oid").alias("key"))
    return CF.similar_by_factors(m.table(spark, "factors"), "user", k, queries=queries).select(
        F.col("query").alias("user_oid"), "rank", F.col("neighbor").alias("similar_user"),
        F.col("score").alias("similarity"))


def collaborative_filtering_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Fit ALS, report held-out MSE, store top ``n`` users per track and return
    the top ``n`` tracks per user."""
    m = rating_model(spark, data_dir)
    model, mapping = m.model(), m.table(spark, "mapping")
    mse = CF.rating_mse(m.table(spark, "predictions"), m.train_mean).first()
    log.info("held-out MSE %.4f (training-mean baseline %.4f) on %d pairs",
             mse["mse"] or float("nan"), mse["baseline_mse"] or float("nan"), mse["n_test"])
    out = run_folder(spark, "cf-recommendations")
    _, user_recs = run_concurrently(
        lambda: write_table(CF.recommend_for_items(model, mapping, n), f"{out}/item_recommendations"),
        lambda: write_table(CF.recommend_for_users(model, mapping, n), f"{out}/user_recommendations"))
    return user_recs.select("user_oid", "rank", "track_id", F.col("score").cast("double").alias("score"))


def fit_interactions(pairs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Learn tastes from numbers of interactions (``user_oid, filename, rating``).

    The model, the key mappings and the factors are stored in ``folder``.
    Returns the factors of users and of tracks, each as ``key, vec``; both are
    empty without pairs.
    """
    spark = pairs.sparkSession
    users = write_table(RT.dense_ids(pairs, "user_oid").withColumnRenamed("id", "user_id"), f"{folder}/users")
    tracks = write_table(RT.dense_ids(pairs, "filename").withColumnRenamed("id", "item_id"), f"{folder}/tracks")
    if pairs.isEmpty():
        nothing = spark.createDataFrame([], "key string, vec array<double>")
        return nothing, nothing
    train = stored(join_splitting_hot(pairs, tracks, ["filename"], "inner").join(users, "user_oid"), "training-pairs")
    model = CF.als_fit(train, implicit=True)
    model.write().save(f"{folder}/als_model")
    vec = F.col("features").cast("array<double>").alias("vec")
    return (write_table(model.userFactors.join(users.withColumnRenamed("user_id", "id"), "id")
                        .select(F.col("user_oid").alias("key"), vec), f"{folder}/user_factors"),
            write_table(model.itemFactors.join(tracks.withColumnRenamed("item_id", "id"), "id")
                        .select(F.col("filename").alias("key"), vec), f"{folder}/track_factors"))


def model_before(spark: SparkSession, data_dir: str, fitted_until: str) -> tuple[str, RatingModel]:
    """The rating model of all users but those who joined at or after ``fitted_until``.

    Fitted once for the present tables. Also returns the folder that holds the
    pairs of the ``newcomers`` who are left out.
    """
    tables = [table_path(data_dir, "track_ratings"), table_path(data_dir, "app_users")]

    def build(folder: str) -> str:
        prepared = prepared_ratings(spark, data_dir)
        split = spark.read.parquet(f"{prepared}/split")
        new = stored(read_table(spark, data_dir, "app_users").filter(F.col("created_at") >= F.lit(fitted_until).cast("timestamp"))
                     .select("user_oid").distinct(), "new-users")
        write_table(split.join(new, "user_oid", "left_semi"), f"{folder}/newcomers")
        write_table(split.join(new, "user_oid", "left_anti"), f"{folder}/split")
        write_table(spark.read.parquet(f"{prepared}/mapping"), f"{folder}/mapping")
        fit_rating_model(spark, folder, f"{folder}/model")
        return folder

    folder = once(spark, "als-before", tables, [fitted_until], build, lambda spark, folder: folder)
    return folder, RatingModel.load(spark, f"{folder}/model")


def recommend_for_new_users(spark: SparkSession, data_dir: str, fitted_until: str = "2026-01-01 00:00:00", n: int = 10) -> DataFrame:
    """Top ``n`` tracks for users who joined after the model was fitted, from their first ratings.

    The stored model isn't changed: the new users' factors are solved for fixed
    track factors and written next to their error on held-out ratings.
    """
    folder, fitted = model_before(spark, data_dir, fitted_until)
    pairs, factors = spark.read.parquet(f"{folder}/newcomers"), fitted.table(spark, "factors")
    tracks = factors.filter("kind = 'track'").select(F.col("key").cast("long").alias("track_id"), F.col("factors").alias("vec"))
    out = run_folder(spark, "new-users")
    users = write_table(CF.fold_in(pairs.filter("side = 'train'"), tracks), f"{out}/factors")
    both = factors.filter("kind = 'track'").select("kind", "key", F.col("factors").cast("array<double>").alias("factors")).unionByName(
        users.select(F.lit("user").alias("kind"), F.col("user_oid").alias("key"), "factors"))
    test = pairs.filter("side = 'test'").select("user_oid", "track_id", "rating")
    error = write_table(CF.rating_mse(CF.predict_pairs(test, both), fitted.train_mean), f"{out}/test_error").first()
    log.info("new users: held-out MSE %s (training mean %s) on %d pairs", error["mse"], error["baseline_mse"], error["n_test"])
    top = top_products(users.select(F.col("user_oid").alias("id"), F.col("factors").alias("vec")),
                       fitted.model().itemFactors.select("id", F.col("features").alias("vec")), n)
    keys = CF.track_keys(fitted.table(spark, "mapping")).withColumnRenamed("id", "item")
    return top.join(keys, "item").select(F.col("query").alias("user_oid"), "rank", "track_id", F.col("score").cast("double").alias("score"))


def recommend_from_interactions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` tracks for every user who chose one, learned from their choices alone.

    Serves users who never rate. The model, the key mapping and the factors
    are stored next to each other.
    """
    pairs = stored(CF.interactions(read_table(spark, data_dir, "track_requests"),
                                   read_table(spark, data_dir, "track_features")), "interactions")
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_oid string, rank int, filename string, score float")
    folder = run_folder(spark, "interaction-model")
    fit_interactions(pairs, folder)
    users, tracks = (spark.read.parquet(f"{folder}/{name}") for name in ("users", "tracks"))
    model = ALSModel.load(f"{folder}/als_model")
    return CF.ranked_lists(model.userFactors, model.itemFactors, n, users.withColumnRenamed("user_id", "id"), tracks.withColumnRenamed("item_id", "id"))


def ingest_ratings_feedback(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Quarantine bad events and upsert the rest into the current-ratings table.

    Each run writes a new version folder of the table (``v1``, ``v2``, ...)
    and never rewrites the version it reads. Here the events are ingested
    into an empty table and then ingested again, which must leave the table
    unchanged; the returned rows are the final version. ``table_dir`` must
    be a new folder.
    """
    events = _events(spark, data_dir)
    folder = table_dir or run_folder(spark, "current-ratings")
    checked = RT.validate_ratings(events)
    write_table(checked.filter(~F.col("valid")), f"{folder}/quarantine")
    v1 = write_table(RT.merge_current(None, events), f"{folder}/v1")
    v2 = write_table(RT.merge_current(v1, events), f"{folder}/v2")
    return v2


def rating_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rating events by arrival delay, to choose the stream's lateness."""
    return RT.rating_arrival_delay(_events(spark, data_dir))
