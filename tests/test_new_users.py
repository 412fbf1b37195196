"""Users who joined after a fit: factors against a direct solution, and predictions against the mean."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import collaborative as CF
from cadenza.plans import collaborative as PCF


def test_factors_solve_the_regularised_equations(spark):
    rng = np.random.default_rng(6)
    tracks = rng.normal(size=(40, 4))
    rows = [(f"u{u}", int(t), float(rng.integers(1, 6))) for u in range(12) for t in rng.choice(45, 2 + 3 * u, replace=False)]
    ratings = spark.createDataFrame([*rows, ("stranger", 44, 3.0)], "user_oid string, track_id long, rating double")
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(tracks)], "track_id long, vec array<double>")
    found = {r["user_oid"]: r["factors"] for r in CF.fold_in(ratings, factors, reg=0.05).collect()}
    known = {u: [(t, r) for v, t, r in rows if v == u and t < 40] for u in {r[0] for r in rows}}
    assert set(found) == {u for u, own in known.items() if own}
    for user, x in found.items():
        v, r = tracks[[t for t, _ in known[user]]], np.array([r for _, r in known[user]])
        # The same minimum as an ordinary least-squares problem with extra rows for the penalty.
        extra = np.sqrt(0.05 * len(r)) * np.eye(4)
        want = np.linalg.lstsq(np.vstack([v, extra]), np.append(r, np.zeros(4)), rcond=None)[0]
        assert x == pytest.approx(want, rel=1e-8, abs=1e-10)


def test_new_users_get_better_predictions_than_the_mean(spark, scratch):
    """Made-up ratings of low rank; every fifth user joins after the fit."""
    rng = np.random.default_rng(7)
    taste, tracks = rng.normal(size=(300, 3)), rng.normal(size=(80, 3))
    value = np.clip(3 + taste @ tracks.T * 0.6, 1, 5)
    rows = [(f"u{u:03}", t, float(value[u, t]), u * 100 + t) for u in range(300) for t in range(80) if rng.random() < 0.6]
    events = spark.createDataFrame(rows, "user_oid string, track_id long, rating double, rating_id long").withColumns(
        {c: F.timestamp_seconds("rating_id") for c in ("rated_at", "received_at")})
    events.write.parquet(f"{scratch}/track_ratings.parquet")
    users = spark.createDataFrame([(f"u{u:03}", u % 5 == 0) for u in range(300)], "user_oid string, late boolean")
    users.withColumn("created_at", F.when(F.col("late"), F.lit("2026-02-01")).otherwise(F.lit("2025-02-01")).cast("timestamp")).write.parquet(
        f"{scratch}/app_users.parquet")
    top = PCF.recommend_for_new_users(spark, scratch, n=5)
    lists = {}
    for r in top.collect():
        lists.setdefault(r["user_oid"], []).append((r["rank"], r["track_id"], r["score"]))
    assert set(lists) == {f"u{u:03}" for u in range(0, 300, 5)}
    folder, model = PCF.model_before(spark, scratch, "2026-01-01 00:00:00")
    known = {r["key"] for r in model.table(spark, "factors").filter("kind = 'user'").collect()}
    assert known == {f"u{u:03}" for u in range(300) if u % 5}
    # Listed tracks are those the user really likes.
    assert np.mean([value[int(u[1:]), t] for u, own in lists.items() for _, t, _ in own]) > np.mean(value) + 1
    tracks = model.table(spark, "factors").filter("kind = 'track'").select(F.col("key").cast("long").alias("track_id"), F.col("factors").alias("vec"))
    pairs = spark.read.parquet(f"{folder}/newcomers")
    users = CF.fold_in(pairs.filter("side = 'train'"), tracks).select(F.lit("user").alias("kind"), F.col("user_oid").alias("key"), "factors")
    both = users.unionByName(tracks.select(F.lit("track").alias("kind"), F.col("track_id").cast("string").alias("key"), F.col("vec").cast("array<double>").alias("factors")))
    error = CF.rating_mse(CF.predict_pairs(pairs.filter("side = 'test'"), both), model.train_mean).first()
    assert error["n_test"] > 300 and error["mse"] < 0.3 * error["baseline_mse"]
