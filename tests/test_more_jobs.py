"""Jobs on small tables that the tests build, against direct definitions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import clustering as C
from cadenza.operators import collaborative as CF
from cadenza.plans import clustering as PC
from cadenza.plans import collaborative as PCF
from cadenza.sources.documents import read_documents, write_features
from cadenza.streaming import jobs as S

T0 = dt.datetime(2025, 3, 1, 12, 0, 0, 456789)


def points(spark, rows):
    return C.point_keys(spark.createDataFrame([(str(i), list(map(float, r))) for i, r in enumerate(rows)],
                                              "oid string, scaled array<double>"), "oid")


def test_points_far_apart_in_scale_fill_every_cluster(spark):
    res, _ = C.kmeans_best_start(points(spark, [[0], [1e-12], [1e-9], [1e-6], [1e-3], [1]]), 5)
    assert len(res.stats.clusters) == 5 and res.converged


def test_models_of_many_wide_centres_score_points(spark):
    centres = np.arange(100.0)[:, None] * np.ones((1, 25_822))
    rows = spark.range(3).select(F.col("id").cast("string").alias("oid"), F.array_repeat(F.col("id") * 40.0, 25_822).alias("scaled"))
    assert sorted(r["cluster"] for r in C.assign(rows, centres, keep=["oid"]).collect()) == [0, 40, 80]


def test_json_store_keeps_microseconds(spark, scratch):
    docs = spark.createDataFrame([(("a",), "a.mp3", None, [1.0, float("nan")], None, T0)],
                                 "_id struct<oid:string>, filename string, audio_file string, features array<double>, "
                                 "genre string, extracted_at timestamp")
    write_features(docs, f"{scratch}/json", "json")
    assert read_documents(spark, f"{scratch}/json", "json").first()["extracted_at"] == T0


def test_no_login_or_rating_is_too_late(spark, scratch):
    users = spark.createDataFrame([("o1", "ann", "d")], "user_oid string, username string, password_digest string")
    # The second arrival is weeks older than the first, and one attempt is logged again.
    logins = [[(1, "ann", "d", T0)], [(2, "ann", "x", T0 - dt.timedelta(days=20)), (1, "ann", "d", T0)]]
    ratings = [[(1, "u", 1, 3.0, T0)], [(2, "v", 1, 4.0, T0 - dt.timedelta(days=30)), (1, "u", 1, 3.0, T0)]]
    for login, rating in zip(logins, ratings, strict=True):
        a = spark.createDataFrame(login, "attempt_id long, username string, password_digest string, attempted_at timestamp")
        r = spark.createDataFrame(rating, "rating_id long, user_oid string, track_id long, rating double, rated_at timestamp")
        a.write.mode("append").parquet(f"{scratch}/a")
        r.write.mode("append").parquet(f"{scratch}/r")
        S.login_audit(S.file_stream(spark, f"{scratch}/a", a.schema), users, f"{scratch}/ao", f"{scratch}/ac")
        S.latest_ratings(S.file_stream(spark, f"{scratch}/r", r.schema), f"{scratch}/ro", f"{scratch}/rc")
    assert sorted((r["attempt_id"], r["success"]) for r in S.audited_logins(spark, f"{scratch}/ao").collect()) == [(1, True), (2, False)]
    assert {(r["user_oid"], r["rating"]) for r in S.current_ratings(spark, f"{scratch}/ro").collect()} == {("u", 3.0), ("v", 4.0)}


def test_drift_matches_a_direct_computation(spark, sf001):
    drift = PC.cluster_drift(spark, sf001).collect()
    assert drift and all(r["distance"] >= 0 and 0 <= r["stayed"] <= 1 for r in drift)
    same = PC.cluster_drift(spark, sf001, cutoff="2100-01-01 00:00:00").collect()
    assert all(r["distance"] < 1e-6 and r["stayed"] == 1 for r in same)


def test_choices_score_above_other_pairs(spark, sf001):
    top = PCF.recommend_from_interactions(spark, sf001)
    assert top.columns == ["user_oid", "rank", "filename", "score"]
    chosen = CF.interactions(spark.read.parquet(f"{sf001}/track_requests.parquet"), spark.read.parquet(f"{sf001}/track_features.parquet"))
    rows = top.join(chosen, ["user_oid", "filename"], "left").collect()
    mine, others = ([r["score"] for r in rows if (r["rating"] is None) == other] for other in (False, True))
    assert np.mean(mine) > np.mean(others)
    assert {r["user_oid"] for r in rows} == {r["user_oid"] for r in chosen.collect()}
