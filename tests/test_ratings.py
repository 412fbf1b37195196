"""Rating events, splits, id mapping and collaborative filtering."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import collaborative as CF
from cadenza.operators import ratings as RT
from cadenza.plans import collaborative as PCF

EVENT_SCHEMA = ("rating_id long, user_oid string, track_id long, rating double, rated_at timestamp, "
                "received_at timestamp, source string")


def events(spark, rows):
    """Rating events from (rating_id, user, track, rating, minutes after a fixed start)."""
    t0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, u, t, r, t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m + 1), "web")
         for i, u, t, r, m in rows], EVENT_SCHEMA)


def test_latest_rating_ignores_copies_and_late_older_events(spark):
    ev = events(spark, [(1, "u1", 7, 4.0, 10), (1, "u1", 7, 4.0, 10), (2, "u1", 7, 2.0, 5),
                        (3, "u1", 7, 5.0, 10), (4, None, 7, 3.0, 1), (5, "u2", 7, float("nan"), 1),
                        (6, "u2", 7, 6.0, 1), (7, "u2", 7, 1.5, 2)])
    latest = {(r["user_oid"], r["track_id"]): (r["rating"], r["rating_id"])
              for r in RT.latest_ratings(ev).collect()}
    assert latest == {("u1", 7): (5.0, 3), ("u2", 7): (1.5, 7)}
    reasons = {r["rating_id"]: r["reason"] for r in RT.validate_ratings(ev).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "no_user", 5: "not_a_number", 6: "out_of_range", 7: None}


def test_merge_is_idempotent_and_keeps_newer(spark):
    first = RT.merge_current(None, events(spark, [(1, "u", 1, 4.0, 20)]))
    late_old = events(spark, [(2, "u", 1, 1.0, 5)])
    merged = RT.merge_current(first, late_old)
    assert [r["rating"] for r in merged.collect()] == [4.0]
    again = RT.merge_current(merged, late_old)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_split_is_disjoint_complete_and_stable(spark, sf001):
    latest = RT.latest_ratings(spark.read.parquet(f"{sf001}/track_ratings.parquet"))
    a = RT.train_test_split(latest).select("user_oid", "track_id", "side")
    b = RT.train_test_split(latest.repartition(7)).select("user_oid", "track_id", "side")
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    n = len(rows_a)
    assert n == latest.count()
    share = sum(r[2] == "train" for r in rows_a) / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_stratified_sample_fractions(spark, sf001):
    latest = RT.latest_ratings(spark.read.parquet(f"{sf001}/track_ratings.parquet"))
    n = latest.count()
    kept = RT.stratified_sample(latest).count()
    assert abs(kept - 0.8 * n) <= 4 * math.sqrt(n * 0.16)
    users = [r[0] for r in latest.select("user_oid").distinct().limit(3).collect()]
    only = RT.stratified_sample(latest, {users[0]: 1.0, users[1]: 0.0})
    assert {r[0] for r in only.select("user_oid").distinct().collect()} <= {users[0]}
    assert only.count() == latest.filter(F.col("user_oid") == users[0]).count()


def test_dense_ids_are_zero_to_n_and_stable(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/track_ratings.parquet")
    ids = RT.encode_ids(ev).collect()
    for kind in ("user", "track"):
        got = sorted(r["id"] for r in ids if r["kind"] == kind)
        assert got == list(range(len(got)))
    assert len({(r["kind"], r["key"]) for r in ids}) == len(ids)
    again = RT.encode_ids(ev.repartition(3)).collect()
    assert sorted(map(tuple, ids)) == sorted(map(tuple, again))


def test_ids_given_once_never_change(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/track_ratings.parquet").select("user_oid", "track_id")
    early = events.filter("hash(user_oid) % 2 = 0 and track_id % 2 = 0")
    days = [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    first = sorted(map(tuple, PCF.extend_mapping(early, f"{scratch}/ids", days[0]).collect()))
    assert sorted(map(tuple, PCF.extend_mapping(early, f"{scratch}/ids", days[1]).collect())) == first
    both = sorted(map(tuple, PCF.extend_mapping(events, f"{scratch}/ids", days[1]).collect()))
    assert set(first) < set(both)
    for kind in ("user", "track"):
        ids = sorted(r[2] for r in both if r[0] == kind)
        assert ids == list(range(len(ids)))
        assert max(r[2] for r in first if r[0] == kind) < min(r[2] for r in both if r[0] == kind and r[3] == days[1])
    assert {r[:2] for r in both} == {tuple(r)[:2] for r in RT.encode_ids(events).collect()}


def test_approx_distinct_raters_error(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/track_ratings.parquet")
    exact = {r[0]: r[1] for r in ev.filter(F.col("user_oid").isNotNull()).groupBy("track_id")
             .agg(F.count_distinct("user_oid")).collect()}
    for r in RT.approx_distinct_raters(ev).collect():
        e = exact[r["track_id"]]
        assert r["est_users"] > 0
        tol = 0.05 * e if e >= 1000 else max(0.1 * e, 3)
        assert abs(r["est_users"] - e) <= tol


def test_als_beats_the_mean_on_planted_ratings(spark):
    rng = np.random.default_rng(7)
    users, items = rng.normal(size=(200, 3)), rng.normal(size=(100, 3))
    rows = []
    for u in range(200):
        for i in range(100):
            if rng.random() < 0.5:
                rows.append((u, i, float(users[u] @ items[i] + 3 + rng.normal(scale=0.1))))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    u = RT._uniform(1, "t", "user_id", "item_id")
    train, test = df.filter(u < 0.8), df.filter(u >= 0.8)
    model = CF.als_fit(train, rank=10, max_iter=10, reg=0.01)
    pred = model.transform(test)
    mean = train.agg(F.avg("rating")).first()[0]
    got = CF.rating_mse(pred, mean).first()
    assert got["mse"] < got["baseline_mse"] / 5


def test_recommendations_agree_with_factor_scores(spark, sf001):
    m = PCF.rating_model(spark, sf001)
    factors = m.table(spark, "factors").collect()
    users = {r["key"]: np.array(r["factors"], dtype=np.float64) for r in factors if r["kind"] == "user"}
    tracks = {int(r["key"]): np.array(r["factors"], dtype=np.float64) for r in factors if r["kind"] == "track"}
    tid = np.array(sorted(tracks))
    mat = np.array([tracks[t] for t in tid])
    recs = PCF.recommend_for_users(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_oid"], []).append(r)
    assert set(by_user) == set(users)
    for user, rows in list(by_user.items())[:50]:
        rows.sort(key=lambda r: r["rank"])
        scores = mat @ users[user]
        tenth = sorted(scores, reverse=True)[9]
        assert rows[-1]["score"] >= tenth - 1e-5 * abs(tenth)
        listed = {r["track_id"] for r in rows}
        assert all(s <= rows[-1]["score"] + 1e-5 * abs(rows[-1]["score"]) or t in listed
                   for t, s in zip(tid, scores))


def test_predictions_and_mse(spark, sf001):
    m = PCF.rating_model(spark, sf001)
    pred = PCF.predict_ratings(spark, sf001)
    factors = {(r["kind"], r["key"]): np.array(r["factors"], np.float64) for r in m.table(spark, "factors").collect()}
    for r in pred.limit(200).collect():
        expect = float(factors[("user", r["user_oid"])] @ factors[("track", str(r["track_id"]))])
        assert r["prediction"] == pytest.approx(expect, rel=1e-5, abs=1e-6)
    mse = PCF.rating_mse(spark, sf001).first()
    rows = pred.collect()
    assert mse["n_test"] == len(rows)
    assert mse["mse"] == pytest.approx(np.mean([(r["rating"] - r["prediction"]) ** 2 for r in rows]), rel=1e-9)


def test_unnested_lists_equal_ranked_rows(spark, sf001):
    a = sorted(map(tuple, PCF.unnest_recommendations(spark, sf001).collect()))
    b = sorted(map(tuple, PCF.recommend_for_users(spark, sf001).collect()))
    assert a == b


def test_similar_items_against_brute_force(spark, sf001):
    m = PCF.rating_model(spark, sf001)
    tracks = {int(r["key"]): np.array(r["factors"], np.float64)
              for r in m.table(spark, "factors").collect() if r["kind"] == "track"}
    ids = np.array(sorted(tracks))
    mat = np.array([tracks[t] for t in ids])
    norm = np.linalg.norm(mat, axis=1)
    got = {}
    for r in PCF.similar_items(spark, sf001).collect():
        got.setdefault(r["track_id"], []).append((r["rank"], r["similar_track_id"], r["similarity"]))
    for t in list(ids)[:40]:
        sims = mat @ tracks[t] / (norm * np.linalg.norm(tracks[t]))
        order = sorted((-s, int(i)) for s, i in zip(sims, ids) if i != t)[:5]
        rows = sorted(got[int(t)])
        assert [i for _, i, _ in rows] == [i for _, i in order]
        assert [s for _, _, s in rows] == pytest.approx([-s for s, _ in order], rel=1e-9)


def test_training_error_is_below_training_variance(spark, sf001):
    m = PCF.rating_model(spark, sf001)
    f = {(r["kind"], r["key"]): np.array(r["factors"], np.float64) for r in m.table(spark, "factors").collect()}
    train = PCF.train_test_split(spark, sf001).filter("side = 'train'").collect()
    err = np.mean([(r["rating"] - f[("user", r["user_oid"])] @ f[("track", str(r["track_id"]))]) ** 2
                   for r in train])
    assert err < np.var([r["rating"] for r in train])


def test_few_item_blocks_bound_the_copies_of_user_factors():
    """Each block of items gets a copy of every user's factors in every iteration."""
    for ratings, cores, users, items in ((0, 4, 10, 2), (100_000, 500, 10, 2), (40_000_000, 12, 12, 2), (400_000_000, 1000, 400, 20)):
        assert CF.als_blocks(ratings, cores) == (users, items)
