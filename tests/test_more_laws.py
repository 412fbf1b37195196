"""Laws of the approximate, model and merge queries checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadenza.operators import featurestore as FS
from cadenza.operators import models as M
from cadenza.plans import clustering as PC
from cadenza.plans import collaborative as PCF
from cadenza.plans import featurestore as PF
from cadenza.sources.tables import read_table


def test_quantiles_are_values_at_the_target_rank(spark, sf001):
    x = np.array([r["features"] for r in FS.valid_documents(read_table(spark, sf001, "track_features"))
                  .select("features").collect()])
    n = len(x)
    q = {r["pos"]: r for r in PC.feature_value_quantiles(spark, sf001).collect()}
    assert sorted(q) == list(range(25822))
    for pos in range(0, 25822, 211):
        col = np.sort(x[:, pos])
        for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            ranks = np.nonzero(col == q[pos][name])[0] + 1
            assert len(ranks) and min(abs(ranks - math.ceil(p * n))) <= 0.01 * n + 1e-9


def test_nearest_centroid_genres_beat_the_majority_on_planted_profiles(spark):
    rng = np.random.default_rng(11)
    genres = ["Rock", "Pop", "Folk", "Jazz"]
    profiles = rng.uniform(0, 1, size=(4, 40))
    rows = []
    for i in range(240):
        g = i % 4 if i % 3 else 0  # Rock is the most common label
        rows.append((f"{i:024x}", genres[g], (profiles[g] + rng.normal(0, 0.3, 40)).tolist()))
    df = spark.createDataFrame(rows, "oid string, genre string, scaled array<double>")
    u = M.hash_fraction(42, "genre", "oid")
    train, test = df.filter(u < 0.8), df.filter(u >= 0.8)
    centroids = M.fit_genre_centroids(train)
    assert M.genre_accuracy(centroids, test) >= M.majority_share(train) + 0.2


def test_profile_lists_every_column_with_the_count(spark, sf001):
    docs = read_table(spark, sf001, "track_features")
    rows = sorted(PF.profile_table(spark, sf001).collect(), key=lambda r: r["position"])
    assert [r["column_name"] for r in rows] == docs.columns
    assert rows[0]["data_type"] == "struct<oid:string>"
    assert {r["row_count"] for r in rows} == {docs.count()}


@pytest.fixture(scope="module")
def factors(spark, sf001):
    m = PCF.rating_model(spark, sf001)
    rows = m.table(spark, "factors").collect()
    users = {r["key"]: np.array(r["factors"], np.float64) for r in rows if r["kind"] == "user"}
    tracks = {int(r["key"]): np.array(r["factors"], np.float64) for r in rows if r["kind"] == "track"}
    return users, tracks


def test_top_users_per_track(spark, sf001, factors):
    users, tracks = factors
    names = sorted(users)
    mat = np.array([users[u] for u in names])
    got = {}
    for r in PCF.recommend_for_items(spark, sf001).collect():
        got.setdefault(r["track_id"], []).append(r)
    assert set(got) == set(tracks)
    for t in list(tracks)[:40]:
        rows = sorted(got[t], key=lambda r: r["rank"])
        scores = mat @ tracks[t]
        tenth = rows[-1]["score"]
        assert len(rows) == min(10, len(names))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        listed = {r["user_oid"] for r in rows}
        assert all(s <= tenth + 1e-5 * abs(tenth) or u in listed for u, s in zip(names, scores))


def test_subset_lists_equal_full_lists(spark, sf001):
    subset = sorted(map(tuple, PCF.recommend_for_subset(spark, sf001).collect()))
    one = subset[0][0]
    assert sorted(map(tuple, PCF.recommend_for_subset(spark, sf001, users=[one, "nobody"]).collect())) == [r for r in subset if r[0] == one]
    everyone = PCF.recommend_for_users(spark, sf001)
    requesters = read_table(spark, sf001, "track_requests").select("user_oid").distinct()
    expect = sorted(map(tuple, everyone.join(requesters, "user_oid", "left_semi").collect()))
    assert subset == expect


def test_similar_users_against_brute_force(spark, sf001, factors):
    users, _ = factors
    names = sorted(users)
    mat = np.array([users[u] for u in names])
    norms = np.linalg.norm(mat, axis=1)
    got = {}
    for r in PCF.similar_users(spark, sf001).collect():
        got.setdefault(r["user_oid"], []).append((r["rank"], r["similar_user"], r["similarity"]))
    requesters = {r[0] for r in read_table(spark, sf001, "track_requests").select("user_oid").distinct().collect()}
    assert set(got) == requesters & set(users)
    for u in list(got)[:30]:
        sims = mat @ users[u] / (norms * np.linalg.norm(users[u]))
        order = sorted((-s, v) for s, v in zip(sims, names) if v != u)[:5]
        assert [v for _, v, _ in sorted(got[u])] == [v for _, v in order]


def test_forest_predictions_stay_within_the_label_range(spark, sf001):
    from cadenza.plans import models as PM

    rows = PM.rating_forest_regressor(spark, sf001).collect()
    assert rows
    lo, hi = min(r["mean_rating"] for r in rows), max(r["mean_rating"] for r in rows)
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in rows)
    assert len({r["track_id"] for r in rows}) == len(rows)
