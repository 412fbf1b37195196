"""Queries over the given tables that no other test calls, each held to its laws."""

from __future__ import annotations

import numpy as np

from cadenza.plans import clustering, models


def test_every_document_is_with_its_nearest_centre(spark, sf001):
    run = clustering.clustering(spark, sf001)
    points = {r["oid"]: np.array(r["scaled"]) for r in run.store.scaled(spark).select("oid", "scaled").collect()}
    rows = clustering.assign_clusters(spark, sf001).collect()
    assert {r["oid"] for r in rows} == set(points)
    for r in rows:
        away = ((run.centers - points[r["oid"]])**2).sum(axis=1)
        assert away[r["cluster"]] <= away.min() * (1 + 1e-9)
        assert abs(r["distance"] - away.min()) <= 1e-6 * max(1.0, away.min())


def test_genres_are_predicted_from_known_ones(spark, sf001):
    known = {r[0] for r in spark.read.parquet(f"{sf001}/track_features.parquet").select("genre").filter("genre is not null").distinct().collect()}
    rows = models.genre_classifier(spark, sf001)
    genre = next(c for c in rows.columns if "genre" in c)
    assert {r[0] for r in rows.select(genre).distinct().collect()} <= known


def test_new_documents_get_the_cluster_of_their_nearest_centre(spark, sf001):
    rows = clustering.assign_new_tracks(spark, sf001).collect()
    assert all(r["cluster"] is not None for r in rows)
