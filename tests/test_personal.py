"""Personal recommendations and their measures, against direct computations on small tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from cadenza.operators import collaborative as CF
from cadenza.plans import clustering as PC

T0 = dt.datetime(2025, 3, 1, 12)


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


ASSIGNED = "oid string, filename string, cluster int, extracted_at timestamp"
REQUESTS = "request_id long, user_oid string, music_file string, requested_at timestamp"


def test_cross_validation_finds_planted_tastes(spark):
    rng = random.Random(5)
    a, b = ([rng.uniform(1, 2) for _ in range(40)] for _ in range(2))
    rows = [(str(u), i, u, i, a[u] * b[i]) for u in range(40) for i in range(40) if rng.random() < 0.6]
    pairs = CF.with_folds(spark.createDataFrame(rows, "user_oid string, track_id long, user_id int, item_id int, rating double"), 3).cache()
    sizes = [r["count"] for r in pairs.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 0.7 * max(sizes)
    (n, good), (m, bad) = (CF.cross_validate(pairs, 3, 2, reg) for reg in (0.01, 1.0))
    assert n == m == len(rows) and good < 0.01 < bad


def test_new_tracks_join_a_saved_clustering_once(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/track_features.parquet")
    early = F.col("extracted_at") < F.lit("2024-12-01").cast("timestamp")
    run = PC.run_clustering(spark, docs.filter(early), f"{scratch}/run")
    before = {r["oid"]: r["cluster"] for r in run.assignments(spark).collect()}
    first = PC.add_new_tracks(spark, docs.filter(~early), run.folder).collect()
    assert first and sorted(first) == sorted(PC.add_new_tracks(spark, docs.filter(~early), run.folder).collect())
    after = run.assignments(spark).select("oid", "cluster").collect()
    assert len(after) == len(before) + len(first)
    assert dict(map(tuple, after)) == before | {r["oid"]: r["cluster"] for r in first}
    # Documents of the fit get the cluster that they were fitted to.
    again = PC.add_new_tracks(spark, docs.filter(early), run.folder).collect()
    assert {r["oid"]: r["cluster"] for r in again} == before
