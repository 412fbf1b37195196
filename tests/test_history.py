"""Totals of what was known before, against loops, and the backtest of the ratings model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import history as H
from cadenza.plans import collaborative as PCF

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("blocks", [1, 2, 40])
def test_totals_equal_a_loop(spark, blocks):
    """One key holds a third of all rows, many times are equal, and some keys are missing."""
    rng = np.random.default_rng(blocks)
    keys = ["hot", "hot", "a", "b", "c", None]
    draw = lambda n: [(keys[rng.integers(6)], START + dt.timedelta(seconds=int(rng.integers(60))), i) for i in range(n)]
    moments, facts = [*draw(150), ("new", START, 150)], draw(200)
    found = H.known_before(spark.createDataFrame(moments, "key string, at timestamp, id long"),
                           spark.createDataFrame(facts, "key string, at timestamp, v long").withColumn("top", F.col("v")),
                           {"v": H.SUM, "top": H.MAX}, blocks).collect()
    assert len(found) == len(moments)
    for row in found:
        own = [v for key, at, v in facts if key is not None and key == row["key"] and at < row["at"]]
        assert (row["v"], row["top"]) == ((sum(own), max(own)) if own else (None, None))


def test_rare_keys_need_no_blocks(spark):
    """Only frequent keys are cut by time and joined with the totals of earlier blocks."""
    rows = spark.range(6000).select(F.concat(F.lit("k"), F.col("id") % 1000).alias("key"), F.timestamp_seconds("id").alias("at"), (F.col("id") % 7).alias("v"))
    found = H.known_before(rows, rows.withColumnRenamed("v", "total"), {"total": H.SUM})
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    for row in found.collect():
        at = int(row["at"].replace(tzinfo=dt.timezone.utc).timestamp())
        earlier = [i % 7 for i in range(at % 1000, at, 1000)]
        assert row["total"] == (sum(earlier) if earlier else None)


def test_no_facts(spark):
    moments = spark.createDataFrame([("a", START)], "key string, at timestamp")
    assert H.known_before(moments, moments.limit(0).withColumn("v", F.lit(1)), {"v": H.SUM}).first()["v"] is None


def test_later_ratings_never_change_a_row(spark, sf001):
    events = spark.read.parquet(f"{sf001}/track_ratings.parquet")
    documents = spark.createDataFrame([], "oid string, filename string, extracted_at timestamp")
    cut = F.lit("2025-09-01").cast("timestamp")
    rows = lambda df: {tuple(r) for r in H.rating_training_table(df, documents).filter(F.col("rated_at") < cut).collect()}
    early = rows(events.filter(F.col("received_at") < cut))
    assert early and early <= rows(events)


def test_backtest_of_planted_tastes(spark, scratch):
    """Made-up ratings of low rank over three quarters; some users come late."""
    rng = np.random.default_rng(5)
    value = np.clip(3 + rng.normal(size=(120, 2)) @ rng.normal(size=(2, 50)) * 0.7, 1, 5)
    rows = [(f"u{u}", t, float(value[u, t]), u * 50 + t, START + dt.timedelta(days=int(rng.integers(100 * (u % 10 == 0), 270))))
            for u in range(120) for t in range(50) if rng.random() < 0.7]
    spark.createDataFrame(rows, "user_oid string, track_id long, rating double, rating_id long, rated_at timestamp").write.parquet(
        f"{scratch}/track_ratings.parquet")
    quarters = [dt.datetime(2025, m, 1) for m in (1, 4, 7)]
    of = lambda at: max(q for q in quarters if q <= at)
    found = {(r["trained_until"], r["quarter_start"]): r for r in PCF.ratings_model_backtest(spark, scratch).collect()}
    assert set(found) == {(a, b) for a in quarters[1:] for b in quarters if b >= a}
    for (until, quarter), row in found.items():
        seen = [(u, t, r) for u, t, r, _, at in rows if at < until]
        users, tracks, mean = {s[0] for s in seen}, {s[1] for s in seen}, np.mean([s[2] for s in seen])
        tested = [r for u, t, r, _, at in rows if of(at) == quarter and u in users and t in tracks]
        assert row["n_test"] == len(tested) and row["mse"] < row["baseline_mse"]
        assert row["baseline_mse"] == pytest.approx(np.mean((np.array(tested) - mean) ** 2))
