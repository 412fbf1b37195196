"""Streaming jobs restarted between arrivals: no loss, no repeats."""

from __future__ import annotations

import datetime as dt
import os

from cadenza.streaming import jobs as S

SCHEMA = ("rating_id long, user_oid string, track_id long, rating double, rated_at timestamp, "
          "received_at timestamp, source string")
T0 = dt.datetime(2025, 3, 1)


def batch(spark, rows):
    return spark.createDataFrame(
        [(i, u, t, r, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=rh), "web") for i, u, t, r, h, rh in rows],
        SCHEMA)


def test_latest_and_hourly_survive_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    hourly_out, hourly_ckpt = os.path.join(scratch, "h"), os.path.join(scratch, "hc")
    arrivals = [
        [(1, "u", 1, 3.0, 0, 0), (2, "u", 1, 4.0, 2, 2), (2, "u", 1, 4.0, 2, 2)],
        [(3, "u", 1, 1.0, 1, 30), (4, "v", 1, 5.0, 3, 31), (5, "v", 2, 9.0, 3, 31)],
        [(6, "v", 1, 2.0, 40, 40), (3, "u", 1, 1.0, 1, 30)],
    ]
    for rows in arrivals:
        batch(spark, rows).write.mode("append").parquet(landing)
        stream = S.file_stream(spark, landing, batch(spark, arrivals[0]).schema)
        S.latest_ratings(stream, out, ckpt)
        S.hourly_track_ratings(S.file_stream(spark, landing, batch(spark, arrivals[0]).schema), hourly_out,
                               hourly_ckpt)
    got = {(r["user_oid"], r["track_id"]): (r["rating"], r["rating_id"]) for r in S.current_ratings(spark, out).collect()}
    assert got == {("u", 1): (4.0, 2), ("v", 1): (2.0, 6)}
    hours = {(r["track_id"], r["window_start"].hour): (r["n_ratings"], r["mean_rating"])
             for r in S.current_windows(spark, hourly_out).collect()}
    assert hours[(1, 2)] == (1, 4.0) and hours[(1, 1)] == (1, 1.0) and hours[(1, 3)] == (1, 5.0)
    assert sum(n for n, _ in hours.values()) == 5


def test_each_burst_of_failures_is_reported_once(spark, scratch):
    """Made-up logins: restarts lie inside bursts, copies are logged next to their first row."""
    users = spark.createDataFrame([("ann", "right"), ("bob", "right")], "username string, password_digest string")
    day = lambda d: T0 + dt.timedelta(days=d)
    chunks = [
        [(1, "ann", "x", day(0)), (1, "ann", "x", day(0)), (2, "ann", None, day(1)), (3, "bob", "x", day(1)), (4, None, "x", day(1))],
        [(5, "ann", "right", day(2)), (6, "ann", "x", day(8)), (7, "ann", "x", day(9)), (8, "bob", "x", day(8.5)), (9, "bob", "x", day(9))],
        [(10, "ann", "x", day(30)), (11, "ann", "x", day(30)), (12, "eve", "right", day(30)), (13, "bob", "x", day(15))][:3],
        [(14, "ann", "x", day(37)), (15, "eve", "x", day(38)), (16, "eve", "x", day(39))],
    ]
    for rows in chunks:
        part = spark.createDataFrame(rows, "attempt_id long, username string, password_digest string, attempted_at timestamp")
        part.write.mode("append").parquet(f"{scratch}/in")
        S.login_alerts(S.file_stream(spark, f"{scratch}/in", part.schema), users, f"{scratch}/out", f"{scratch}/progress")
    found = sorted(map(tuple, S.raised_alerts(spark, f"{scratch}/out").collect()))
    assert found == [("ann", day(0), day(8)), ("ann", day(30), day(37))]


def test_a_replayed_batch_counts_once(spark, scratch):
    for batch_id, rows in ((0, 3), (1, 2), (1, 2)):
        S._versioned_writer(scratch)(spark.range(rows), batch_id)
    assert sorted(r["batch_id"] for r in S.read_batches(spark, scratch).collect()) == [0, 0, 0, 1, 1]


def test_batches_are_not_gathered_by_their_number(spark, scratch, capsys):
    S._versioned_writer(scratch)(spark.range(3), 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        S.read_batches(spark, scratch).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
