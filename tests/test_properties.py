"""Property tests: scaling bounds and partition independence."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadenza.operators import clustering as C
from cadenza.operators import ratings as RT

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(finite, min_size=4, max_size=4), min_size=1, max_size=30))
def test_training_rows_scale_into_unit_interval(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, features array<double>")
    model = C.fit_scaler(df)
    bounds = C.bounds_of(model)
    x = np.array(rows)
    assert np.array_equal(bounds.mins, x.min(0)) and np.array_equal(bounds.maxs, x.max(0))
    out = np.array([r["scaled"] for r in C.scale_rows(df, bounds, keep=["id"]).orderBy("id").collect()])
    assert out.min() >= 0.0 and out.max() <= 1.0
    const = x.max(0) == x.min(0)
    assert np.all(out[:, const] == 0.5)


EVENTS = st.lists(st.tuples(st.integers(1, 30), st.sampled_from(["u1", "u2", "u3", None]), st.integers(1, 4),
                            st.sampled_from([1.0, 2.5, 5.0, 0.0, float("nan"), None]), st.integers(0, 5)),
                  min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(EVENTS, st.integers(1, 5))
def test_current_ratings_do_not_depend_on_partitioning(spark, rows, parts):
    t0 = dt.datetime(2025, 1, 1)
    # the same rating_id always carries the same row, as copies do
    first = {}
    for rid, u, t, r, m in rows:
        first.setdefault(rid, (rid, u, t, r, t0 + dt.timedelta(hours=m), t0 + dt.timedelta(hours=m), "web"))
    data = [first[rid] for rid, *_ in rows]
    schema = ("rating_id long, user_oid string, track_id long, rating double, rated_at timestamp, "
              "received_at timestamp, source string")
    df = spark.createDataFrame(data, schema)
    a = sorted(map(tuple, RT.latest_ratings(df).collect()), key=str)
    b = sorted(map(tuple, RT.latest_ratings(df.repartition(parts)).collect()), key=str)
    assert a == b
    expect = {}
    for rid, u, t, r, ts, _, _ in first.values():
        if u is None or r is None or r != r or not 1 <= r <= 5:
            continue
        key = (ts, rid)
        if (u, t) not in expect or key > expect[(u, t)][0]:
            expect[(u, t)] = (key, r)
    assert {(x[0], x[1]): x[2] for x in a} == {k: v[1] for k, v in expect.items()}
