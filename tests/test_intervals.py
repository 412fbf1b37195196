"""Margins of chance on planted data and against direct sampling."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.operators import intervals


def test_weights_are_poisson_and_depend_on_the_unit_only():
    units = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    w = intervals.weights(units, 20)
    assert w.mean() == pytest.approx(1, abs=0.01) and w.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(w[:, 0], w[:, 1])[0, 1]) < 0.03
    assert (intervals.weights(units[5:9], 20) == w[5:9]).all()


def test_intervals_hold_the_true_mean_as_often_as_stated(spark):
    """Made-up experiments whose rows depend on their user: treating rows as independent would halve the intervals."""
    rng = np.random.default_rng(2)
    experiments = 100
    user = rng.normal(size=(experiments, 60))
    rows = [(f"u{u}", *[float(user[e, u] + rng.normal() * 0.3) for e in range(experiments)]) for u in range(60) for _ in range(5)]
    names = [f"m{e}" for e in range(experiments)]
    found = intervals.mean_intervals(spark.createDataFrame(rows, ["user", *names]).repartition(3), "user", names, 0.9, replicates=400).collect()
    assert sum(r["low"] <= 0 <= r["high"] for r in found) in range(78, 99)
    values = np.array([r[1:] for r in rows])
    assert [r["value"] for r in found] == pytest.approx(values.mean(axis=0).tolist())
    empty = spark.createDataFrame([], "user string, m double")
    assert [tuple(r) for r in intervals.mean_intervals(empty, "user", ["m"]).collect()] == [("m", 0, None, None, None)]


def test_weights_are_drawn_for_units_not_rows(spark):
    rows = [(None if i % 5 == 4 else f"u{i % 5}", float(i)) for i in range(500)]
    units = intervals.unit_sums(spark.createDataFrame(rows, "user string, m double"), "user", ["m"]).collect()
    assert sorted((r["_rows"], r["m"]) for r in units) == [(100.0, float(sum(range(u, 500, 5)))) for u in range(5)]
