"""Sketched quantiles of wide vectors against sorted columns."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadenza.operators import quantiles as Q

WANTED = [0.0, 0.05, 0.5, 0.95, 1.0]


def vectors(spark, x, partitions):
    return spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").repartition(partitions)


def test_few_vectors_give_exact_quantiles(spark):
    x = np.round(np.random.default_rng(1).normal(size=(230, 700)), 1)
    found = {r["pos"]: r["values"] for r in Q.position_quantiles(vectors(spark, x, 3), WANTED).collect()}
    ordered = np.sort(x, axis=0)
    assert sorted(found) == list(range(700))
    for pos, values in found.items():
        assert values == [ordered[max(1, math.ceil(q * 230 - 1e-9)) - 1, pos] for q in WANTED]
    assert Q.position_quantiles(vectors(spark, x[:1], 1).limit(0), WANTED).collect() == []


@pytest.mark.parametrize(("rows", "rounds"), [(3000, 2), (9000, 3)])
def test_ranks_stay_within_the_bound_over_several_merges(spark, rows, rounds):
    """Small sketches and a small fan-in force many merges."""
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.pareto(1, (rows, 4)), np.arange(rows)[:, None], np.ones((rows, 1))], axis=1)
    out = Q.position_quantiles(vectors(spark, x, 5), WANTED, size=100, chunk=50, fan_in=8)
    for r in out.collect():
        column = np.sort(x[:, r["pos"]])
        for q, value in zip(WANTED, r["values"], strict=True):
            low, high = np.searchsorted(column, value), np.searchsorted(column, value, side="right")
            assert high > low  # the value occurs
            assert low - 1 <= q * rows + rounds * rows / 200 and high >= q * rows - rounds * rows / 200
