"""Joins that split hot keys give the same rows as plain joins."""

from __future__ import annotations

import pytest

from cadenza.operators.joins import hot_keys, join_splitting_hot


@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_join_equals_plain_join(spark, how):
    # a third of the rows on key "a", some null keys and a key missing on the right
    left = spark.createDataFrame(
        [(i, "a" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 11}"), i % 2) for i in range(300)],
        "id long, name string, part int")
    right = spark.createDataFrame([("a", 0, "A"), ("a", 1, "A1"), ("k1", 0, "K1"), ("k2", 1, "K2")],
                                  "name string, part int, value string")
    assert ("a", 0) in hot_keys(left, ["name", "part"])
    split = join_splitting_hot(left, right, ["name", "part"], how).collect()
    plain = left.join(right, ["name", "part"], how).collect()
    key = lambda r: (r["id"], str(r["value"]))
    assert sorted(map(tuple, split), key=str) == sorted(map(tuple, plain), key=str)
    assert len(split) == len(plain) and sorted(map(key, split)) == sorted(map(key, plain))
