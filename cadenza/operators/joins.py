"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the rows makes one task do a third of the work. Here the keys
holding at least ``share`` of the left side are found first (a partially
aggregated count, at most ``1 / share`` keys reach the driver), their few
matching right-side rows are broadcast and joined where the left rows lie,
and only the remaining keys go through an ordinary join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key with at least this share of the left rows is joined apart.
HOT_SHARE = 0.01


def _given(on: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in on])


def hot_keys(df: DataFrame, on: list[str], share: float = HOT_SHARE) -> list[tuple]:
    """Non-null keys holding at least ``share`` of the rows (at most ``1 / share`` keys).

    One job counts the keys and, as the row without a key, all of them.
    """
    counts = (df.filter(_given(on)).select(F.struct(*on).alias("key")).rollup("key").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc()).limit(int(1 / share) + 1).collect())
    total = max((r["n"] for r in counts), default=0)
    return [tuple(r["key"]) for r in counts if r["key"] is not None and r["n"] >= share * total]


def join_splitting_hot(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                       share: float = HOT_SHARE) -> DataFrame:
    """``left.join(right, on, how)`` with the hottest left keys joined apart.

    ``right`` should hold few rows per key (as a lookup table does): its rows
    for the hot keys are broadcast. Left rows with a null key match nothing,
    so they stay where they are too. ``how`` is ``inner`` or ``left``.
    ``left`` is read several times, so it should be a stored table.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    schema = T.StructType([T.StructField(c, left.schema[c].dataType) for c in on])
    hot = left.sparkSession.createDataFrame(hot_keys(left, on, share), schema)
    # At most 1 / share keys: a bounded broadcast.
    hot = F.broadcast(hot)
    keyed = left.filter(_given(on))
    parts = [keyed.join(hot, on, "left_semi").join(F.broadcast(right.join(hot, on, "left_semi")), on, how),
             keyed.join(hot, on, "left_anti").join(right, on, how)]
    if how == "left":
        parts.append(left.filter(~_given(on)).join(right.filter(F.lit(False)), on, "left"))
    return reduce(DataFrame.unionByName, parts)
