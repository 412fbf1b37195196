"""How far an average may be off by chance, from one pass over the rows.

Each replicate of the data counts every unit (say, a user) zero, one or more
times, with Poisson weights drawn from a hash of the unit. Rows of one unit share
their weights, so ratings by the same user aren't taken for independent ones. A
weight depends on nothing but the unit and the replicate: tasks need no common
random state, and a repeated task gives the same sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ship_package

REPLICATES = 1000
# Chance of at most 0, 1, 2, ... events when one is expected.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])


def weights(units: np.ndarray, replicates: int) -> np.ndarray:
    """A Poisson weight with mean 1 for each 64-bit unit code and replicate."""
    x = units.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (x ^ (x >> np.uint64(31))) / 2.0**64, side="right").astype(np.float64)


def unit_sums(rows: DataFrame, unit: str, measures: list[str]) -> DataFrame:
    """``_unit`` (a 64-bit code), ``_rows`` and the sum of each measure: all that counts where rows of a unit share their weights."""
    sums = [F.sum(F.coalesce(F.col(m).cast("double"), F.lit(float("nan")))).alias(m) for m in measures]
    return rows.groupBy(F.xxhash64(unit).alias("_unit")).agg(F.count(F.lit(1)).cast("double").alias("_rows"), *sums)


def mean_intervals(rows: DataFrame, unit: str, measures: list[str], level: float = 0.95, replicates: int = REPLICATES) -> DataFrame:
    """The mean of each measure over all rows, and an interval that holds the true one at the given ``level``.

    Returns ``measure, n, value, low, high``; all but the first two are null
    without rows. Measures must be non-null numbers. Rows without a unit count as
    one unit.
    """
    spark = rows.sparkSession
    ship_package(spark)
    units = unit_sums(rows, unit, measures)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((replicates + 1, len(measures) + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                values = np.stack([part[c].to_numpy() for c in ("_rows", *measures)], axis=1)
                total[0] += values.sum(axis=0)
                total[1:] += weights(part["_unit"].to_numpy().view(np.uint64), replicates).T @ values
        yield pa.RecordBatch.from_pydict({"replicate": np.arange(replicates + 1), "n": total[:, 0], **{m: total[:, i + 1] for i, m in enumerate(measures)}})

    columns = ["n", *measures]
    summed = units.mapInArrow(sums, "replicate long, " + ", ".join(f"`{c}` double" for c in columns)).groupBy("replicate").agg(
        *[F.sum(c).alias(c) for c in columns]).orderBy("replicate").collect()
    n = int(summed[0]["n"]) if summed else 0
    out = []
    for m in measures:
        drawn = [r[m] / r["n"] for r in summed[1:] if r["n"]]
        ends = np.quantile(drawn, [(1 - level) / 2, (1 + level) / 2]).tolist() if drawn and n else [None, None]
        out.append((m, n, summed[0][m] / n if n else None, *ends))
    return spark.createDataFrame(out, "measure string, n long, value double, low double, high double")
