"""What was known at a moment: totals over everything that happened before.

Models may only learn from what was known before the outcome they predict.
``known_before`` adds up, for each moment, the facts of its key that are
strictly earlier, by a running total. For frequent keys, time is cut into blocks
of about equal numbers of facts. Within a block a running total is taken, and the
totals of earlier blocks are added, so that even a key with most of the rows is
spread over many tasks. All other keys have a single block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.personal import track_file_name
from cadenza.operators.ratings import EVENT_COLUMNS, distinct_events, is_valid_rating
from cadenza.sources.tables import stored

TIME_BLOCKS = 500
# Keys are counted in this many groups by hash. Those of a group with at least this share of the rows count as frequent.
KEY_GROUPS, FREQUENT_SHARE = 4096, 0.01


def _add(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


# Aggregate, and how its results over two parts make that over both.
SUM = (F.sum, _add)
MAX = (F.max, F.greatest)


def known_before(moments: DataFrame, facts: DataFrame, totals: dict[str, tuple[Callable, Callable]], blocks: int = TIME_BLOCKS) -> DataFrame:
    """``moments`` with the ``totals`` of all facts of the same ``key`` and an earlier ``at``.

    ``facts`` has ``key``, ``at`` and a column for each name in ``totals``,
    whose value is ``SUM`` or ``MAX``. A total without facts is null, and so
    are those of a moment without a key. Both tables are read several times.
    """
    names = list(totals)
    facts, group = facts.filter("key is not null"), F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS))
    sizes = moments.select("key").unionByName(facts.select("key")).groupBy(group.alias("group")).count().collect()  # at most KEY_GROUPS rows
    rows = sum(r["count"] for r in sizes)
    frequent = group.isin([r["group"] for r in sizes if r["count"] >= FREQUENT_SHARE * rows])
    borders = facts.filter(frequent).agg(F.percentile_approx(F.unix_micros("at"), [i / blocks for i in range(1, blocks)])).first()[0] or [0]
    cut = Bucketizer(splits=[-float("inf"), *map(float, sorted(set(borders))), float("inf")], inputCol="_micros", outputCol="_block")
    moment = F.struct(*moments.columns).alias("_moment")
    both = moments.select("key", "at", moment).unionByName(facts.select("key", "at", *names), allowMissingColumns=True)
    both = cut.transform(both.withColumn("_micros", F.unix_micros("at").cast("double"))).withColumn(
        "_block", F.when(frequent, F.col("_block")).otherwise(0.0)).drop("_micros")
    # At equal times moments come first, so they don't see these facts.
    running = Window.partitionBy("key", "_block").orderBy("at", F.col("_moment").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = both.filter(frequent).groupBy("key", "_block").agg(*[totals[n][0](n).alias(n) for n in names])
    before = per_block.select("key", "_block", *[totals[n][0](n).over(earlier).alias(f"_before_{n}") for n in names])
    within = both.withColumns({n: totals[n][0](n).over(running) for n in names}).filter("_moment is not null")
    return within.join(before, ["key", "_block"], "left").select(
        "_moment.*", *[totals[n][1](F.col(n), F.col(f"_before_{n}")).alias(n) for n in names])


def rating_training_table(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Each valid rating with what was known before it was given, as input for supervised models.

    Known are the other valid ratings received before: their number and mean
    for the same user (``user_n``, ``user_mean``) and track (``track_n``,
    ``track_mean``), re-ratings included. ``oid`` is the track's latest
    document extracted before. ``documents`` holds the ``oid``, ``filename``
    and ``extracted_at`` of documents with a usable vector.
    """
    rows = stored(distinct_events(events.filter(is_valid_rating()), [*EVENT_COLUMNS, "received_at"])
                  .withColumns({"track": track_file_name("track_id")}), "valid-ratings")

    def received(key: str) -> DataFrame:
        return rows.select(F.col(key).alias("key"), F.col("received_at").alias("at"), F.lit(1).alias("n"), F.col("rating").alias("total"))

    extracted = documents.select(F.col("filename").alias("key"), F.col("extracted_at").alias("at"), F.struct("extracted_at", "oid").alias("document"))
    by_user = known_before(rows.withColumns({"key": F.col("user_oid"), "at": F.col("rated_at")}), received("user_oid"), {"n": SUM, "total": SUM})
    by_user = stored(by_user.withColumnsRenamed({"n": "of_user", "total": "user_total"}).withColumn("key", F.col("track")), "known-of-users")
    both = known_before(by_user, received("track").unionByName(extracted, allowMissingColumns=True), {"n": SUM, "total": SUM, "document": MAX})
    # A clock that is wrong may date a rating after its own arrival.
    itself = (F.col("received_at") < F.col("rated_at")).cast("int")
    columns = []
    for name, n, total in (("user", "of_user", "user_total"), ("track", "n", "total")):
        others = F.coalesce(n, F.lit(0)) - itself
        columns += [others.cast("long").alias(f"{name}_n"), F.when(others > 0, (F.col(total) - itself * F.col("rating")) / others).alias(f"{name}_mean")]
    return both.select(*EVENT_COLUMNS, *columns, F.col("document.oid").alias("oid"))
