"""Rating events: validation, current ratings, summaries, splits and id mapping.

Events can be re-sent (rows sharing a ``rating_id`` are copies), arrive late,
and re-rate an earlier (user, track) pair. The current rating of a pair is
the event with the latest ``rated_at``, ties to the larger ``rating_id``,
whatever the arrival order. One track may hold a large share of all events,
so every per-track aggregate here is a plain ``groupBy`` whose partial
aggregation collapses the hot key inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.columns import event_order_key

RATING_MIN = 1.0
RATING_MAX = 5.0


def rating_problem() -> Column:
    """The first failing check of an event, or null when it is usable."""
    r = F.col("rating")
    return (F.when(F.col("user_oid").isNull(), F.lit("no_user"))
            .when(r.isNull(), F.lit("no_rating"))
            .when(F.isnan(r), F.lit("not_a_number"))
            .when((r < RATING_MIN) | (r > RATING_MAX), F.lit("out_of_range")))


def is_valid_rating() -> Column:
    """A user is given and the rating is a number from 1 to 5."""
    r = F.col("rating")
    return (F.col("user_oid").isNotNull() & r.isNotNull() & ~F.isnan(r)
            & (r >= RATING_MIN) & (r <= RATING_MAX))


EVENT_COLUMNS = ["rating_id", "user_oid", "track_id", "rating", "rated_at"]


def distinct_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``rating_id``.

    Re-sent copies are identical rows, so a plain ``distinct`` over the
    needed columns removes them; unlike ``dropDuplicates`` on the id, which
    keeps the first value of every other column, it runs as a hash aggregate.
    """
    return events.select(*(columns or EVENT_COLUMNS)).distinct()


def validate_ratings(events: DataFrame) -> DataFrame:
    """Every distinct event with ``valid`` and the first failing check as ``reason``."""
    return (distinct_events(events, ["rating_id", "user_oid", "track_id", "rating"])
            .select("rating_id", "user_oid", "track_id", "rating", rating_problem().alias("reason"))
            .withColumn("valid", F.col("reason").isNull())
            .select("rating_id", "user_oid", "track_id", "rating", "valid", "reason"))


def valid_events(events: DataFrame) -> DataFrame:
    """Distinct usable events (re-ratings kept)."""
    return distinct_events(events.filter(is_valid_rating()))


def latest_ratings(events: DataFrame) -> DataFrame:
    """The current rating of every (user, track) pair from usable events.

    Copies of one event cannot change a maximum, so no deduplication pass
    is needed; the aggregate keeps one row per pair and task.
    """
    return latest_per_pair(events.filter(is_valid_rating()))


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Per (user, track), the row with the latest ``rated_at``, ties to the larger ``rating_id``."""
    key = event_order_key("rated_at", "rating_id")
    return (rows.groupBy("user_oid", "track_id")
            .agg(F.max_by("rating", key).alias("rating"), F.max_by("rated_at", key).alias("rated_at"),
                 F.max_by("rating_id", key).alias("rating_id")))


def latest_by_period(events: DataFrame, unit: str) -> DataFrame:
    """The latest usable rating of every (user, track) pair in each calendar ``unit``, whose start is ``period``."""
    key = event_order_key("rated_at", "rating_id")
    return (events.filter(is_valid_rating()).groupBy(F.date_trunc(unit, "rated_at").alias("period"), "user_oid", "track_id")
            .agg(*[F.max_by(c, key).alias(c) for c in ("rating", "rated_at", "rating_id")]))


def track_rating_stats(latest: DataFrame) -> DataFrame:
    """Count, raters, mean, minimum and maximum of each track's current ratings.

    ``latest`` has one row per (user, track), so raters equal ratings; the
    distinct count is still computed rather than assumed.
    """
    return (latest.groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("user_oid").alias("n_users"),
                 F.avg("rating").alias("mean_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def top_rated_tracks(latest: DataFrame, n: int = 10, min_ratings: int = 20) -> DataFrame:
    """The ``n`` best-rated tracks with at least ``min_ratings`` ratings.

    Ordered by mean rating, then number of ratings (both descending), then
    track id. The sort is a top-``n`` taken per task and merged, so only
    ``n`` rows per task move.
    """
    stats = (latest.groupBy("track_id")
             .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings"))
             .filter(F.col("n_ratings") >= min_ratings))
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("track_id").asc()]
    top = stats.orderBy(*order).limit(n)
    # At most n rows remain, so a single-partition window is bounded by n.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "track_id", "mean_rating", "n_ratings"))


def user_rating_profile(events: DataFrame) -> DataFrame:
    """Per user: usable events, distinct tracks, mean current rating, first and last time."""
    key = event_order_key("rated_at", "rating_id")
    pairs = (valid_events(events).groupBy("user_oid", "track_id")
             .agg(F.count(F.lit(1)).alias("n"), F.max_by("rating", key).alias("current"),
                  F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")))
    return pairs.groupBy("user_oid").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_tracks"), F.avg("current").alias("mean_rating"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def approx_distinct_raters(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per track (relative standard error ``rsd``)."""
    return (events.filter(F.col("user_oid").isNotNull())
            .groupBy("track_id")
            .agg(F.approx_count_distinct("user_oid", rsd).alias("est_users")))


def _uniform(seed: int, salt: str, *cols: str) -> Column:
    """A reproducible value in [0, 1) from the hash of the seed and the keys.

    It depends only on the keys, never on row order, partitioning or the
    rating itself, so a rerun gives the same answer.
    """
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))


def train_test_split(latest: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Each pair on side ``train`` or ``test``, by a hash of its keys and the seed."""
    u = _uniform(seed, "split", "user_oid", "track_id")
    return latest.withColumn("side", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def stratified_sample(latest: DataFrame, fractions: dict[str, float] | None = None,
                      default_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Keep each row with its user's probability; users not in ``fractions`` are dropped.

    With ``fractions=None`` every user gets ``default_fraction``. Spark
    chooses how to join the fractions, so they may cover every user.
    """
    u = _uniform(seed, "sample", "user_oid", "track_id")
    if fractions is None:
        return latest.filter(u < F.lit(default_fraction))
    spark = latest.sparkSession
    table = spark.createDataFrame([(k, float(v)) for k, v in fractions.items()],
                                  "user_oid string, _fraction double")
    return latest.join(table, "user_oid").filter(u < F.col("_fraction")).drop("_fraction")


def dense_ids(keys: DataFrame, key_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key_col`` 0..n-1 in key order.

    Keys are range-partitioned and sorted, so a key's id is the count of
    smaller keys: the position within its partition plus the sizes of all
    earlier partitions. Only the per-partition counts (one row per
    partition) are combined in one place. The partitioned keys are
    checkpointed so that counting and numbering see the same partitions.
    Returns ``key_col, id``.
    """
    spark = keys.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key_col).filter(F.col(key_col).isNotNull()).distinct()
    ranged = (distinct.repartitionByRange(parts, key_col).sortWithinPartitions(key_col)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    from cadenza.session import checkpoint_root

    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: the running total runs on a table of that size.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .select(key_col, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("int").alias("id")))


def encode_ids(events: DataFrame) -> DataFrame:
    """Dense 32-bit ids for users and tracks: ``kind, key, id`` with ids 0..n-1 per kind."""
    users = dense_ids(events, "user_oid").select(F.lit("user").alias("kind"),
                                                 F.col("user_oid").alias("key"), "id")
    tracks = dense_ids(events, "track_id").select(F.lit("track").alias("kind"),
                                                  F.col("track_id").cast("string").alias("key"), "id")
    return users.unionByName(tracks)


def new_ids(events: DataFrame, known: DataFrame) -> DataFrame:
    """Ids for the users and tracks of ``events`` that the mapping ``known`` doesn't hold yet: ``kind, key, id``.

    They go on where the ids of each kind end, without gaps, so that ``known``
    and the result together are again a mapping like that of ``encode_ids``.
    """
    both = events.select("user_oid", F.col("track_id").cast("string").alias("track_id")).distinct().select(F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_oid").alias("key")),
        F.struct(F.lit("track").alias("kind"), F.col("track_id").alias("key")))).alias("entry"))
    fresh = both.select("entry.*").filter("key is not null").join(known, ["kind", "key"], "left_anti")
    places = dense_ids(fresh.select(F.struct("kind", "key").alias("entry")), "entry").select("entry.*", "id")
    # One row per kind.
    first = places.groupBy("kind").agg(F.min("id").alias("first"))
    used = known.groupBy("kind").agg((F.max("id") + 1).alias("used"))
    shift = F.broadcast(first.join(used, "kind", "left").select("kind", (F.coalesce("used", F.lit(0)) - F.col("first")).alias("shift")))
    return places.join(shift, "kind").select("kind", "key", (F.col("id") + F.col("shift")).cast("int").alias("id"))


def merge_current(current: DataFrame | None, events: DataFrame) -> DataFrame:
    """Upsert new events into a current-ratings table.

    The result holds, per (user, track), the row with the latest ``rated_at``
    (ties to the larger ``rating_id``) among the stored row and the new
    usable events, so a late, older event never replaces a newer one and
    merging the same events again changes nothing.
    """
    incoming = latest_ratings(events)
    cols = ["user_oid", "track_id", "rating", "rated_at", "rating_id"]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_pair(both).select(*cols)


# Upper bounds (hours) of the arrival-delay buckets; the last bucket is open.
DELAY_BUCKETS_HOURS = [1, 6, 24, 72, 168]


def rating_arrival_delay(events: DataFrame) -> DataFrame:
    """Distinct usable events by how long after ``rated_at`` they arrived.

    Buckets end at 1, 6, 24, 72 and 168 hours, and the last holds anything
    later, so the lateness a stream must accept can be read off directly.
    ``bucket`` is the bucket's upper bound in hours (null for the open one).
    """
    delay_h = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / F.lit(3.6e9)
    bucket = F.lit(None).cast("int")
    for bound in reversed(DELAY_BUCKETS_HOURS):
        bucket = F.when(delay_h < bound, F.lit(bound)).otherwise(bucket)
    valid = distinct_events(events.filter(is_valid_rating()),
                            ["rating_id", "user_oid", "track_id", "rating", "rated_at", "received_at"])
    return (valid.groupBy(bucket.alias("bucket_hours"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.max(delay_h).alias("max_delay_hours")))
