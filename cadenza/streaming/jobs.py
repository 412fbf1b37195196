"""Structured Streaming jobs with checkpointed progress.

Every job takes a streaming DataFrame (files landing in a folder, read with
``readStream``), writes to an output folder and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: the file
source remembers which files it has read, and open windows live in the
checkpointed state store.

Outputs are exactly-once. ``foreachBatch`` writes each attempt at batch ``N``
into a new folder below ``batch_id=N``, and readers take the last attempt of a
batch that was replayed; they also settle what several batches say about one key. Current ratings
and audited logins need no state for that, so no row is ever too late for them.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from cadenza.operators import accounts as A
from cadenza.operators import audio as AU
from cadenza.operators import recommend as R
from cadenza.operators.ratings import is_valid_rating, latest_per_pair
from cadenza.plans.workspace import write_table
from cadenza.session import new_run_folder


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``path`` as a stream; the checkpoint records which were read."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _start(writer, available_now: bool, wait: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _versioned_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/batch_id={batch_id}/attempt={time.time_ns()}")
    return write


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """What a stream wrote, with its ``batch_id``; of a replayed batch, the last attempt."""
    rows = spark.read.parquet(out_dir)
    # One row per batch. A join by batch would send each batch to one task.
    last = F.broadcast(rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt")


def newest_per_key(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key of a versioned output."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return versions.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


# --------------------------------------------------------------------------- audio


def ingest_audio(files: DataFrame, out_dir: str, checkpoint: str, root: str,
                 available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Extract MFCCs of new candidate files as they land; failures are recorded.

    Each micro-batch is decoded once and written to ``features`` and
    ``failures`` under its batch id.
    """
    extracted = AU.extract_mfcc(AU.candidates(files, root))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.filter(F.col("error").isNull()).select(
            "audio_file", F.substring_index("audio_file", "/", -1).alias("filename"), "n_frames", "mfcc")
        _versioned_writer(f"{out_dir}/features")(ok, batch_id)
        _versioned_writer(f"{out_dir}/failures")(batch.filter(F.col("error").isNotNull()).select("audio_file", "error"), batch_id)
        batch.unpersist()

    writer = extracted.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, wait)


def ingested_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every matrix the ingestion stream has written."""
    return read_batches(spark, f"{out_dir}/features").drop("batch_id")


def ingestion_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file the ingestion stream could not decode, with its error."""
    return read_batches(spark, f"{out_dir}/failures").drop("batch_id")


# --------------------------------------------------------------------------- ratings


def latest_ratings(events: DataFrame, out_dir: str, checkpoint: str,
                   available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep the current rating per (user, track) from a stream of rating events.

    Each batch is reduced to its latest row per pair, and ``current_ratings``
    takes the latest of all batches. A maximum ignores order and copies, so
    events may arrive late by any time or repeatedly.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _versioned_writer(out_dir)(latest_per_pair(batch), batch_id)

    writer = events.filter(is_valid_rating()).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, wait)


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-ratings table: the latest row per (user, track) of all batches."""
    return latest_per_pair(read_batches(spark, out_dir))


def hourly_track_ratings(events: DataFrame, out_dir: str, checkpoint: str, lateness: str = "8 days",
                         available_now: bool = True, wait: bool = True) -> list[StreamingQuery]:
    """Count and mean rating per track and hour of ``rated_at``.

    Events up to ``lateness`` behind the newest event time are counted in
    their window. A first query emits each window once, when it can no longer
    change, to ``final``. A second one keeps the present values of windows in
    ``open``. Each has its own progress below ``checkpoint``.
    """
    valid = (events.filter(is_valid_rating())
             .withWatermark("rated_at", lateness)
             .dropDuplicatesWithinWatermark(["rating_id"]))
    agg = (valid.groupBy(F.window("rated_at", "1 hour").alias("w"), "track_id")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
           .select("track_id", F.col("w.start").alias("window_start"), "n_ratings", "mean_rating"))
    return [_start(agg.writeStream.outputMode(mode).foreachBatch(_versioned_writer(f"{out_dir}/{part}"))
                   .option("checkpointLocation", f"{checkpoint}/{part}"), available_now, wait)
            for part, mode in (("final", "append"), ("open", "update"))]


def current_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table: all final windows, and the newest values of those still open."""
    key = ["track_id", "window_start"]
    final = read_batches(spark, f"{out_dir}/final").drop("batch_id")
    still_open = read_batches(spark, f"{out_dir}/open").join(final, key, "left_anti")
    return final.unionByName(newest_per_key(still_open, key))


# --------------------------------------------------------------------------- logins and requests


def login_audit(attempts: DataFrame, users: DataFrame, out_dir: str, checkpoint: str,
                available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Label attempts as they are logged, however late they arrive.

    ``users`` is a static table. A row logged twice may stand in two batches;
    ``audited_logins`` returns it once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _versioned_writer(out_dir)(A.audit_login_attempts(batch, users), batch_id)

    return _start(attempts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, wait)


def audited_logins(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every attempt the login audit has labelled, once."""
    return newest_per_key(read_batches(spark, out_dir), ["attempt_id"])


def login_alerts(attempts: DataFrame, users: DataFrame, out_dir: str, checkpoint: str, min_failures: int = 3,
                 max_gap: datetime.timedelta = datetime.timedelta(days=7), lateness: str = "1 day",
                 available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Raise one alert per burst of failed logins for a name, as soon as it has ``min_failures``.

    Failures of a name belong to one burst as long as each comes at most
    ``max_gap`` after the one before. ``users`` is a static table. A name is kept
    in the state until its burst can't go on any more. Attempts must arrive in
    the order of time, except within ``lateness`` of one micro-batch; a row that is
    logged twice counts once if its copy arrives next to it.
    """
    accounts = users.select("username", "password_digest").distinct()
    failures = (attempts.filter("username is not null").withWatermark("attempted_at", lateness)
                .join(accounts, ["username", "password_digest"], "left_anti")
                .select("username", "attempt_id", "attempted_at", F.unix_micros("attempted_at").alias("at")))
    gap = max_gap // datetime.timedelta(microseconds=1)

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        count, started, last, seen = state.get if state.exists else (0, 0, -gap - 1, [])
        rows, alerts = pd.concat(parts)[["at", "attempt_id"]].drop_duplicates("attempt_id").sort_values(["at", "attempt_id"]), []
        for at, attempt in rows.itertuples(index=False):
            if attempt in seen:
                continue
            if not count or at - last > gap:
                count, started = 0, at
            count += 1
            seen = [*seen, attempt] if at == last else [attempt]
            last = at
            if count == min_failures:
                alerts.append((key[0], started, at))
        state.update((count, int(started), int(last), [int(x) for x in seen]))
        state.setTimeoutTimestamp((int(last) + gap) // 1000 + 1)
        yield pd.DataFrame(alerts, columns=["username", "started_at", "alerted_at"])

    alerts = failures.groupBy("username").applyInPandasWithState(
        follow, "username string, started_at long, alerted_at long", "n long, started long, last long, seen array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)
    alerts = alerts.select("username", F.timestamp_micros("started_at").alias("started_at"), F.timestamp_micros("alerted_at").alias("alerted_at"))
    return _start(alerts.writeStream.foreachBatch(_versioned_writer(out_dir)).option("checkpointLocation", checkpoint), available_now, wait)


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert the stream has raised."""
    return read_batches(spark, out_dir).drop("batch_id")


def request_answers(requests: DataFrame, assignments: DataFrame, out_dir: str, checkpoint: str,
                    n: int = 10, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Answer requests as they arrive from the stored cluster assignments.

    The per-name seed table and the per-cluster lists (``n`` rows per
    cluster) are built once from the assignments and stored; the requests of
    each batch are joined to them, those for popular seeds apart.
    """
    lookup = new_run_folder(requests.sparkSession, "request-lookup")
    seeds = write_table(R.seed_clusters(assignments), f"{lookup}/seeds")
    lists = write_table(R.cluster_name_lists(assignments, n), f"{lookup}/lists")

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = R.recommend_for_requests(batch, None, n, seeds=seeds, lists=lists)
        _versioned_writer(out_dir)(answers, batch_id)

    return _start(requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, wait)


def answered_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every answer the stream has written."""
    return read_batches(spark, out_dir).drop("batch_id")
