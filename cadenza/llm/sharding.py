"""Shards of equal bytes that hold similar documents, cut by a k-d tree.

Documents are points in a space of metadata: length, language and source. The
tree starts with all of them and splits a node along its widest dimension at
the weighted median, so that both sides hold the bytes of the shards they will
become. It stops when a node is one shard.

Medians come from histograms of all nodes at once, refined until the bin with
the cut is light. Only bin sums of at most one node per shard reach the driver.

Copies of a text stay in one shard, unless they outweigh a whole one. A group of
copies or a document that is large next to a shard would upset a median, so these
are placed first, each where there is most room, and the tree fills what is left.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import new_run_folder
from cadenza.sources.tables import read_table

DIMENSIONS = ("length", "language", "source")
BINS = 1024
# A cut is exact enough when the bytes it may misplace are below this share of a shard.
TOLERANCE = 0.001
# Copies of a text above this share of a shard are placed before the tree is cut; there are at most 100 such groups for each shard.
HEAVY = 0.01
ROWS_PER_BLOCK = 200_000


@dataclass
class Node:
    """A tree node: ``shards`` leaves below it, numbered from ``first``."""

    number: int
    first: int
    shards: int
    axis: int = 0
    low: float = 0.0
    high: float = 0.0
    before: float = 0.0  # bytes of the node below ``low``
    cut: float = 0.0


def _with_nodes(points: DataFrame, nodes: list[Node]) -> DataFrame:
    """Join to each point the fields of its node: at most one small row per shard is broadcast."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in (
        ("node", n.number), ("axis", n.axis), ("low", n.low), ("high", n.high), ("cut", n.cut), ("first", n.first))]) for n in nodes])
    table = points.sparkSession.range(1).select(F.inline(rows))
    return points.join(F.broadcast(table), "node").withColumn("value", F.get(F.array(*DIMENSIONS), F.col("axis")))


def _spread(value: Column) -> Column:
    """A hash as a number from 0 to 1."""
    return F.pmod(F.xxhash64(value), F.lit(2**31)) / F.lit(float(2**31))


def place_heavy(units: DataFrame, shards: int, target: float) -> tuple[DataFrame, list[float]]:
    """The ``shard`` of each unit above ``HEAVY``, and the room that then remains in every shard.

    The heaviest comes first and goes where there is most room.
    """
    order = Window.orderBy(F.col("weight").desc(), "mark", "part")
    heavy = units.filter(F.col("weight") > HEAVY * target).select("mark", "part", "weight", F.row_number().over(order).alias("turn"))
    room, chosen = [(-target, shard) for shard in range(shards)], []
    for r in heavy.select("turn", "weight").orderBy("turn").collect():
        free, shard = heapq.heappop(room)
        chosen.append((r["turn"], shard))
        heapq.heappush(room, (free + r["weight"], shard))
    placed = heavy.join(F.broadcast(units.sparkSession.createDataFrame(chosen, "turn int, shard int")), "turn").select("mark", "part", "shard")
    return placed, [max(0.0, -free) for free, _ in sorted(room, key=lambda x: x[1])]


def split_tree(points: DataFrame, room: list[float]) -> DataFrame:
    """The ``shard`` of each point, known by ``mark`` and ``part``; shard ``i`` gets a share like ``room[i]``.

    Points have a ``weight`` and one column from 0 to 1 per dimension.
    """
    total, shards = points.agg(F.sum("weight")).first()[0] or 0, len(room)
    tolerance = TOLERANCE * total / shards
    nodes = [Node(0, 0, shards)]
    points = points.withColumn("node", F.lit(0))
    while any(n.shards > 1 for n in nodes):
        ranges = points.groupBy("node").agg(F.sum("weight").alias("weight"), *[
            f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("min", F.min), ("max", F.max))]).collect()
        by_number = {n.number: n for n in nodes}
        goals = {}
        for r in ranges:
            n = by_number[r["node"]]
            spans = [r[f"max_{d}"] - r[f"min_{d}"] for d in DIMENSIONS]
            n.axis = spans.index(max(spans))
            n.low, n.high = r[f"min_{DIMENSIONS[n.axis]}"], r[f"max_{DIMENSIONS[n.axis]}"] + 1e-9
            n.cut = n.high
            if n.shards > 1:
                left, both = sum(room[n.first:n.first + n.shards // 2]), sum(room[n.first:n.first + n.shards])
                goals[n.number] = r["weight"] * (left / both if both else 0.5)
        _find_cuts(points, [by_number[k] for k in goals], goals, tolerance)
        side = F.when(F.col("value") >= F.col("cut"), 2).otherwise(1)
        points = _with_nodes(points, nodes).select("mark", "part", "weight", *DIMENSIONS, (F.col("node") * 2 + side).alias("node"))
        nodes = [child for n in nodes for child in (
            [Node(2 * n.number + 1, n.first, n.shards // 2), Node(2 * n.number + 2, n.first + n.shards // 2, n.shards - n.shards // 2)]
            if n.shards > 1 else [Node(2 * n.number + 1, n.first, 1)])]
    return _with_nodes(points, nodes).select("mark", "part", F.col("first").alias("shard"))


def _find_cuts(points: DataFrame, nodes: list[Node], goals: dict[int, float], tolerance: float) -> None:
    """Set the cut of each node where the weight below it reaches the goal."""
    searching = list(nodes)
    while searching:
        sums: dict[int, dict[int, float]] = {n.number: {} for n in searching}
        inside = _with_nodes(points, searching).filter("value >= low and value < high")
        for r in inside.withColumn("bin", F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * BINS)).groupBy("node", "bin").agg(F.sum("weight").alias("weight")).collect():
            sums[r["node"]][r["bin"]] = r["weight"]
        for n in list(searching):
            width = (n.high - n.low) / BINS
            below, goal, heavy = n.before, goals[n.number], 0.0
            for b in sorted(sums[n.number]):
                heavy = sums[n.number][b]
                if below + heavy >= goal:
                    break
                below += heavy
            else:
                b, heavy = BINS, 0.0
            start, end = n.low + b * width, n.low + (b + 1) * width
            if heavy <= tolerance or width < 1e-13:
                n.cut = start if goal - below < below + heavy - goal else end
                searching.remove(n)
            else:
                n.low, n.high, n.before = start, end, below


def shard_documents(documents: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Assign every document to a shard and number the documents of each shard.

    Give the number of ``shards`` or the ``target_bytes`` of one. Returns one
    row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` (always ``bytes``: shards have nearly equal sizes),
    ``shard`` from 0, ``slot`` (without gaps from 0 in each shard) and
    ``grown_shard``, null because a tree for more shards is cut anew.

    Null texts count as empty, and null languages and sources as values of
    their own. Repeated rows each get a slot. Columns other than ``doc_id``,
    ``text``, ``lang`` and ``source`` are ignored.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("mark"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shards = shards or max(1, round(total / (target_bytes or total or 1)))

    # Fewer groups than shards can outweigh one, so they fit a broadcast.
    large = rows.groupBy("mark").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > total / shards)
    part = F.when(F.col("bytes").isNotNull(), F.xxhash64("doc_id")).otherwise(0)
    rows = rows.join(F.broadcast(large), "mark", "left").withColumn("part", part).drop("bytes")
    units = rows.groupBy("mark", "part").agg(
        F.sum("size").alias("weight"), F.max("size").alias("size"), F.min("lang").alias("lang"), F.min("source").alias("source"))
    # Where documents agree in a dimension, a hash decides, so a median can cut through them.
    tie = _spread(F.concat_ws("|", "mark", "part")) / 2**20
    units.select("mark", "part", "weight", (F.log2("size") / 40 + tie).alias("length"), (_spread(F.col("lang")) + tie).alias("language"),
                 (_spread(F.col("source")) + tie).alias("source")).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    heavy, room = place_heavy(units, shards, total / shards)
    light = units.filter(F.col("weight") <= HEAVY * total / shards)
    placed = heavy.unionByName(split_tree(light, room))

    blocks = max(1, count // (ROWS_PER_BLOCK * shards))
    rows = rows.join(placed, ["mark", "part"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    rows.write.parquet(f"{folder}/placed")
    rows = spark.read.parquet(f"{folder}/placed")
    sizes = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return rows.withColumn("place", within).join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("ahead") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=24)
