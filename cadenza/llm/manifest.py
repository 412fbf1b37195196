"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

The rows of a source are the leaves of a tree in which three nodes become one,
and the roots of all sources are the leaves of a last such tree. A row's proof
lists the siblings on its way to the top, so anyone who knows the top digest can
tell whether a row was changed without reading another one.

The leaves of a tree are cut into blocks of equal height. One task hashes
a block up to its root. Then the blocks exchange roots as in a butterfly: in each
round the three blocks that agree in all but one digit of their number swap
what they have, and each hashes the common ancestor for itself. Every block thus
learns its upper siblings on the way up, and nothing has to be passed down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import ship_package
from cadenza.sources.tables import stored

FANOUT = 3
# A block holds 3**7 = 2187 leaves.
BLOCK_LEVELS = 7
PATH = "array<struct<left:string,right:string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of all parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The leaf of a row: each value with its length in bytes before it, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, start, lambda below, step: digest(step["left"], below, step["right"]))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def node_levels(leaves: list[str], alone: bool, height: int) -> list[list[str]]:
    """The nodes of a block level by level, from its leaves to its root.

    A block that is ``alone`` in its tree ends at the first single node. Any
    other one has the ``height`` of a full block.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= height:
        levels.append(_parents(levels[-1]))
    return levels


def _numbered(leaves: DataFrame, height: int) -> DataFrame:
    """Add ``block`` and ``place`` to the leaves: their order by ``key`` and digest within each tree."""
    ranged = stored(leaves.repartitionByRange("tree", "key", "leaf").withColumn("part", F.spark_partition_id()), "leaves")
    sizes = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("tree").orderBy("part"))
    offsets = sizes.select("tree", "part", (so_far - F.col("n")).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "leaf"))
    place = F.col("ahead") + F.col("within") - 1
    return stored(ranged.withColumn("within", within).join(offsets, ["tree", "part"])
                  .withColumns({"place": place, "block": F.floor(place / FANOUT**height)})
                  .drop("part", "within", "ahead", "key"), "numbered-leaves")


def _swap(blocks: DataFrame, reach: int) -> DataFrame:
    """One round: blocks whose nodes of ``reach`` blocks have a common parent exchange these nodes.

    The last node of a tree may cover fewer blocks than its siblings. Its blocks
    then also answer in the places of those that are missing.
    """
    node, lane = F.floor(F.col("block") / reach), F.col("block") % reach
    open_ = F.col("width") > reach
    covered = F.least(F.lit(reach), F.col("width") - F.col("node") * reach)
    places = F.sequence("lane", F.lit(reach - 1).cast("long"), F.when(open_, covered).otherwise(reach))
    sent = (blocks.withColumns({"node": node, "lane": lane}).withColumn("to", F.explode(places))
            .withColumn("path", F.when(F.col("to") == F.col("lane"), F.col("path"))))
    group = Window.partitionBy("tree", F.floor(F.col("node") / FANOUT), "to")
    met = sent.withColumn("met", F.array_sort(F.collect_list(F.struct("node", "root")).over(group))).filter("to = lane")
    join = lambda side: F.array_join(F.transform(F.filter("met", side), lambda m: m["root"]), "")
    step = F.struct(join(lambda m: m["node"] < F.col("node")).alias("left"), join(lambda m: m["node"] > F.col("node")).alias("right"))
    met = met.withColumn("step", step)
    return met.select(
        "tree", "block", "width", F.when(open_, digest(F.col("step.left"), F.col("root"), F.col("step.right"))).otherwise(F.col("root")).alias("root"),
        F.when(open_, F.concat("path", F.array("step"))).otherwise(F.col("path")).alias("path"))


def _climbed(numbered: DataFrame, height: int) -> DataFrame:
    """For each block of each tree the tree's ``root``, the block's ``path`` to it and the ``width`` of the tree in blocks."""

    def tops(table: pa.Table) -> pa.Table:
        leaves = table.sort_by("place")["leaf"].to_pylist()
        ends = [[node_levels(leaves, alone, height)[-1][0]] for alone in (True, False)]
        return pa.table([*table.slice(0, 1).select(["tree", "block"]).columns, *ends], names=["tree", "block", "alone", "full"])

    tops_of = stored(numbered.select("tree", "block", "place", "leaf").groupBy("tree", "block").applyInArrow(
        tops, "tree string, block long, alone string, full string"), "block-roots")
    width = tops_of.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    blocks = tops_of.join(width, "tree").select(
        "tree", "block", "width", F.when(F.col("width") == 1, F.col("alone")).otherwise(F.col("full")).alias("root"), F.array().cast(PATH).alias("path"))
    widest, reach = width.agg(F.max("width")).first()[0] or 0, 1
    while reach < widest:
        blocks = _swap(blocks, reach)
        reach *= FANOUT
    return stored(blocks, "blocks")


def _with_paths(numbered: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """Each leaf with its whole ``path``: the siblings inside its block, then those of the block; ``roots`` are the block's."""
    step = pa.struct([("left", pa.string()), ("right", pa.string())])

    def paths(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        above, roots = block["path"][0].as_py(), block["roots"][0].as_py()
        levels = node_levels(leaves["leaf"].to_pylist(), block["width"][0].as_py() == 1, height)[:-1]
        found = []
        for at in range(len(leaves)):
            path = []
            for nodes in levels:
                run = at - at % FANOUT
                path.append({"left": "".join(nodes[run:at]), "right": "".join(nodes[at + 1:run + FANOUT])})
                at //= FANOUT
            found.append(path + above)
        return pa.table([leaves["row"], leaves["leaf"], pa.array([roots] * len(leaves), pa.list_(pa.string())), pa.array(found, pa.list_(step))],
                        names=["row", "leaf", "roots", "path"])

    schema = T.StructType([numbered.schema["row"], *T.DataType.fromDDL(f"leaf string, roots array<string>, path {PATH}").fields])
    return numbered.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(paths, schema)


def _name(source: Column) -> Column:
    """A source as a string that is never null and keeps the order: null first, then bytewise."""
    return F.coalesce(F.concat(F.lit(":"), source.cast("string")), F.lit(""))


def prove(documents: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """A Merkle proof for every document.

    Returns the columns of ``documents`` but its text, and ``leaf``, ``subroot``
    (the root of the document's source), ``root`` (that of all documents) and
    ``path``, the siblings to the left and right of each node on the way from
    the leaf to the root. Existing columns of these names are replaced.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``,
    each of which may be null; other columns aren't covered. Leaves are in the
    order of ``doc_id``, rows without an id first, and rows that share an id in
    the order of their digests; repeated rows are leaves of their own. Only
    digests are shuffled, so long texts cost no more than short ones. An empty
    table gives an empty result. One task hashes ``3**height`` leaves; the height
    has no influence on the result.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("text", "leaf", "subroot", "root", "path")]
    rows = _numbered(documents.select(
        _name(F.col("source")).alias("tree"), F.col("doc_id").alias("key"), leaf(*[F.col(c) for c in COLUMNS]).alias("leaf"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")), height)
    blocks = _climbed(rows, height)
    sources = _numbered(blocks.filter("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.struct("tree").alias("row")), height)
    above = _with_paths(sources, _climbed(sources, height).withColumn("roots", F.array("root")), height).select(
        "row.tree", F.col("path").alias("above"), F.col("roots").alias("top"))
    whole = blocks.join(above, "tree").select(
        "tree", "block", "width", F.concat("path", "above").alias("path"), F.concat(F.array("root"), "top").alias("roots"))
    return _with_paths(rows, whole, height).select("row.*", "leaf", F.get("roots", F.lit(0)).alias("subroot"), F.get("roots", F.lit(1)).alias("root"), "path")
