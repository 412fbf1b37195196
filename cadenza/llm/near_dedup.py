"""Near-duplicate documents from weighted MinHash signatures made with darts.

A document is a weighted set: its five-word shingles, weighted by how often
they occur. Over each shingle lies a region as wide as its weight, at which
darts are thrown in an order that depends on the shingle alone. A signature of
``SIGNATURE`` coordinates needs only the first few thousand darts that hit the
document's regions, however many shingles it has: each dart is dealt to one
coordinate by hash, and the earliest dart per coordinate stays. Two documents
agree in a coordinate with a probability equal to their weighted Jaccard
similarity.

Equal texts are reduced to one first. Documents that agree in a whole band
share a bucket, where each is compared with one leader by their actual
shingles. This settles groups of any size at one comparison per member. Bands
choose leaders by different orders, so a document meets several others of its
group. Then all members of a bucket that are not yet connected are compared with
each other: sketches of the shingle sets rule out most pairs without error, and
the actual shingles decide the others. Linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import sequences as sq
from cadenza.session import new_run_folder, ship_package
from cadenza.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 28 bands of 6, a pair at similarity 0.8 shares no band with probability 0.0002.
BANDS, ROWS = 28, 6
# Different orders in which buckets choose their leaders.
ORDERS = 3
# Members of a bucket that one task compares with as many others. A larger bucket is divided into
# blocks of about this size, and every block meets every other one.
BLOCK_ROWS = 4096
# Bits of the sketch of a shingle set.
SKETCH_BITS = 1024
SIGNATURE = BANDS * ROWS


def dart_signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Weighted MinHash signatures of many sets: one row of ``size`` dart numbers each.

    Set ``i`` holds the distinct ``elements[offsets[i]:offsets[i + 1]]`` with
    positive ``weights``; no set may be empty. The region of an element is
    divided into cells of unit width, the last one cut by the weight. Darts
    reach a cell at exponential intervals, each at a random width.
    """
    n = len(offsets) - 1
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), cells)
    cell = sq.ranges(np.zeros(len(cells), np.int64), cells)
    owner = np.repeat(np.arange(n), np.diff(offsets))[element]
    width = np.minimum(weights[element] - cell, 1.0)
    cut = bool((width < 1).any())
    seed = sq.mix(elements[element] + sq.mix(cell.astype(np.uint64)))
    total = np.bincount(owner, weights=width, minlength=n)
    none = np.uint64(2**64 - 1)
    earliest = np.full(n * size, none)  # time in the upper half, dart number in the lower half
    # So many darts leave no coordinate empty in most sets; the others get twice as many.
    darts = size * np.log(size) + 2 * size
    again = np.arange(n)
    while len(again):
        at = np.flatnonzero(np.isin(owner, again)) if len(again) < n else np.arange(len(seed))
        own, base, until = owner[at], seed[at], (darts / total)[owner[at]]
        time, step = np.zeros(len(at)), 0
        while len(at):
            step += 1
            dart = sq.mix(base + np.uint64(step * sq.BASES[1] % 2**64))
            time -= np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2**53)
            due = time <= until
            at, own, base, until, time, dart = (x[due] for x in (at, own, base, until, time, dart))
            spread = dart * np.uint64(sq.BASES[0])
            slot = own * size + ((spread >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
            number = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (spread >> np.uint64(32))
            if cut:
                inside = (sq.mix(dart) >> np.uint64(11)) / 2**53 < width[at]
                slot, number = slot[inside], number[inside]
            np.minimum.at(earliest, slot, number)
        again = np.flatnonzero((earliest.reshape(n, size) == none).any(axis=1))
        darts *= 2
    return (earliest & np.uint64(2**32 - 1)).astype(np.uint32).reshape(n, size)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs, and offsets per text.

    Words are compared in lower case (ASCII). A text of fewer than five words
    is one shingle.
    """
    data, offsets = sq.text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    begins, ends, firsts = sq.words(data, offsets)
    codes = sq.word_codes(data, begins, ends)
    sizes = np.diff(firsts)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    start = sq.ranges(firsts[:-1], counts)
    owner = np.repeat(np.arange(len(sizes)), counts)
    hashes = sq.mix(sq.PrefixHash(codes).of(start, np.minimum(start + SHINGLE_WORDS, firsts[1:][owner])))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    weights = np.diff(np.append(first, len(hashes))).astype(np.float64)
    return hashes[first], weights, np.searchsorted(owner[first], np.arange(len(sizes) + 1))


def shingle_table(documents: DataFrame) -> DataFrame:
    """One stored row per document that has words.

    ``row`` numbers the rows, ``content`` is a hash of the weighted shingle
    set, ``bands`` holds a hash per band and ``shingles`` the set itself as 32-bit hashes,
    where each repetition of a shingle counts as an element of its own. ``sketch`` has a
    bit for each remainder of these hashes, set if an odd number of them leave it.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in sq.text_slices(batches):
            elements, weights, offsets = shingle_sets(batch["text"])
            some = np.flatnonzero(np.diff(offsets) > 0)
            if not len(some):
                continue
            offsets = np.append(offsets[some], len(elements))
            darts = dart_signatures(elements, weights, offsets, SIGNATURE)
            code = sq.PrefixHash(darts.ravel().astype(np.uint64))
            start = np.arange(0, len(some) * SIGNATURE, ROWS)
            bands = sq.mix(code.of(start, start + ROWS)).view(np.int64)
            counts = weights.astype(np.int64)
            single = sq.mix(np.repeat(elements, counts) + sq.ranges(np.zeros(len(counts), np.int64), counts).astype(np.uint64))
            ends = np.concatenate([[0], np.cumsum(counts)])[offsets]
            short = (single >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + len(some)), "doc_id": batch["doc_id"].take(pa.array(some)),
                "content": sq.mix(sq.PrefixHash(single).of(ends[:-1], ends[1:])).view(np.int64),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands)),
                "sketch": sketches(short, ends),
                "shingles": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(short.view(np.int32)))})
            row += len(some)

    return _stored(documents.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, content long, bands array<long>, sketch binary, shingles array<int>"), "shingles")


def sketches(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parity of the number of values at each remainder by ``SKETCH_BITS``, for each set.

    An element that only one of two sets holds changes one bit. So two sketches
    differ in at most as many bits as there are such elements.
    """
    n = len(ends) - 1
    at = np.repeat(np.arange(n), np.diff(ends)) * SKETCH_BITS + values % SKETCH_BITS
    odd = np.bincount(at, minlength=n * SKETCH_BITS).astype(np.uint8) & 1
    size = SKETCH_BITS // 8
    return sq.binary_pieces(np.packbits(odd), np.arange(n) * size, np.arange(1, n + 1) * size)


def similar_rows(table: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar rows of ``shingle_table``, enough to connect every class."""
    same = table.groupBy("content").agg(F.min("row").alias("a"), F.count(F.lit(1)).alias("n"))
    copies = table.select("row", "content").join(same.filter("n > 1"), "content").filter("row <> a").select("a", F.col("row").alias("b"))
    firsts = same.select(F.col("a").alias("row"))

    bands = table.select("row", F.posexplode("bands").alias("band", "code"))
    shared = bands.groupBy("band", "code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    buckets = _stored(bands.join(shared, ["band", "code"]).join(firsts, "row"), "buckets")
    order = F.xxhash64("row", F.col("band") % ORDERS)
    leaders = buckets.groupBy("band", "code").agg(F.min_by("row", order).alias("leader"))
    met = buckets.join(leaders, ["band", "code"]).filter("row <> leader")
    compared = _compared(met.select(F.col("leader").alias("a"), F.col("row").alias("b")).distinct(), table)
    links = _stored(compared.filter("similar").select("a", "b"), "led")
    # The likeliest partner of each row settles most; the second time no pair is left out.
    for likeliest in (True, False):
        pairs = _stored(_open_pairs(table, buckets, components(links), likeliest), "pairs")
        rows = _stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "paired")
        found = _compared(pairs, table.join(rows, "row", "left_semi")).filter("similar").select("a", "b")
        links = _stored(links.unionByName(found), "linked")
    return copies.unionByName(links).distinct()


def _compared(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Whether the rows ``a`` and ``b`` of each pair are ``similar`` by their actual shingles."""
    sets = table.select("row", "shingles")
    both = F.size(F.array_intersect("shingles", "others"))
    return (pairs.join(sets.withColumnRenamed("row", "b"), "b")
            .join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("others")), "a")
            .select("a", "b", F.size("shingles").alias("n"), F.size("others").alias("m"), both.alias("both"))
            .select("a", "b", (F.col("both") >= SIMILARITY * (F.col("n") + F.col("m") - F.col("both"))).alias("similar")))


def _open_pairs(table: DataFrame, buckets: DataFrame, roots: DataFrame, likeliest: bool) -> DataFrame:
    """Pairs ``a``, ``b`` that share a bucket, are not connected yet and may be similar by their sketches.

    With ``likeliest``, each row is paired with its likeliest partner in a block only.
    """
    placed = buckets.join(roots, "row", "left").select("band", "code", "row", F.coalesce("root", "row").alias("root"))
    mixed = (placed.groupBy("band", "code").agg(F.min("root").alias("least"), F.max("root").alias("greatest"), F.count(F.lit(1)).alias("size"))
             .filter("least <> greatest").select("band", "code", F.ceil(F.col("size") / BLOCK_ROWS).alias("parts")))
    members = (placed.join(mixed, ["band", "code"]).withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
               .join(table.select("row", "sketch", F.size("shingles").alias("n")), "row")
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .select(F.xxhash64("band", "code", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                       "part", "row", "root", "n", "sketch"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in sq.key_chunks(batches, "block", 4 * 1024 * 1024):
            block, part, row, root, n = (chunk[c].to_numpy() for c in ("block", "part", "row", "root", "n"))
            sketch = sq.text_bytes(chunk["sketch"].combine_chunks())[0].reshape(len(row), -1).view(np.uint64)
            cuts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                left = right = np.arange(begin, end)
                if part[begin:end].min() < part[begin:end].max():
                    own = part[begin:end] == part[begin]
                    left, right = left[own], right[~own]
                for a, b in _likely_pairs(left, right, root, n, sketch, likeliest):
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(row[a], row[b]), "b": np.maximum(row[a], row[b])})

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long").distinct()


def _likely_pairs(left: np.ndarray, right: np.ndarray, root: np.ndarray, n: np.ndarray, sketch: np.ndarray,
                  likeliest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from ``left`` and ``right`` with different roots whose sizes and sketches allow the similarity.

    Sets of ``n`` and ``m`` elements are similar only if at most
    ``(n + m) * (1 - SIMILARITY) / (1 + SIMILARITY)`` elements are in one of them alone.
    """
    roots, counts = np.unique(root[right], return_counts=True)
    main = roots[counts.argmax()]
    rest = left[root[left] != main]
    # Rows of the main root need no comparison with each other.
    sides = [(rest, right)] if left is right else [(rest, right), (right[root[right] != main], left[root[left] == main])]
    for some, others in sides:
        some, others = some[np.argsort(n[some])], others[np.argsort(n[others])]
        step = max(1, 2**18 // max(1, len(others)))
        for at in range(0, len(some), step):
            a = some[at:at + step]
            first, last = np.searchsorted(n[others], [SIMILARITY * n[a[0]] - 1e-6, n[a[-1]] / SIMILARITY + 1e-6])
            b = others[first:last]
            if not len(b):
                continue
            apart = np.zeros((len(a), len(b)), np.int32)
            for word in range(sketch.shape[1]):
                apart += np.bitwise_count(sketch[a, word][:, None] ^ sketch[b, word][None, :])
            share = np.maximum(apart, np.abs(n[a][:, None] - n[b][None, :])) / (n[a][:, None] + n[b][None, :])
            share[root[a][:, None] == root[b][None, :]] = 1
            may = share <= (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
            if likeliest:
                may &= np.arange(len(b)) == share.argmin(axis=1)[:, None]
            i, j = np.nonzero(may)
            if len(i):
                yield a[i], b[j]


def components(links: DataFrame) -> DataFrame:
    """Smallest row of the component of each linked row: ``row``, ``root``.

    Alternates two steps until nothing changes: every row links its larger
    neighbours to its smallest one, then its smaller neighbours. Paths shorten
    by a constant factor per round, and the number of links never grows.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b")).filter("a <> b").distinct()
        edges = _stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("row"), F.col("b").alias("root"))
        before = now


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which ends its lineage."""
    path = f"{new_run_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of near-duplicates of each document: ``doc_id``, ``class_id``, ``class_size``, ``n_links``.

    ``class_id`` is the smallest document id of the class, and ``n_links`` the
    number of documents it was directly compared with and found similar to.
    Two documents are similar if their weighted sets of five-word shingles
    have a Jaccard similarity of 0.8 or more.

    Repeated rows are copies of each other. A null or empty text has no
    shingles and forms a class of its own, as does a row without an id (its
    ``class_id`` is null unless it has near-duplicates). Other columns are ignored.
    """
    table = shingle_table(documents)
    links = _stored(similar_rows(table), "similar")
    roots = components(links)
    degree = (links.select(F.explode(F.array("a", "b")).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("n_links")))
    root = F.coalesce("root", "row")
    members = table.select("row", "doc_id").join(degree, "row").join(roots, "row", "left").select(
        "doc_id", root.alias("root"), "n_links")
    classes = members.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    found = members.join(classes, "root").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("class_size").alias("class_size"), F.sum("n_links").alias("n_links"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_per_class(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each class stays.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    gone = _stored(near_duplicate_classes(documents).filter("doc_id <> class_id").select("doc_id").distinct(), "gone")
    again = _stored(documents.filter("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").select("doc_id"), "repeated-ids")
    once = documents.join(gone.unionByName(again), "doc_id", "left_anti")
    several = documents.join(again, "doc_id", "left_semi").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return once.select(*columns).unionByName(several.select(*columns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
