"""Removing byte strings that occur more than once, found by sorting suffixes.

Passages that may repeat meet in one task (see ``repeats``). There all their
suffixes are merge-sorted. Two suffixes are compared through prefix hashes: a
binary search over the length finds their common extension in a logarithmic
number of steps, and the next byte decides the order. Windows that repeat then
stand side by side, and their bytes are compared to rule out hash collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm import repeats
from cadenza.llm import sequences as sq
from cadenza.sources.tables import read_table

WINDOW_BYTES = 200
GRAM_BYTES = 64


class Suffixes:
    """Suffixes of one buffer, compared on their first ``width`` bytes (at least 16)."""

    def __init__(self, data: np.ndarray, width: int, base: int = sq.BASES[0]):
        self.width = width
        self.data = np.concatenate([data, np.zeros(width + 16, np.uint8)])
        self.hash = sq.PrefixHash(self.data, base)
        self.whole = self.hash.windows(width)
        n = len(self.data) - 7
        self.eight = np.zeros(n, np.uint64)  # the next eight bytes as one number that sorts like them
        for i in range(8):
            self.eight = (self.eight << np.uint64(8)) | self.data[i:i + n]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes that differ within ``width`` bytes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.width)
        while len(a) and int((high - low).max()) > 1:
            middle = (low + high) // 2
            same = self.hash.of(a, a + middle) == self.hash.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether each suffix ``a`` sorts before ``b``, or equals it where ``or_equal``."""
        out = or_equal.copy()
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[differ], b[differ]
        shared = self.common(a, b)
        out[differ] = self.data[a + shared] < self.data[b + shared]
        return out

    def sort(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the suffixes ``at``, and which of them equal the one before in that order."""
        order = np.argsort(self.eight[at])
        ordered = at[order]
        new = np.concatenate([[True], self.eight[ordered[1:]] != self.eight[ordered[:-1]]])
        # Suffixes that agree on eight bytes go by the next ones: their group and these bytes fit into one number.
        bits = np.uint64(8 * -(-len(at).bit_length() // 8))
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        key = (np.cumsum(new)[tied].astype(np.uint64) << (np.uint64(64) - bits)) | (self.eight[ordered[tied] + 8] >> bits)
        again = np.argsort(key)
        order[tied], key = order[tied[again]], key[again]
        new[tied[1:]] |= key[1:] != key[:-1]
        ordered = at[order]
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(at)))
        some = sizes > 1
        where = sq.ranges(begins[some], sizes[some])
        order[where] = order[where][self._merge_sort(ordered[where], sizes[some])]
        ordered = at[order]
        equal = np.zeros(len(at), bool)
        equal[1:] = self.whole[ordered[1:]] == self.whole[ordered[:-1]]
        return order, equal

    def _merge_sort(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sort each group of suffixes; all groups merge their blocks at the same time."""
        order = np.arange(len(suffixes))
        group = np.repeat(np.cumsum(sizes) - sizes, sizes)
        end = group + np.repeat(sizes, sizes)
        place = np.arange(len(suffixes)) - group
        width = 1
        while len(sizes) and width < sizes.max():
            block = place // width
            other = group + (block ^ 1) * width
            moving = np.flatnonzero(other < end)
            low, high = other[moving], np.minimum(other[moving] + width, end[moving])
            first = low.copy()
            own, after = suffixes[order[moving]], block[moving] % 2 == 1
            while len(moving):
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                less = self.before(suffixes[order[middle]], own[open_], after[open_])
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            target = np.arange(len(suffixes))
            target[moving] = (group + (block & ~1) * width + place % width)[moving] + low - first
            merged = np.empty_like(order)
            merged[target] = order
            order = merged
            width *= 2
        return order

    def same_bytes(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether all pairs of suffixes really agree on ``width`` bytes."""
        steps = [*range(0, self.width - 7, 8), self.width - 8]
        return all(np.array_equal(self.eight[a + i], self.eight[b + i]) for i in steps)


def repeated_windows(data: np.ndarray, at: np.ndarray, width: int, rank: np.ndarray | None = None) -> np.ndarray:
    """Which of the windows that start ``at`` also start elsewhere in ``at``; with a ``rank``, where it is lower."""
    for base in sq.BASES:
        suffixes = Suffixes(data, width, base)
        order, equal = suffixes.sort(at)
        second = np.flatnonzero(equal)
        if suffixes.same_bytes(at[order[second]], at[order[second - 1]]):
            out = np.zeros(len(at), bool)
            out[order[second]] = out[order[second - 1]] = True
            if rank is not None:
                begins = np.flatnonzero(~equal)
                least = np.minimum.reduceat(rank[order], begins)
                out[order] &= rank[order] > np.repeat(least, np.diff(np.append(begins, len(at))))
            return out
    raise ArithmeticError("different windows had equal hashes under every base")


def _search(chunk: pa.Table, keep_first: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = sq.text_bytes(chunk["piece"].combine_chunks())
    counts = np.diff(offsets) - WINDOW_BYTES + 1
    at = sq.ranges(offsets[:-1], counts)
    row = np.repeat(np.arange(len(counts)), counts)
    rank = None
    if keep_first:
        place = np.empty(len(counts), np.int64)
        place[np.lexsort((chunk["start"].to_numpy(), chunk["h"].to_numpy(), chunk["id"].to_numpy()))] = np.arange(len(counts))
        rank = place[row] * (int(counts.max(initial=0)) + 1) + at - offsets[row]
    found = np.flatnonzero(repeated_windows(data, at, WINDOW_BYTES, rank))
    return repeats.merged_ranges(row[found], (at - offsets[row])[found], WINDOW_BYTES)


def remove_repeated_bytes(documents: DataFrame, keep_first: bool = False) -> DataFrame:
    """Remove every byte that lies in a 200-byte string starting anywhere else in the corpus.

    With ``keep_first``, each string stays where it occurs first: in the document
    with the smallest id, at its first place there.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes,
    and ``kept``, the remaining text without characters that a cut broke.
    ``row`` holds all columns of the document but its text. Strings are judged
    on the input, may overlap and may repeat within one document, but never
    cross documents.

    Null texts count as empty. A text shorter than 200 bytes stays whole.
    Equal rows are copies of each other, so longer ones lose all their text.
    Rows without an id are treated like the others.
    """
    texts = repeats.keyed_texts(documents)
    copies = repeats.copies_of_texts(texts)
    windows = repeats.Windows(WINDOW_BYTES, GRAM_BYTES, by_words=False, earlier_only=False, keep_first=keep_first)
    spans = repeats.repeated_spans(texts, copies, windows, partial(_search, keep_first=keep_first))
    # Copies of a whole text go, but with ``keep_first`` not the first of them.
    extra = F.when(F.col("first_id") == F.col("id"), 1).otherwise(F.col("copies")) if keep_first else F.col("copies")
    found = copies.join(spans, ["id", "h"], "left").select("id", "h", extra.alias("copies"), "spans")
    rows = repeats.keyed_texts(documents, with_row=True)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.StringType()),
                           rows.schema["row"]])
    return rows.join(found, ["id", "h"], "left").mapInArrow(_cut, schema)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sq.text_slices(batches):
        data, offsets = sq.text_bytes(batch["text"])
        sizes = np.diff(offsets)
        spans = batch["spans"]
        owner = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        start, end = (spans.flatten().field(name).to_numpy() + offsets[owner] for name in ("start", "end"))
        whole = np.flatnonzero((batch["copies"].to_numpy() > 1) & (sizes >= WINDOW_BYTES))
        gone = sq.covered(len(data), np.concatenate([start, offsets[whole]]), np.concatenate([end, offsets[whole + 1]]))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        firsts = offsets[:-1][sizes > 0]
        begins[firsts] = gone[firsts]
        removed_before, runs_before = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
        kept_at = offsets - removed_before[offsets]
        raw = data[~gone].tobytes()
        kept = [raw[a:b] for a, b in zip(kept_at[:-1], kept_at[1:], strict=True)]
        ids = batch["id"].to_numpy()
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, mask=ids == repeats.NO_ID), pa.array(sizes), pa.array(np.diff(removed_before[offsets])),
            pa.array(np.diff(runs_before[offsets])), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
            pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()), batch["row"]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "row"])


def byte_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere and a digest of what is left."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("kept", "row")


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """The documents, same columns, with every 200-byte string left only where it occurs first.

    No row is dropped: a text made of repeats only becomes empty. ``n_chars``,
    where present, follows the new text.
    """
    cut = remove_repeated_bytes(documents, keep_first=True).select("row.*", F.col("kept").alias("text"))
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cut.select(*[F.col(f"`{c}`") for c in documents.columns])
