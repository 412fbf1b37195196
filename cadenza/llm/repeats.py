"""Finding every window of text that occurs more than once in a corpus.

Comparing all windows of a corpus would shuffle many times its size. Instead
each window is filed under the smallest hash among the short grams inside it.
Equal windows hold equal grams, so they always share that key, and neighbouring
windows mostly share it too, so a text becomes a few passages, each with one
key. Only passages whose key occurs in another passage are shuffled, and an
exact search then runs on the passages that meet.

* Copies of a whole text are reduced to their first document beforehand.
* A key with more than ``HOT_PASSAGES`` passages would overload one task. Its
  windows are compared by 128-bit hashes in an aggregation, which Spark
  combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm import sequences as sq
from cadenza.session import new_run_folder, ship_package

# Passages under one key that a single task still compares; about 5 MB of text.
HOT_PASSAGES = 20_000
# Bytes of passages searched at a time within a task.
CHUNK_BYTES = 2 * 1024 * 1024
# Stands for a missing document id, so that joins keep such rows.
NO_ID = -(2**63)

Search = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """What is compared: ``length`` consecutive bytes or words, keyed by grams of ``gram``."""

    length: int
    gram: int
    by_words: bool
    earlier_only: bool  # a window counts as repeated only if a smaller id holds it too
    keep_first: bool = False  # or if it also starts earlier in the same text


@dataclass
class Symbols:
    """The bytes or words of a batch, where each text begins among them, and their byte ranges."""

    symbols: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def symbols_of(data: np.ndarray, offsets: np.ndarray, by_words: bool) -> Symbols:
    """Split the texts of a batch into the symbols that windows count."""
    if by_words:
        begins, ends, firsts = sq.words(data, offsets)
        return Symbols(sq.word_codes(data, begins, ends), firsts, begins, ends)
    at = np.arange(len(data) + 1)
    return Symbols(data, offsets, at[:-1], at[1:])


@dataclass
class Passages:
    """Runs of windows with one key: text index, first symbol, number of windows."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray


def cut_passages(symbols: np.ndarray, offsets: np.ndarray, windows: Windows) -> Passages:
    """Group the windows of each text into passages that share their smallest gram hash."""
    none = np.zeros(0, np.int64)
    if len(symbols) < windows.length:
        return Passages(none, none, none, none)
    grams = sq.mix(sq.PrefixHash(symbols).windows(windows.gram))
    least = sq.sliding_min(grams, windows.length - windows.gram + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    at = np.flatnonzero(np.arange(len(least)) + windows.length <= offsets[1:][text])
    if not len(at):
        return Passages(none, none, none, none)
    least, text = least[at], text[at]
    new = np.ones(len(at), bool)
    # A gram that leaves the window ends the passage, even if an equal one follows:
    # a text that repeats itself then has several passages with one key.
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (grams[at[:-1]] == least[:-1])
    first = np.flatnonzero(new)
    return Passages(least[first].view(np.int64), text[first], at[first], np.diff(np.append(first, len(at))))


def keyed_texts(documents: DataFrame, with_row: bool = False) -> DataFrame:
    """``id``, ``h`` and ``text`` of each document; ``id`` and ``h`` tell rows apart even where ids repeat.

    ``with_row`` adds all other columns of the document as one struct, ``row``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
               F.xxhash64(text).alias("h"), text.alias("text")]
    if with_row:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"))
    return documents.select(*columns)


def copies_of_texts(texts: DataFrame) -> DataFrame:
    """For each text row the smallest id with the same text and the number of copies, stored as a table."""
    marks = texts.select("id", "h", F.md5("text").alias("mark"))
    groups = marks.groupBy("mark").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    out = marks.distinct().join(groups, "mark").select("id", "h", "first_id", "copies")
    path = f"{new_run_folder(texts.sparkSession, 'text-copies')}/table"
    out.write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def repeated_spans(texts: DataFrame, copies: DataFrame, windows: Windows, search: Search) -> DataFrame:
    """Ranges of symbols covered by repeated windows, per text row: ``id``, ``h``, ``spans``.

    Only the first document of each group of equal texts is examined.
    ``search`` gets passages whose keys are complete and returns the row,
    first symbol and length of each repeated range.
    """
    ship_package(texts.sparkSession)
    firsts = texts.join(copies, ["id", "h"], "left")

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, _ in _examined(batches, windows):
            yield _rows(batch, found.text, key=found.key)

    filed = firsts.mapInArrow(keys, "id long, h long, key long")
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    wanted = (filed.join(shared, "key").groupBy("id", "h")
              .agg(F.collect_set(F.when(F.col("n") <= HOT_PASSAGES, F.col("key"))).alias("keys"),
                   F.collect_set(F.when(F.col("n") > HOT_PASSAGES, F.col("key"))).alias("hot_keys")))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, found, unit in _examined(batches, windows, "keys"):
            last = found.start + found.count + windows.length - 2
            piece = sq.binary_pieces(data, unit.begins[found.start], unit.ends[last])
            yield _rows(batch, found.text, key=found.key, start=found.start - unit.offsets[found.text], piece=piece)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in sq.key_chunks(batches, "key", CHUNK_BYTES):
            row, start, length = search(chunk)
            start = chunk["start"].to_numpy()[row] + start
            yield pa.RecordBatch.from_pydict({"id": chunk["id"].to_numpy()[row], "h": chunk["h"].to_numpy()[row],
                                              "start": start, "end": start + length})

    span = "id long, h long, start long, end long"
    cold = (firsts.join(wanted, ["id", "h"], "left")
            .mapInArrow(pieces, "id long, h long, key long, start long, piece binary")
            .repartition("key").sortWithinPartitions("key").mapInArrow(searched, span))

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, unit in _examined(batches, windows, "hot_keys"):
            at = sq.ranges(found.start, found.count)
            text = np.repeat(found.text, found.count)
            a, b = (sq.mix(sq.PrefixHash(unit.symbols, base).of(at, at + windows.length)).view(np.int64)
                    for base in sq.BASES[:2])
            yield _rows(batch, text, a=a, b=b, start=at - unit.offsets[text])

    has_hot = wanted.filter(F.size("hot_keys") > 0)
    singles = firsts.join(has_hot, ["id", "h"]).mapInArrow(hashes, "id long, h long, a long, b long, start long")
    place = F.struct("id", "h", "start") if windows.keep_first else F.col("id")
    seen = singles.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("least"))
    again = F.col("least") < place if windows.earlier_only or windows.keep_first else F.col("n") > 1
    hot = (singles.join(seen, ["a", "b"]).filter(again)
           .select("id", "h", "start", (F.col("start") + windows.length).alias("end")))
    return (cold.unionByName(hot).groupBy("id", "h")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _examined(batches: Iterable[pa.RecordBatch], windows: Windows, wanted: str | None = None):
    """Passages of the first copy of each text, limited to the keys in column ``wanted``."""
    for batch in sq.text_slices(batches):
        mask = np.equal(batch["id"].to_numpy(), batch["first_id"].fill_null(0).to_numpy())
        if wanted:
            sizes = batch[wanted].value_lengths().fill_null(0).to_numpy()
            mask &= sizes > 0
        if not mask.any():
            continue
        batch = batch.filter(pa.array(mask))
        data, offsets = sq.text_bytes(batch["text"])
        unit = symbols_of(data, offsets, windows.by_words)
        found = cut_passages(unit.symbols, unit.offsets, windows)
        if wanted:
            lists = batch[wanted]
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            mark = lambda key, text: sq.mix(key.view(np.uint64) + sq.mix(text.astype(np.uint64)))
            keep = np.isin(mark(found.key, found.text), mark(lists.flatten().to_numpy(), owner))
            found = Passages(found.key[keep], found.text[keep], found.start[keep], found.count[keep])
        yield batch, data, found, unit


def _rows(batch: pa.RecordBatch, text: np.ndarray, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"id": batch["id"].to_numpy()[text], "h": batch["h"].to_numpy()[text], **columns})


def merged_ranges(row: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that start one after the other in the same row into ranges."""
    if not len(row):
        return row, start, start
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    return row[first], start[first], start[last] - start[first] + length
