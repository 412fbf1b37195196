"""Removing passages of 50 words that an earlier document already holds.

Passages that may repeat meet in one task (see ``repeats``), which builds a
compressed index of them: the Burrows-Wheeler transform in a wavelet matrix of
packed bits. Every passage is then streamed past the index. Backward search
extends all matches at once, one symbol to the left per step, and gives the
matching statistics: how far back from each position the text still occurs
in a document with a smaller id. Stretches of 50 words or more are reported.

One symbol stands for ten consecutive words, and a passage is laid out as ten
interleaved rows of such symbols, so a match of 50 words takes five steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import repeats
from cadenza.llm import sequences as sq
from cadenza.sources.tables import read_table

WINDOW_WORDS = 50
GRAM_WORDS = 25
STRIDE = 10


class WaveletMatrix:
    """Counts of each symbol in any prefix of a sequence, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        self.n = len(symbols)
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = ((symbols >> bit) & 1).astype(bool)
            packed = np.zeros(self.n // 64 + 1, np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[:len(raw)] = raw
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((bit, packed, before, self.n - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each symbol occurs before ``low`` and before ``high``, as positions past its first one."""
        first = np.zeros(len(symbol), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            first, low, high = (np.where(one, zeros + ones, at - ones)
                                for at in (first, low, high)
                                for ones in [self._ones(packed, before, at)])
        return first, low, high

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & mask).astype(np.int64)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling: ranks of prefixes of length 1, 2, 4, ... until all differ."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        pair = rank * (n + 2) + follow
        order = np.argsort(pair, kind="stable")
        steps = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        step *= 2
        if steps[-1] == n - 1 or step >= n:
            return order


class FmIndex:
    """Backward search over symbol rows, each of which belongs to a document.

    Symbols are positive; every row ends with a separator of its own, so no
    match runs from one row into the next.
    """

    def __init__(self, symbols: np.ndarray, is_end: np.ndarray, owner: np.ndarray):
        ends = int(is_end.sum())
        text = symbols + ends
        text[is_end] = np.arange(ends)
        order = suffix_order(text)
        self.n_symbols = int(text.max()) + 1
        self.ends = ends
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.n_symbols))])
        self.bwt = WaveletMatrix(text[order - 1], self.n_symbols)
        self.owner = owner[order]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after one more symbol to the left."""
        code = symbol + self.ends
        first, low, high = self.bwt.rank(code, low, high)
        return self.starts[code] + low - first, self.starts[code] + high - first

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner in each non-empty suffix range, from minima over powers of two."""
        out = np.empty(len(low), self.owner.dtype)
        size = np.frexp((high - low).astype(np.float64))[1] - 1
        table = self.owner
        for level in range(int(size.max()) + 1 if len(size) else 0):
            if level:
                half = 1 << (level - 1)
                table = np.minimum(table[:-half], table[half:])
            at = np.flatnonzero(size == level)
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << level)])
        return out


def matching_statistics(index: FmIndex, symbols: np.ndarray, owner: np.ndarray, last: np.ndarray,
                        limit: int) -> np.ndarray:
    """Symbols, up to ``limit``, that match backwards from each position ``last`` in a row of a smaller owner."""
    length = np.zeros(len(last), np.int64)
    live = np.arange(len(last))
    low, high = np.zeros(len(last), np.int64), np.full(len(last), index.bwt.n)
    for step in range(limit):
        low, high = index.extend(symbols[last[live] - step], low, high)
        some = np.flatnonzero(high > low)
        live, low, high = live[some], low[some], high[some]
        earlier = np.flatnonzero(index.least_owner(low, high) < owner[live])
        live, low, high = live[earlier], low[earlier], high[earlier]
        length[live] += 1
    return length


def _search(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of words that repeat in a passage of a smaller id; equal passages are indexed and streamed once."""
    data, offsets = sq.text_bytes(chunk["piece"].combine_chunks())
    begins, ends, firsts = sq.words(data, offsets)
    codes = sq.word_codes(data, begins, ends)
    whole = sq.PrefixHash(codes).of(firsts[:-1], firsts[1:])
    ids = chunk["id"].to_numpy()
    order = np.lexsort((ids, whole))
    new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
    kind = np.empty(len(ids), np.int64)
    kind[order] = np.cumsum(new) - 1
    chosen = order[new]
    later = np.flatnonzero(ids > ids[chosen][kind])  # all their windows stand in the chosen passage
    start, sizes, own = firsts[chosen], np.diff(firsts)[chosen], ids[chosen]

    grams = np.unique(sq.mix(sq.PrefixHash(codes).windows(STRIDE)), return_inverse=True)[1]
    counts = sizes - STRIDE + 1
    at = sq.ranges(start, counts)
    passage = np.repeat(np.arange(len(chosen)), counts)
    local = at - start[passage]
    rows = np.lexsort((local, local % STRIDE, passage))
    phase = (passage * STRIDE + local % STRIDE)[rows]
    place = np.arange(len(rows)) + np.concatenate([[0], np.cumsum(phase[1:] != phase[:-1])])
    size = int(place[-1]) + 2
    symbols, owner, is_end = np.zeros(size, np.int64), np.zeros(size, np.int64), np.ones(size, bool)
    symbols[place], owner[place], is_end[place] = grams[at[rows]], own[passage[rows]], False
    owner[is_end] = np.iinfo(np.int64).max
    need = WINDOW_WORDS // STRIDE
    queries = np.flatnonzero(local[rows] >= (need - 1) * STRIDE)
    index = FmIndex(symbols, is_end, owner)
    reach = matching_statistics(index, symbols, own[passage[rows[queries]]], place[queries], need)
    hit = rows[queries[reach >= need]]
    hit.sort()
    row, first, length = repeats.merged_ranges(passage[hit], local[hit] - (need - 1) * STRIDE, WINDOW_WORDS)
    # What was found for a passage holds wherever it stands in the same document.
    same = np.flatnonzero(ids == own[kind])
    found = np.bincount(row, minlength=len(chosen))
    each = sq.ranges((np.cumsum(found) - found)[kind[same]], found[kind[same]])
    return (np.concatenate([np.repeat(same, found[kind[same]]), later]),
            np.concatenate([first[each], np.zeros(len(later), np.int64)]),
            np.concatenate([length[each], np.diff(firsts)[later]]))


def remove_earlier_passages(documents: DataFrame) -> DataFrame:
    """Remove each word covered by 50 consecutive words that also start in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``kept``, the remaining words joined by one space.
    Windows are judged on the input and never cross documents; the first
    document that holds a passage keeps it.

    Null texts have no words. A text shorter than 50 words stays whole. Rows
    that repeat an id keep their passages unless a smaller id has them. Rows
    without an id count as the first documents. Other columns are ignored.
    """
    texts = repeats.keyed_texts(documents)
    copies = repeats.copies_of_texts(texts)
    windows = repeats.Windows(WINDOW_WORDS, GRAM_WORDS, by_words=True, earlier_only=True)
    spans = repeats.repeated_spans(texts, copies, windows, _search)
    found = copies.join(spans, ["id", "h"], "left").select("id", "h", "first_id", "spans")
    return texts.join(found, ["id", "h"], "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sq.text_slices(batches):
        data, offsets = sq.text_bytes(batch["text"])
        begins, ends, firsts = sq.words(data, offsets)
        sizes = np.diff(firsts)
        spans = batch["spans"]
        owner = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        start, end = (spans.flatten().field(name).to_numpy() + firsts[owner] for name in ("start", "end"))
        ids = batch["id"].to_numpy()
        whole = np.flatnonzero((batch["first_id"].to_numpy() < ids) & (sizes >= WINDOW_WORDS))
        gone = sq.covered(len(begins), np.concatenate([start, firsts[whole]]), np.concatenate([end, firsts[whole + 1]]))
        before = np.concatenate([[0], np.cumsum(gone)])[firsts]
        left = firsts - before
        pieces = sq.binary_pieces(data, begins[~gone], ends[~gone])
        kept = [b" ".join(pieces[a:b].to_pylist()) for a, b in zip(left[:-1], left[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, mask=ids == repeats.NO_ID), pa.array(sizes.astype(np.int64)),
            pa.array(np.diff(before).astype(np.int64)),
            pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
            pa.array([x.decode() for x in kept], pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def word_repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier document and a digest of the others."""
    return remove_earlier_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("kept")
