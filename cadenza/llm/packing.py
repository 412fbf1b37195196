"""Packing tokenised documents into training sequences by harmonic classes.

A sequence holds 1024 tokens. Class ``k`` takes pieces of exactly ``1 / 2**k``
of that, and each of its sequences holds exactly ``2**k`` pieces, so no search
for free space is needed and every worker fills its sequences on its own. A
document is cut along the binary digits of its length, longest piece first.

Only the last sequence of each class and worker may lack pieces. Its pieces go
to shorter sequences whose length is a power of two as well, so nothing is
padded.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import sequences as sq
from cadenza.session import ship_package
from cadenza.sources.tables import read_table

CAPACITY = 1024
END_ID = 0
# How byte-level BPE of this kind divides text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The vocabulary of a ``tokenizers`` file, run by tiktoken, which gives the same ids three times as fast."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    markers = {token["content"]: token["id"] for token in content["added_tokens"]}
    # The file spells bytes as printable characters: those that print stand for themselves.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items() if piece not in markers}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=markers)


def encode(tokenizer, text: str) -> bytes:
    """Ids of a text as little-endian 32-bit integers; a marker such as ``<|endoftext|>`` has an id of its own."""
    return tokenizer.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: full sequences, then halves, quarters and so on."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


class HarmonicBins:
    """Open sequences of one worker, one per class of piece lengths."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list] = {}

    def add(self, length: int, piece) -> list[tuple]:
        """Add a piece; returns ``(piece, sequence, offset)`` for each piece of a sequence that is now full."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        return self._close(length, len(waiting)) if len(waiting) * length == self.capacity else []

    def rest(self) -> list[tuple]:
        """Close all sequences, each class in groups that are powers of two."""
        out = []
        for length in sorted(self.open):
            while n := len(self.open[length]):
                out += self._close(length, 1 << (n.bit_length() - 1))
        return out

    def _close(self, length: int, n: int) -> list[tuple]:
        pieces, self.open[length] = self.open[length][:n], self.open[length][n:]
        self.next_id += 1
        return [(piece, self.next_id - 1, i * length) for i, piece in enumerate(pieces)]


def pack_documents(documents: DataFrame, tokenizer_path: str, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and place each in a sequence of at most 1024 tokens.

    A document's tokens are its text's ids and the end id. Returns one row per
    piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``ids`` if ``with_ids``. Every token lies in exactly one
    piece, and a sequence has no gaps.

    Null and empty texts are a single end id. Repeated rows and ids are packed
    once per row. Other columns are ignored. A task that is run again gives
    the same sequences, because they depend on its input alone.
    ``tokenizer_path`` must exist on every executor.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        bins = HarmonicBins(TaskContext.get().partitionId() << 40)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in sq.text_slices(batches):
            done = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encode(tokenizer, text or "") + end
                tokens, start = len(ids) // 4, 0
                for length in cut_lengths(tokens):
                    part = ids[4 * start:4 * (start + length)]
                    done += bins.add(length, (doc, start, length, zlib.crc32(part), tokens, part if with_ids else b""))
                    start += length
            yield _placed(done, with_ids)
        yield _placed(bins.rest(), with_ids)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _placed(done: list[tuple], with_ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    columns = {name: pa.array([piece[i] for piece, _, _ in done], pa.int64()) for i, name in enumerate(names)}
    columns["sequence_id"] = pa.array([x[1] for x in done], pa.int64())
    columns["offset"] = pa.array([x[2] for x in done], pa.int64())
    if with_ids:
        ends = np.concatenate([[0], np.cumsum([piece[2] for piece, _, _ in done])]).astype(np.int32)
        ids = np.frombuffer(b"".join(piece[5] for piece, _, _ in done), "<i4")
        columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
    return pa.RecordBatch.from_pydict(columns)


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)
