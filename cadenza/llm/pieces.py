"""SentencePiece encoding and decoding for vocabularies built by merging pairs.

A text starts as single characters. All adjacent pairs that form a piece wait
in an agenda ordered by the piece's score; the best one merges first, the
leftmost on ties, until none is left. Characters outside the vocabulary become
byte pieces. In such vocabularies a space mark stands only at the start of a
piece, so words never merge with each other and are encoded one by one.

Each Arrow batch encodes only the words that its worker has not met yet, and
checks them against the sentencepiece library before they are used.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import sequences as sq
from cadenza.session import ship_package
from cadenza.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words a worker remembers; beyond it the memory is emptied, which only costs time.
CACHED_WORDS = 1_000_000
SHORT_WORD = 64
NEVER = float("inf")


class PairMergeEncoder:
    """Encodes words with the pieces and scores of a SentencePiece model file."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        n = self.library.get_piece_size()
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                             or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a space mark after other characters are not supported")
        self.cost = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.byte_id = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Piece ids of one word whose spaces are already space marks."""
        parts = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        out: list[int] = []
        for part in parts:
            known = self.ids.get(part)
            if known is not None:
                out.append(known)
            else:
                out.extend([self.byte_id[b] for b in part.encode()])
        return out

    def _merge_short(self, word: str) -> list[str]:
        """The agenda is a list with the cost of each adjacent pair; scanning it beats a heap for most words."""
        cost, parts = self.cost, list(word)
        agenda = [cost.get(word[i:i + 2], NEVER) for i in range(len(word) - 1)]
        while agenda:
            best = min(agenda)
            if best == NEVER:
                break
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = cost.get(parts[i - 1] + parts[i], NEVER)
            if i < len(agenda):
                agenda[i] = cost.get(parts[i] + parts[i + 1], NEVER)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The agenda is a heap of pairs; a pair whose parts have merged since is passed over."""
        cost = self.cost
        parts: list[str | None] = list(word)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda = []
        for i in range(len(parts) - 1):
            pair = word[i:i + 2]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != pair:
                continue  # one of the two has merged with another neighbour since
            parts[left], parts[right] = pair, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
                joined = pair + parts[after[right]]
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], left, joined))
            if before[left] >= 0:
                joined = parts[before[left]] + pair
                if joined in cost:
                    heapq.heappush(agenda, (cost[joined], before[left], joined))
        return [part for part in parts if part is not None]

    def learn(self, words: set[str]) -> None:
        """Encode the words not met before, and check them against the library."""
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = list(words)
        # The library puts a space mark before a text, which is the one that begins each word.
        expected = self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)
        for word, library in zip(new, expected, strict=True):
            own = self.merge(word)
            if own != library and word != SPACE:
                raise ValueError(f"encoding of {word!r} differs from the sentencepiece library")
            self.known[word] = np.array(own, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, between the begin and end ids."""
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set(itertools.chain.from_iterable(words)))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [b"".join([begin, *map(self.known.__getitem__, text), end]) for text in words]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The texts that the library reads from the ids."""
        return self.library.decode([np.frombuffer(x, "<u4").tolist() for x in encoded], num_threads=1)


@functools.lru_cache(maxsize=1)
def _encoder(model_path: str) -> PairMergeEncoder:
    """One encoder per worker process, with the words it has met."""
    return PairMergeEncoder(model_path)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode whole texts with begin and end ids, and decode the ids again.

    Returns one row per document: ``doc_id``, ``ids``, ``decoded``,
    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    and ``decoded_sha256``. Null texts count as empty and give the begin and
    end ids only. Repeated rows and ids each get their own row; other columns
    are ignored. ``model_path`` must exist on every executor.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for batch in sq.text_slices(batches):
            encoded = encoder.encode([t or "" for t in batch["text"].to_pylist()])
            decoded = encoder.decode(encoded)
            ends = np.cumsum([0, *[len(x) // 4 for x in encoded]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], ids, pa.array(decoded, pa.string()), pa.array(np.diff(ends).astype(np.int64)),
                pa.array([hashlib.sha256(x).hexdigest() for x in encoded], pa.string()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())],
                names=["doc_id", "ids", "decoded", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, data_dir, "documents"), model_path).drop("ids", "decoded")
