"""Scoring texts with a smoothed word-pair model that is spread over the cluster.

The model grows with the corpus, so no task holds all of it. Documents are
encoded in blocks. Each block sends its distinct words and word pairs, with their
counts, to the shards of the model. A shard adds up what all blocks sent, builds
its trie and answers every block from it. Then each block scores its documents.

A word's probability after another one mixes the frequency of the pair with the
word's own: ``(n(v w) + WEIGHT * p(w)) / (n(v) + WEIGHT)``, where ``p`` counts one
more of every word and of unknown ones. Over all words it adds up to at most 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm import sequences as sq
from cadenza.llm.elias_fano import PairTrie, frequency
from cadenza.session import new_run_folder, ship_package
from cadenza.sources.tables import read_table

# How many occurrences of a word its own frequency weighs among those of its successors.
WEIGHT = 300.0
BLOCK_BYTES = 3 * 1024 * 1024
SHARD_BYTES = 4 * 1024 * 1024
# Blocks in one file. Parquet's writer and reader hold many rows at a time, whatever their size, but never those of two files.
BLOCKS_PER_FILE = 4
# The pairs of a context with this share of all tokens are spread over the shards; there are at most 1000 such contexts.
HOT_SHARE = 0.001
# Codes of the start and the end of a text.
BEGIN, END = 1, 2


def encoded_blocks(documents: DataFrame, learn: str) -> DataFrame:
    """Documents as word numbers, stored in blocks of about ``BLOCK_BYTES`` of text.

    Each block has its own ``vocabulary`` of word codes; ``tokens`` are places in
    it, with a start and an end around the words of each text. ``ends`` and
    ``learn`` have an entry per text, and ``rows`` all columns but the text.
    """
    kept = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learn"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 36, [], 0
        for batch in sq.text_slices(batches):
            held.append((batch.column("row"), batch.column("learn"), *_coded(batch["text"])))
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield _block(number, held)
                number, held, size = number + 1, [], 0
        if held:
            yield _block(number, held)

    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)),
                           *T.DataType.fromDDL("block long, learn array<boolean>, ends array<int>, tokens array<int>, vocabulary array<long>").fields])
    folder = new_run_folder(documents.sparkSession, "encoded-texts")
    rows.mapInArrow(run, schema).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all texts, each between ``BEGIN`` and ``END``, and the number of codes of each."""
    data, offsets = sq.text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    begins, ends, firsts = sq.words(data, offsets)
    sizes = np.diff(firsts) + 2
    out = np.full(int(sizes.sum()), BEGIN, np.uint64)
    stop = np.cumsum(sizes)
    out[stop - 1] = END
    out[sq.ranges(stop - sizes + 1, sizes - 2)] = sq.word_codes(data, begins, ends)
    return out, sizes


def _one(values: np.ndarray | pa.Array) -> pa.Array:
    """A list column with one row."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(number: int, held: list) -> pa.RecordBatch:
    rows, learn, codes, sizes = zip(*held, strict=True)
    vocabulary, tokens = np.unique(np.concatenate(codes), return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [_one(pa.concat_arrays(rows)), pa.array([number]), _one(pa.concat_arrays(learn)), _one(np.cumsum(np.concatenate(sizes)).astype(np.int32)),
         _one(tokens.astype(np.int32)), _one(vocabulary.view(np.int64))], names=["rows", "block", "learn", "ends", "tokens", "vocabulary"])


@dataclass
class Grams:
    """Distinct words and word pairs of a block, ordered by the shard that knows them."""

    tokens: np.ndarray
    learned: np.ndarray  # per token
    vocabulary: np.ndarray
    word_order: np.ndarray
    word_shard: np.ndarray
    pair_at: np.ndarray  # tokens that follow another one
    pair_of: np.ndarray  # the distinct pair that ends at each of these
    first: np.ndarray
    second: np.ndarray
    order: np.ndarray
    shard: np.ndarray

    @staticmethod
    def of(tokens: np.ndarray, ends: np.ndarray, learn: np.ndarray, vocabulary: np.ndarray, shards: int, hot: np.ndarray) -> "Grams":
        sizes = np.diff(ends, prepend=0)
        follows = np.ones(len(tokens), bool)
        follows[ends - sizes] = False
        at = np.flatnonzero(follows)
        pairs, of = np.unique((tokens[at - 1].astype(np.uint64) << np.uint64(32)) | tokens[at].astype(np.uint64), return_inverse=True)
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)
        place = lambda codes: (sq.mix(codes) % np.uint64(shards)).astype(np.int32)
        word_shard, shard = place(vocabulary), place(vocabulary)[first]
        spread = np.isin(vocabulary, hot)[first]
        shard[spread] = place(vocabulary[first[spread]] + sq.mix(vocabulary[second[spread]]))
        return Grams(tokens, np.repeat(learn, sizes), vocabulary, np.argsort(word_shard, kind="stable"), word_shard,
                     at, of, first, second, np.argsort(shard, kind="stable"), shard)

    def successor_codes(self) -> np.ndarray:
        """A 32-bit code of each pair's second word that depends on the first one."""
        return (sq.mix(self.vocabulary[self.first] + sq.mix(self.vocabulary[self.second])) >> np.uint64(32)).astype(np.uint32)

    def messages(self, block: int, shards: int) -> pa.RecordBatch:
        """What each shard must know: words and pairs, and how often texts to learn from hold them."""
        words = np.bincount(self.tokens[self.learned], minlength=len(self.vocabulary)).astype(np.int32)[self.word_order]
        pairs = np.bincount(self.pair_of[self.learned[self.pair_at]], minlength=len(self.first)).astype(np.int32)[self.order]
        first, shard = self.first[self.order], self.shard[self.order]
        new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (shard[1:] != shard[:-1])]))
        sizes = np.diff(np.append(new, len(first))).astype(np.int32)
        each = np.arange(shards + 1)
        cut = lambda sorted_shards: np.searchsorted(sorted_shards, each).astype(np.int32)
        lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        word_cut, context_cut, pair_cut = cut(self.word_shard[self.word_order]), cut(shard[new]), cut(shard)
        sent = pa.RecordBatch.from_pydict({
            "shard": each[:-1].astype(np.int32), "block": np.full(shards, block), "words": lists(word_cut, self.vocabulary[self.word_order].view(np.int64)),
            "word_counts": lists(word_cut, words), "contexts": lists(context_cut, self.vocabulary[first[new]].view(np.int64)),
            "sizes": lists(context_cut, sizes), "successors": lists(pair_cut, self.successor_codes()[self.order].view(np.int32)),
            "pair_counts": lists(pair_cut, pairs)})
        return sent.filter(pa.array((np.diff(word_cut) > 0) | (np.diff(pair_cut) > 0)))


MESSAGES = ("shard int, block long, words array<long>, word_counts array<int>, contexts array<long>, sizes array<int>, "
            "successors array<int>, pair_counts array<int>")
ANSWERS = "block long, shard int, word_counts array<long>, pair_levels array<short>, new_words long"


def _values(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All elements of a list column, and none of its nesting."""
    return column.combine_chunks().flatten().to_numpy().view(kind)


def build_trie(words: np.ndarray, word_counts: np.ndarray, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray,
               pair_counts: np.ndarray) -> PairTrie:
    """Add up the counts of several blocks; what was never learned from is left out."""
    known, of = np.unique(words, return_inverse=True)
    counts = np.bincount(of, word_counts, len(known)).astype(np.int64)
    known_contexts, of = np.unique(contexts, return_inverse=True)
    keys, pair_of = np.unique((np.repeat(of, sizes).astype(np.uint64) << np.uint64(32)) | successors.astype(np.uint64), return_inverse=True)
    total = np.bincount(pair_of, pair_counts, len(keys)).astype(np.int64)
    keys, total = keys[total > 0], total[total > 0]
    context = (keys >> np.uint64(32)).astype(np.int64)
    used, sizes = np.unique(context, return_counts=True)
    return PairTrie.build(known[counts > 0], counts[counts > 0], known_contexts[used], sizes, keys.astype(np.uint32), total)


def _answer(table: pa.Table) -> pa.Table:
    """One shard: build its trie from the messages of all blocks and look up what they ask for."""
    words, contexts = _values(table["words"], np.uint64), _values(table["contexts"], np.uint64)
    sizes, successors = _values(table["sizes"], np.int32), _values(table["successors"], np.uint32)
    # One block of memory is all that stays of the counts.
    trie = PairTrie.map(build_trie(words, _values(table["word_counts"], np.int32), contexts, sizes, successors,
                                   _values(table["pair_counts"], np.int32)).to_bytes())
    offsets = lambda name: np.concatenate([[0], np.cumsum(table[name].combine_chunks().value_lengths().to_numpy())]).astype(np.int32)
    special = int((trie.word_counts(np.array([BEGIN], np.uint64)) > 0).sum())
    return pa.table({
        "block": table["block"], "shard": table["shard"],
        "word_counts": pa.ListArray.from_arrays(pa.array(offsets("words")), pa.array(trie.word_counts(words))),
        "pair_levels": pa.ListArray.from_arrays(pa.array(offsets("successors")), pa.array(trie.pair_levels(contexts, sizes, successors).view(np.int16))),
        "new_words": pa.array([len(trie.words) - special, *[0] * (len(table) - 1)], pa.int64())})


def hot_contexts(blocks: DataFrame) -> np.ndarray:
    """Codes of the words that make up at least ``HOT_SHARE`` of all tokens: at most ``1 / HOT_SHARE``."""

    def frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                counts = np.bincount(batch["tokens"][r].values.to_numpy())
                often = np.flatnonzero(counts >= HOT_SHARE / 2 * counts.sum())
                codes = batch["vocabulary"][r].values.to_numpy()[often]
                yield pa.RecordBatch.from_pydict({"code": np.append(codes, 0), "n": np.append(counts[often], counts.sum())})

    counts = blocks.select("tokens", "vocabulary").mapInArrow(frequent, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    total = counts.filter("code = 0").first()
    share = HOT_SHARE * total["n"] if total else 0
    found = counts.filter((F.col("code") != 0) & (F.col("n") >= share)).collect()
    return np.array(sorted(r["code"] for r in found), np.int64).view(np.uint64)


def score_texts(documents: DataFrame, learn: str) -> DataFrame:
    """Score every text by a model of those texts where the boolean column ``learn`` is true.

    Returns all columns but the text, and ``n_tokens`` (words and one end),
    ``n_known`` (tokens that were learned), ``train_tokens``, ``base_score`` (log10
    probability by word counts alone) and ``score`` (by the word-pair model).
    Existing columns of these names are replaced.

    Letters A to Z are lowered. A null text is empty: its only token is the end.
    A text that is never learned from has a null or false ``learn``. Repeated
    rows count each time. A very long text is a block of its own. With nothing to
    learn from, all tokens are equally likely. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    documents = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c not in names])
    blocks = encoded_blocks(documents, learn)
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, hot = max(1, -(-text_bytes // SHARD_BYTES)), hot_contexts(blocks)

    def grams(row: dict[str, pa.Scalar]) -> Grams:
        learned = row["learn"].values.to_numpy(zero_copy_only=False)
        tokens, ends, vocabulary = (row[c].values.to_numpy() for c in ("tokens", "ends", "vocabulary"))
        return Grams.of(tokens, ends, learned, vocabulary.view(np.uint64), shards, hot)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch[c][r] for c in batch.schema.names}
                yield grams(row).messages(row["block"].as_py(), shards)

    coded = blocks.select("block", "learn", "ends", "tokens", "vocabulary")
    folder = new_run_folder(spark, "word-pair-model")
    coded.mapInArrow(ask, MESSAGES).groupBy("shard").applyInArrow(_answer, ANSWERS).write.parquet(folder)
    answers = spark.read.parquet(folder)
    known_words = answers.agg(F.sum("new_words")).first()[0] or 0
    train_tokens = _train_tokens(coded)

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        row, answer = {c: block[c][0] for c in block.column_names}, answer.sort_by("shard")
        found, ends = grams(row), row["ends"].values.to_numpy()
        counts, pairs = np.zeros(len(found.vocabulary)), np.zeros(len(found.first))
        counts[found.word_order] = _values(answer["word_counts"], np.int64)
        pairs[found.order] = frequency(_values(answer["pair_levels"], np.uint16))
        alone = (counts + 1) / (train_tokens + known_words + 1)
        at, tokens = found.pair_at, found.tokens
        after = (pairs[found.pair_of] + WEIGHT * alone[tokens[at]]) / (counts[tokens[at - 1]] + WEIGHT)
        # Every text has at least one token after its start.
        sizes = np.diff(ends, prepend=0) - 1
        begin = np.cumsum(sizes) - sizes
        total = lambda values: np.add.reduceat(values, begin)
        return pa.table([row["rows"].values, pa.array(sizes.astype(np.int64)), pa.array(total((counts[tokens[at]] > 0).astype(np.int64))),
                         pa.array(np.full(len(ends), train_tokens)), pa.array(total(np.log10(alone[tokens[at]]))), pa.array(total(np.log10(after)))],
                        names=["row", *names])

    schema = T.StructType([T.StructField("row", blocks.schema["rows"].dataType.elementType),
                           *T.DataType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])
    scored = blocks.groupBy("block").cogroup(answers.select("block", "shard", "word_counts", "pair_levels").groupBy("block"))
    return scored.applyInArrow(score, schema).select("row.*", *names)


def _train_tokens(blocks: DataFrame) -> int:
    """Number of tokens to learn from, without the starts of texts."""
    sizes = F.transform("ends", lambda end, i: end - F.when(i == 0, 0).otherwise(F.get("ends", i - 1)) - 1)
    learned = F.aggregate(F.zip_with(sizes, "learn", lambda n, learn: F.when(learn, n).otherwise(0)), F.lit(0).cast("long"), lambda a, n: a + n)
    return blocks.agg(F.sum(learned)).first()[0] or 0


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, chosen by id, is never learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(documents.withColumns({"held_out": held_out, "learn": ~held_out}), "learn").drop("learn")
