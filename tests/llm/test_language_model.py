"""The word-pair model against counts kept in dictionaries, and its monotone sequences against sorted arrays."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import language_model
from cadenza.llm.elias_fano import Monotone, PairTrie, frequency
from tests.llm import samples


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return ["<", *samples.split_words(lowered), ">"]


def expected(rows):
    words, pairs = Counter(), Counter()
    for r in rows:
        if r["learn"]:
            words.update(tokens(r["text"]))
            pairs.update(zip(tokens(r["text"])[:-1], tokens(r["text"])[1:], strict=True))
    total, known = sum(words.values()) - words["<"], len(words) - ("<" in words)
    weight = language_model.WEIGHT
    out = []
    for r in rows:
        t = tokens(r["text"])
        alone = [(words[w] + 1) / (total + known + 1) for w in t]
        after = [(pairs[v, w] + weight * p) / (words[v] + weight) for v, w, p in zip(t[:-1], t[1:], alone[1:], strict=True)]
        out.append((r["doc_id"], len(t) - 1, sum(words[w] > 0 for w in t[1:]), total, sum(map(math.log10, alone[1:])), sum(map(math.log10, after))))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_a_model_of_dictionaries(spark, partitions):
    docs = samples.odd_documents(spark).drop("learn").withColumn("learn", F.when(F.col("doc_id") != 5, F.col("doc_id") % 3 != 1))
    docs = docs.repartition(partitions)
    out = language_model.score_texts(docs, "learn")
    assert out.columns[:1] == ["doc_id"] and "text" not in out.columns
    found = sorted(out.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect(), key=lambda r: str(tuple(r)))
    want = expected(docs.collect())
    assert [tuple(r)[:4] for r in found] == [w[:4] for w in want]
    for r, w in zip(found, want, strict=True):
        assert r["base_score"] == pytest.approx(w[4], rel=1e-9) and r["score"] == pytest.approx(w[5], rel=1e-3)
    assert language_model.score_texts(docs.limit(0), "learn").collect() == []
    nothing = language_model.score_texts(docs.withColumn("learn", F.lit(False)), "learn").collect()
    assert len(nothing) == len(want) and all(r["score"] == pytest.approx(0) and r["n_known"] == 0 for r in nothing)


def test_held_out_texts_score_better_than_by_word_counts(spark):
    """Made-up texts in which each word has few successors."""
    rng = random.Random(4)
    after = {w: rng.sample(samples.WORDS, 3) for w in samples.WORDS}

    def text():
        out = [rng.choice(samples.WORDS)]
        while len(out) < 60:
            out.append(rng.choice(after[out[-1]]))
        return " ".join(out)

    docs = samples.documents(spark, [(i, text()) for i in range(400)]).withColumn("learn", F.col("doc_id") % 4 > 0)
    sums = language_model.score_texts(docs, "learn").filter("not learn").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.8 * sums[1]


@pytest.mark.parametrize(("n", "top"), [(0, 5), (1, 1), (1, 2**63), (5, 3), (1000, 10), (1000, 2**64 - 1), (20_000, 2**50)])
def test_monotone_sequences(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
    sequence = Monotone.build(values)
    assert n == 0 or (sequence.get(np.arange(n)) == values).all()
    asked = np.concatenate([values, rng.integers(0, top, 200, dtype=np.uint64), np.array([0, top, 2**64 - 1], np.uint64)])
    place, found = sequence.successor(asked)
    assert (place == np.searchsorted(values, asked)).all() and (found == np.isin(asked, values)).all()


def test_tries_answer_in_place():
    rng = np.random.default_rng(8)
    contexts, sizes = np.unique(rng.integers(0, 2**63, 500, dtype=np.uint64)), rng.integers(1, 9, 500)
    successors = np.concatenate([np.sort(rng.choice(2**32, n, replace=False)) for n in sizes]).astype(np.uint32)
    counts = rng.integers(1, 10**6, len(successors))
    trie = PairTrie.map(PairTrie.build(contexts, sizes, contexts, sizes, successors, counts).to_bytes())
    found = frequency(trie.pair_levels(contexts, sizes, successors))
    assert (found <= counts * (1 + 1e-12)).all() and np.allclose(found, counts, rtol=1e-3)
    assert not trie.pair_levels(contexts, sizes, successors ^ np.uint32(1)).any()
    assert not trie.pair_levels(contexts + np.uint64(1), sizes, successors).any()
    assert (trie.word_counts(contexts) == sizes).all() and not trie.word_counts(contexts + np.uint64(1)).any()


def test_few_blocks_share_a_file(spark):
    texts = [f"{i} " + "word " * 640_000 for i in range(9)]
    table = samples.documents(spark, list(enumerate(texts))).coalesce(1).withColumn("learn", F.lit(True))
    blocks = language_model.encoded_blocks(table, "learn")
    per_file = [r["count"] for r in blocks.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 9 and max(per_file) <= language_model.BLOCKS_PER_FILE
