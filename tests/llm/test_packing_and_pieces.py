"""Packing restores every document, and piece encoding equals the sentencepiece library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cadenza.llm import packing, pieces
from tests.llm import samples


def test_pieces_restore_the_tokens_of_every_document(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [samples.sentence(rng, rng.randint(0, 2000)) for _ in range(50)] + samples.odd_texts()
    rows = packing.pack_documents(samples.documents(spark, list(enumerate(texts))).repartition(3), packing.default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r["start"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort()
        ends = np.cumsum([length for _, length in parts])
        assert [offset for offset, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= packing.CAPACITY and ends[-1] & (ends[-1] - 1) == 0


def test_each_class_fills_its_bins_with_a_fixed_count():
    bins = packing.HarmonicBins(0, capacity=8)
    assert [bins.add(2, i) for i in range(3)] == [[], [], []]
    assert bins.add(2, 3) == [(0, 0, 0), (1, 0, 2), (2, 0, 4), (3, 0, 6)]
    assert bins.add(8, "whole") == [("whole", 1, 0)]
    assert packing.cut_lengths(8 * 2 + 5, 8) == [8, 8, 4, 1]


@pytest.fixture(scope="module")
def encoder():
    return pieces.PairMergeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_equals_the_library(spark, encoder):
    rng = random.Random(2)
    parts = ["<s>", "\0", "\n", "\t", " ", "  ", "▁", "the", "é", "é", "漢字", "😀", "1", "23", " ", "'", "x" * 70, "the" * 30]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(2000)] + samples.odd_texts()
    own = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t or "" for t in texts])]
    assert own == encoder.library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.encode_documents(samples.documents(spark, list(enumerate(texts))), path).collect()
    assert all(r["ids"] == own[r["doc_id"]] and r["decoded"] == encoder.library.decode(r["ids"]) for r in rows)


def test_both_agendas_merge_alike(encoder):
    rng = random.Random(3)
    for _ in range(300):
        word = "▁" + "".join(rng.choice("etaoinsh") for _ in range(rng.randint(1, 90)))
        assert encoder._merge_short(word) == encoder._merge_long(word)
