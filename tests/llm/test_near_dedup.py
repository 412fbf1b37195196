"""Near-duplicate classes against the similarity of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cadenza.llm import near_dedup
from tests.llm import samples


def _shingles(text: str | None) -> Counter:
    w = [x.lower() for x in samples.split_words(text)]
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()


def _similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total())


def _edited(rng: random.Random, text: str, edits: int) -> str:
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = "edited"
    return " ".join(w)


def _classes(texts: list[str | None]) -> dict[int, int]:
    """Smallest index of the component of each text, where a link is a similarity of 0.8 or more."""
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and root[i] != root[j] and _similarity(a, sets[j]) >= near_dedup.SIMILARITY:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(1)
    for _ in range(6):
        weights = rng.uniform(0.2, 4, (2, 300)) * (rng.random((2, 300)) < 0.8)
        elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        held = [np.flatnonzero(w) for w in weights]
        a, b = near_dedup.dart_signatures(
            np.concatenate([elements[h] for h in held]), np.concatenate([w[h] for w, h in zip(weights, held, strict=True)]),
            np.array([0, len(held[0]), len(held[0]) + len(held[1])]), 2048)
        expected = np.minimum(*weights).sum() / np.maximum(*weights).sum()
        assert abs((a == b).mean() - expected) < 0.05


def test_a_document_like_one_copy_only_joins_its_group(spark):
    rng = random.Random(4)
    texts: list[str | None] = []
    for _ in range(12):
        base = samples.sentence(rng, 200).split()
        copies = [[*base[:at], "edited", *base[at + 1:]] for at in range(3, 150, 5)]
        # Shares the edit of the first copy, and is just below the limit of similarity to the others.
        edge = list(copies[0])
        for at in (160, 168, 176, 184):
            edge[at] = "changed"
        texts += [" ".join(w) for w in [*copies, edge]]
    size = len(texts) // 12
    likeness = [_similarity(_shingles(texts[size - 1]), _shingles(t)) >= near_dedup.SIMILARITY for t in texts[:size - 1]]
    assert likeness == [True] + [False] * (size - 2)
    found = near_dedup.near_duplicate_classes(samples.documents(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % size for i in range(len(texts))}


@pytest.mark.parametrize("block_rows", [near_dedup.BLOCK_ROWS, 4])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    rng = random.Random(2)
    texts: list[str | None] = [samples.sentence(rng, rng.randint(1, 200)) for _ in range(40)]
    for size, edits in ((2, 1), (3, 2), (30, 1), (12, 3)):
        base = samples.sentence(rng, 150)
        texts += [base, base.upper()] + [_edited(rng, base, edits) for _ in range(size)]
    texts += [samples.sentence(rng, 3), None, "", "one two", "one two", "one  two\n"]
    rng.shuffle(texts)
    found = near_dedup.near_duplicate_classes(samples.documents(spark, list(enumerate(texts))).repartition(4)).collect()
    expected = _classes(texts)
    assert {r["doc_id"]: r["class_id"] for r in found} == expected
    sizes = Counter(expected.values())
    assert all(r["class_size"] == sizes[r["class_id"]] for r in found)
    assert all((r["n_links"] > 0) == (r["class_size"] > 1) for r in found)


@pytest.mark.parametrize("block_rows", [near_dedup.BLOCK_ROWS, 16])
def test_pairs_among_many_documents_of_one_template_are_found(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    template = samples.sentence(rng, 165)
    texts: list[str | None] = []
    for _ in range(150):
        own = samples.sentence(rng, 24).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:5], *samples.sentence(rng, 19).split()])]
    assert _classes(texts[:20]) == {i: i - i % 2 for i in range(20)}
    found = near_dedup.near_duplicate_classes(samples.documents(spark, list(enumerate(texts))).repartition(4)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_one_document_of_each_class_stays(spark):
    rng = random.Random(3)
    text, other = samples.sentence(rng, 120), samples.sentence(rng, 120)
    docs = samples.documents(spark, [(4, text), (2, text), (2, text), (9, _edited(rng, text, 1)), (5, other), (6, None), (7, None), (8, "")])
    kept = near_dedup.one_per_class(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 6, 7, 8]
