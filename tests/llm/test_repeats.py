"""Repeated passages of words and bytes against direct comparison of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cadenza.llm import fm_index, repeats, suffix_dedup
from tests.llm import samples


def _texts() -> list[str | None]:
    rng = random.Random(11)
    shared = [samples.sentence(rng, n) for n in (49, 50, 51, 90)]
    out = [f"{samples.sentence(rng, rng.randint(0, 40))} {rng.choice(shared)} {samples.sentence(rng, rng.randint(0, 40))}" for _ in range(60)]
    header = samples.sentence(rng, 55)
    out += [f"{header}\n{samples.sentence(rng, 20)}" for _ in range(20)]
    out += ["ab " * 200, "ab " * 120, "x" * 500, shared[3], shared[3], f"{shared[3]} {shared[3]}"]
    return out + samples.odd_texts()


def _word_windows(texts):
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        w = samples.split_words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, text in enumerate(texts):
        w = samples.split_words(text)
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        yield i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def _byte_windows(texts, keep_first=False):
    data = [(text or "").encode() for text in texts]
    seen = Counter(hash(d[k:k + 200]) for d in data for k in range(len(d) - 199))
    first = {}
    for i, d in enumerate(data):
        for k in range(len(d) - 199):
            first.setdefault(hash(d[k:k + 200]), (i, k))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if first[hash(d[k:k + 200])] < (i, k) if keep_first else seen[hash(d[k:k + 200])] > 1:
                gone[k:k + 200] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(d) else 0
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        yield i, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


# With a low limit all keys are frequent ones, which are compared by hash.
@pytest.mark.parametrize("limit", [repeats.HOT_PASSAGES, 1])
def test_words_and_bytes_equal_direct_comparison(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "HOT_PASSAGES", limit)
    texts = _texts()
    docs = samples.documents(spark, list(enumerate(texts))).repartition(5)
    found = fm_index.remove_earlier_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == list(_word_windows(texts))
    found = suffix_dedup.remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == list(_byte_windows(texts))
    found = suffix_dedup.remove_repeated_bytes(docs, keep_first=True).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == list(_byte_windows(texts, keep_first=True))


def test_suffixes_sort_like_their_bytes():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 400, dtype=np.uint8)
    data[200:300] = data[50:150]
    at = np.arange(len(data) - 40)
    order, equal = suffix_dedup.Suffixes(data, 40).sort(at)
    windows = [data[i:i + 40].tobytes() for i in order]
    assert windows == sorted(windows)
    assert equal[1:].tolist() == [a == b for a, b in zip(windows[1:], windows, strict=False)]
    assert suffix_dedup.Suffixes(data, 40).same_bytes(at[order[equal]], at[order[np.flatnonzero(equal) - 1]])


def test_backward_search_counts_occurrences():
    rng = np.random.default_rng(4)
    symbols = rng.integers(0, 4, 300)
    is_end = np.zeros(300, bool)
    is_end[[99, 199, 299]] = True
    index = fm_index.FmIndex(symbols.copy(), is_end, np.repeat([5, 6, 7], 100))
    for size in (1, 2, 4):
        for pattern in rng.integers(0, 4, (20, size)):
            low, high = np.zeros(1, np.int64), np.full(1, 300)
            for symbol in pattern[::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            places = [i for i in range(300 - size + 1)
                      if not is_end[i:i + size].any() and (symbols[i:i + size] == pattern).all()]
            assert int(high[0] - low[0]) == len(places)
            if places:
                assert index.least_owner(low, high)[0] == 5 + places[0] // 100
