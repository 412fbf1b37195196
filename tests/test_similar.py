"""The most similar directions against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.operators import similar as S


def test_most_pairs_are_never_scored():
    x = S._directions(np.random.default_rng(5).normal(size=(40_000, 5)))
    best, at, scored = S.nearest(x[:500], x, S.tiles(x), 6)
    assert scored < 0.3 * 500 * len(x)
    assert np.allclose(best, -np.sort(-(x[:500] @ x.T), axis=1)[:, :6]) and (at[:, 0] == np.arange(500)).all()
