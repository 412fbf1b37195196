"""Merkle proofs against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cadenza.llm import manifest
from tests.llm import samples


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def expected_roots(rows) -> tuple[dict, str]:
    leaves: dict = {}
    for r in rows:
        leaves.setdefault(r["source"], []).append(((r["doc_id"] is not None, r["doc_id"] or 0), sha(*[encoded(r[c]) for c in manifest.COLUMNS])))
    subroots = {s: root_of([h for _, h in sorted(found)]) for s, found in leaves.items()}
    order = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    return subroots, root_of([subroots[s] for s in order])


def check(docs, **options):
    rows = docs.collect()
    subroots, root = expected_roots(rows)
    proofs = manifest.prove(docs, **options).withColumns({
        "again": manifest.folded(F.col("leaf"), F.col("path")), "changed": manifest.folded(F.lit(sha("other")), F.col("path"))}).collect()
    assert len(proofs) == len(rows)
    for r in proofs:
        assert (r["subroot"], r["root"], r["again"]) == (subroots[r["source"]], root, root)
        assert r["changed"] != root
    assert sorted(r["leaf"] for r in proofs) == sorted(sha(*[encoded(r[c]) for c in manifest.COLUMNS]) for r in rows)


def test_odd_rows(spark):
    docs = samples.odd_documents(spark)
    check(docs)
    assert manifest.prove(docs.limit(0)).collect() == []


@pytest.mark.parametrize("height", [1, 2])
def test_trees_of_many_blocks(spark, height):
    """Small blocks make ragged trees of every width from one block on."""
    sizes = [1, 2, 3, 4, 7, 9, 10, 12, 13, 28, 31, 82, 100]
    rows = [(i, f"text {i}", None, f"source {s}", i) for s, n in enumerate(sizes) for i in range(1000 * s, 1000 * s + n)]
    check(spark.createDataFrame(rows, samples.SCHEMA), height=height)
