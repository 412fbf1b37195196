"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm import samples


@pytest.fixture
def fixed_key(spark):
    """A key made up for the test: with random ones, two runs differ in their pseudonyms and so in their tokens."""
    spark.conf.set("spark.cadenza.pseudonymKey", "made-up-key")
    yield
    spark.conf.unset("spark.cadenza.pseudonymKey")


def test_each_stage_takes_effect(spark, scratch, fixed_key):
    rng = random.Random(12)
    prose = samples.WORDS + ["the", "of", "and", "to"] * 20
    clean = [samples.sentence(rng, 150, prose) for _ in range(12)]
    passage = samples.sentence(rng, 60, prose)
    texts = [*clean, clean[0], "# $ % " * 100, "short", None, f"{clean[1][:400]} {passage} {samples.sentence(rng, 90, prose)}",
             f"{samples.sentence(rng, 150, prose)} {passage}", f"{samples.sentence(rng, 150, prose)} mail to made.up@example.org now"]
    samples.documents(spark, list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        before, docs = docs.columns, spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == before or i == len(corpus_pipeline.STAGES) - 1
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()} if "text" in docs.columns else {r["doc_id"] for r in docs.collect()})
    assert set(kept[0]) == {*range(13), 16, 17, 18}
    assert set(kept[1]) == set(kept[0]) - {12}
    assert passage in kept[1][17] and passage not in kept[2][17] and kept[2][5] == texts[5]
    assert sum(passage in text for text in kept[2].values()) == 1
    assert "made.up@" not in kept[3][18] and "@example.org now" in kept[3][18]
    assert kept[4] == set(kept[3])
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
