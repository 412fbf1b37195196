"""Every corpus operator on odd rows, on extra columns with clashing names and on an empty table."""

from __future__ import annotations

import os

import pytest

from cadenza.llm import (
    fingerprints, fm_index, language, near_dedup, packing, pieces, pseudonyms, quality, sharding, suffix_dedup)
from tests.llm import samples

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _language(docs):
    return language.predict_languages(docs, language.fit_language_model(docs.select("text", "lang")))


ONE_ROW_EACH = {
    "near-duplicate classes": near_dedup.near_duplicate_classes,
    "languages": _language,
    "earlier passages": fm_index.remove_earlier_passages,
    "fingerprints": fingerprints.compare_with_edits,
    "pseudonyms": lambda docs: pseudonyms.with_pseudonyms(docs, "key"),
    "quality": quality.judge,
    "shards": lambda docs: sharding.shard_documents(docs, shards=3),
    "pieces": lambda docs: pieces.encode_documents(docs, PIECES),
    "repeated bytes": suffix_dedup.remove_repeated_bytes,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_each_document_gives_one_row(spark, name):
    docs = samples.odd_documents(spark)
    rows = ONE_ROW_EACH[name](docs).collect()
    ids = lambda found: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in found)
    assert ids(rows) == ids(docs.select("doc_id").collect())
    assert ONE_ROW_EACH[name](docs.limit(0)).collect() == []


def test_packing_covers_every_document(spark):
    docs = samples.odd_documents(spark)
    out = packing.pack_documents(docs, packing.default_tokenizer())
    assert {r["doc_id"] for r in out.collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer()).collect() == []


@pytest.mark.parametrize("stage", [
    quality.keep_good, near_dedup.one_per_class, suffix_dedup.without_repeated_bytes,
    lambda docs: pseudonyms.with_pseudonyms(docs, "key")])
def test_filters_return_the_columns_of_the_input(spark, stage):
    docs = samples.odd_documents(spark)
    out = stage(docs)
    assert out.columns == docs.columns
    assert [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    out.collect()
    assert stage(docs.limit(0)).collect() == []
