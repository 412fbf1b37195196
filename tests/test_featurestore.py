"""Feature-store readers and writers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cadenza.sources import documents as D

ROWS = [({"oid": "a" * 24}, "x.mp3", None, [1.0, float("nan"), float("inf"), None], "Rock", dt.datetime(2024, 1, 1)),
        ({"oid": "b" * 24}, None, "/c/0/y.mp3", None, None, dt.datetime(2024, 1, 2)),
        ({"oid": "c" * 24}, " y.mp3", None, [], None, dt.datetime(2024, 1, 3))]


def _key(row):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(v)
        return v
    return tuple(norm(v) for v in row)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_appending_twice_keeps_every_document_twice(spark, scratch, fmt):
    docs = spark.createDataFrame(ROWS, D.DOCUMENT_SCHEMA)
    path = f"{scratch}/store"
    D.write_features(docs, path, fmt=fmt)
    D.write_features(docs, path, fmt=fmt)
    back = sorted(map(_key, D.read_documents(spark, path, fmt).collect()), key=str)
    assert back == sorted([_key(r) for r in docs.collect()] * 2, key=str)
    with pytest.raises(ValueError):
        D.write_features(docs, path, fmt=fmt, mode="overwrite")


def test_declared_schema_drops_other_fields(spark, scratch):
    docs = spark.createDataFrame(ROWS, D.DOCUMENT_SCHEMA)
    docs.write.parquet(f"{scratch}/p")
    got = D.scan_features(spark, f"{scratch}/p")
    assert got.columns == ["features", "filename"] and got.count() == 3
    assert set(D.scan_inferred(spark, f"{scratch}/p").columns) == {f.name for f in D.DOCUMENT_SCHEMA.fields}
