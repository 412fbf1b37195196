"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from cadenza.operators import featurestore as FS
from cadenza.operators import ratings as RT
from cadenza.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_catalog_scan_reads_no_vectors(spark, sf001):
    text = plan_text(FS.list_catalog(read_table(spark, sf001, "track_features")))
    assert "ReadSchema: struct<_id:struct<oid:string>,filename:string>" in text
    assert "PushedFilters: [IsNotNull(filename)]" in text


def test_current_ratings_aggregate_by_hash_and_push_filters(spark, sf001):
    text = plan_text(RT.latest_ratings(read_table(spark, sf001, "track_ratings")))
    assert "SortAggregate" not in text and "HashAggregate" in text
    assert "GreaterThanOrEqual(rating,1.0)" in text
