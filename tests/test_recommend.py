"""Cluster-based queries checked with DuckDB over the stored assignment."""

from __future__ import annotations

import duckdb
import pytest

from cadenza.plans import clustering as PC
from cadenza.plans import recommend as PR
from tests.compare import diff

SEEDS = """
  seeds AS (
    SELECT filename, arg_min(cluster, (extracted_at, oid)) AS cluster,
           arg_min(oid, (extracted_at, oid)) AS seed_oid
    FROM a WHERE filename IS NOT NULL GROUP BY filename
  ),
  lists AS (
    SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY filename) AS INTEGER) AS rank,
           filename AS recommended
    FROM (SELECT DISTINCT cluster, filename FROM a WHERE filename IS NOT NULL)
  )"""

SQL = {
    "recommend_for_requests": f"""
WITH {SEEDS}
SELECT r.request_id, r.music_file AS seed,
       CASE WHEN r.music_file IS NULL OR r.music_file = '' THEN 'no_selection'
            WHEN s.cluster IS NULL THEN 'no_recommendation' ELSE 'ok' END AS status,
       s.cluster, l.rank, l.recommended
FROM req r LEFT JOIN seeds s ON s.filename = r.music_file AND r.music_file <> ''
LEFT JOIN lists l ON l.cluster = s.cluster AND l.rank <= 10""",
    "recommend_tracks": f"""
WITH {SEEDS}
SELECT s.filename AS seed, s.cluster, l.rank, l.recommended
FROM seeds s JOIN lists l ON l.cluster = s.cluster AND l.rank <= 10
WHERE s.filename IN (SELECT music_file FROM req)""",
    "same_cluster_tracks": f"""
WITH {SEEDS}
SELECT s.filename AS seed, s.cluster, a.oid, a.filename
FROM seeds s JOIN a ON a.cluster = s.cluster
WHERE s.filename IN (SELECT music_file FROM req)""",
    "cluster_sizes": """
SELECT cluster, count(*) AS n_documents, count(DISTINCT filename) AS n_filenames,
       count(DISTINCT genre) AS n_genres FROM a GROUP BY cluster""",
    "cluster_genre_mix": """
SELECT cluster, genre, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share
FROM a GROUP BY cluster, genre""",
}

QUERIES = {
    "recommend_for_requests": PR.recommend_for_requests,
    "recommend_tracks": PR.recommend_tracks,
    "same_cluster_tracks": PR.same_cluster_tracks,
    "cluster_sizes": PC.cluster_sizes,
    "cluster_genre_mix": PC.cluster_genre_mix,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_cluster_queries_match_sql_over_stored_assignment(spark, sf001, name):
    run = PC.clustering(spark, sf001)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW a AS SELECT * FROM read_parquet('{run.folder}/assignments/*/*.parquet', "
                f"hive_partitioning = true)")
    con.execute(f"CREATE VIEW sc AS SELECT oid, scaled FROM read_parquet('{run.store.folder}/scaled/*.parquet')")
    con.execute(f"CREATE VIEW req AS SELECT * FROM read_parquet('{sf001}/track_requests.parquet')")
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    df = QUERIES[name](spark, sf001)
    assert df.columns == cols
    problem = diff(df.collect(), cur.fetchall())
    assert problem is None, problem


def test_cluster_members_are_the_stored_cluster(spark, sf001):
    run = PC.clustering(spark, sf001)
    for c in run.sizes:
        rows = PC.cluster_members(spark, sf001, cluster=c).collect()
        assert len(rows) == run.sizes[c]
        assert all(r["cluster"] == c and len(r["features"]) == 25822 for r in rows)
    assert PC.cluster_members(spark, sf001, cluster=99).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_export_round_trip(spark, sf001, scratch, fmt):
    out = PC.export_cluster_listing(spark, sf001, out_dir=f"{scratch}/listing", fmt=fmt)
    expect = PC.clustering(spark, sf001).assignments(spark).select("cluster", "oid", "filename")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
