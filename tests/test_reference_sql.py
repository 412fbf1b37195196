"""Every deterministic query against the DuckDB SQL that states its result."""

from __future__ import annotations

import os

import pytest

from cadenza.plans import accounts, clustering, collaborative, featurestore, models, recommend
from cadenza.plans.reference_sql import REFERENCE_SQL, reference_sql
from tests.compare import diff, duckdb_rows

QUERIES = {
    "list_catalog": featurestore.list_catalog,
    "filter_dimension": featurestore.filter_dimension,
    "feature_size": featurestore.feature_size,
    "feature_sizes": featurestore.feature_sizes,
    "check_trainable": featurestore.check_trainable,
    "validate_feature_documents": featurestore.validate_feature_documents,
    "first_per_filename": featurestore.first_per_filename,
    "dedup_feature_store": featurestore.dedup_feature_store,
    "document_id": featurestore.document_id,
    "cast_numeric": featurestore.cast_numeric,
    "coerce_feature": featurestore.coerce_feature,
    "to_vector": featurestore.to_vector,
    "scan_features": featurestore.scan_features,
    "scan_inferred_documents": featurestore.scan_inferred_documents,
    "write_features": featurestore.write_features,
    "minmax_fit": clustering.minmax_fit,
    "minmax_scale": clustering.minmax_scale,
    "request_status": recommend.request_status,
    "seed_popularity": recommend.seed_popularity,
    "lookup_track": recommend.lookup_track,
    "validate_ratings": collaborative.validate_ratings,
    "track_rating_stats": collaborative.track_rating_stats,
    "top_rated_tracks": collaborative.top_rated_tracks,
    "user_rating_profile": collaborative.user_rating_profile,
    "ingest_ratings_feedback": collaborative.ingest_ratings_feedback,
    "register_signups": accounts.register_signups,
    "audit_login_attempts": accounts.audit_login_attempts,
    "login_failures_by_user": accounts.login_failures_by_user,
    "duplicate_usernames": accounts.duplicate_usernames,
    "request_outcomes_daily": recommend.request_outcomes_daily,
    "rating_arrival_delay": collaborative.rating_arrival_delay,
    "rating_training_table": models.rating_training_table,
}

# Queries stated by SQL that run as streams are checked with the entry points.
STREAMED = {"streaming_latest_ratings", "streaming_hourly_track_ratings", "streaming_login_audit", "streaming_login_alerts"}


def test_every_reference_sql_has_a_query():
    assert set(REFERENCE_SQL) - STREAMED == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is missing")
    df = QUERIES[name](spark, data_dir)
    cols, rows = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == cols
    problem = diff(df.collect(), rows)
    assert problem is None, problem
