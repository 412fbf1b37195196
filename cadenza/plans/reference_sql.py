"""DuckDB SQL that states the result of the deterministic queries.

Each file in ``sql/`` is a query over the input tables registered as views
under their table names; it is used to check the Spark jobs on small data.
``REFERENCE_SQL`` maps a query name to the file that states its result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> SQL file stating its result.
REFERENCE_SQL = {
    "list_catalog": "list_catalog.sql",
    "filter_dimension": "filter_dimension.sql",
    "feature_size": "feature_size.sql",
    "feature_sizes": "feature_sizes.sql",
    "check_trainable": "check_trainable.sql",
    "validate_feature_documents": "validate_feature_documents.sql",
    "first_per_filename": "first_per_filename.sql",
    "dedup_feature_store": "dedup_feature_store.sql",
    "document_id": "document_id.sql",
    "cast_numeric": "cast_numeric.sql",
    "coerce_feature": "coerce_feature.sql",
    "to_vector": "to_vector.sql",
    "scan_features": "scan_features.sql",
    "scan_inferred_documents": "scan_inferred_documents.sql",
    "write_features": "write_features.sql",
    "minmax_fit": "minmax_fit.sql",
    "minmax_scale": "minmax_scale.sql",
    "request_status": "request_status.sql",
    "seed_popularity": "seed_popularity.sql",
    "lookup_track": "lookup_track.sql",
    "validate_ratings": "validate_ratings.sql",
    "track_rating_stats": "track_rating_stats.sql",
    "top_rated_tracks": "top_rated_tracks.sql",
    "user_rating_profile": "user_rating_profile.sql",
    "ingest_ratings_feedback": "current_ratings.sql",
    "streaming_latest_ratings": "current_ratings.sql",
    "streaming_hourly_track_ratings": "hourly_track_ratings.sql",
    "register_signups": "register_signups.sql",
    "audit_login_attempts": "audit_login_attempts.sql",
    "streaming_login_audit": "audit_login_attempts.sql",
    "streaming_login_alerts": "login_alerts.sql",
    "login_failures_by_user": "login_failures_by_user.sql",
    "duplicate_usernames": "duplicate_usernames.sql",
    "request_outcomes_daily": "request_outcomes_daily.sql",
    "rating_arrival_delay": "rating_arrival_delay.sql",
    "rating_training_table": "rating_training_table.sql",
}


def reference_sql(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    return (SQL_DIR / REFERENCE_SQL[name]).read_text()
