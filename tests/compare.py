"""Order-insensitive comparison of Spark and DuckDB results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ["audio_files", "track_features", "track_ratings", "app_users", "signup_forms",
          "login_attempts", "track_requests"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    import tempfile

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"SET temp_directory='{tempfile.mkdtemp(prefix='duck-')}'")
    con.execute("SET max_temp_directory_size='2GB'")
    con.execute("SET memory_limit='4GB'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalise(rows, digits: int = 8) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 8) -> str | None:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
            f"only in spark: {str(only_a)[:600]}; only in duckdb: {str(only_b)[:600]}")
