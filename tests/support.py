"""Helpers shared by the tests: the table folder and a DuckDB comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
SQL_DIR = Path(__file__).resolve().parent.parent / "reelhouse" / "plans" / "sql"


TABLES = ("feed_responses", "movie_pages", "episode_entries", "formatted_lines", "catalog_history", "capture_log", "genre_list")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def oracle_rows(root: str, name: str) -> list[tuple]:
    return duckdb_rows(root, (SQL_DIR / f"{name}.sql").read_text())


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Compare a Spark result with expected rows as multisets, after normalizing values."""
    df = spark_df.select(*columns) if columns else spark_df
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected_rows)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(want.values())} expected, {sum(got.values())} got\n"
            f"missing (first 5): {missing}\nunexpected (first 5): {extra}"
        )
