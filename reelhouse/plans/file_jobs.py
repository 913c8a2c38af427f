"""Entry points that store zones as files and read them back with Spark's file readers.

The captured responses are landed as a JSON Lines raw zone (one kept payload per line,
by source and day) and read back as movie envelopes or schedule entries; stored catalog
days are read back with a presence check; bulk request bodies are stored for delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import EPISODE_SOURCE, MOVIE_SOURCE, STORED_CATALOG_DDL
from reelhouse.sinks import search
from reelhouse.operators.standardize import standardize_movies, unnest_movie_results
from reelhouse.sinks.snapshots import read_days, replace_days_json, require_rows
from reelhouse.sources import files
from reelhouse.sources import responses as rs
from reelhouse.tables import fresh_lake_root, read_table, read_text_table


def land_raw_text(spark: SparkSession, root: str) -> str:
    """Land the kept payloads of all captures as a text raw zone; returns its folder."""
    raw_root = f"{fresh_lake_root(spark, 'raw-text')}/raw"
    classified = rs.classify_responses(read_text_table(spark, root, "feed_responses"), keep_body=True)
    files.write_raw_text(rs.latest_accepted_payloads(classified), raw_root)
    return raw_root


def scan_movie_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Movie envelopes read from the text raw zone with the declared envelope schema."""
    raw_root = land_raw_text(spark, root)
    return files.read_movie_envelopes(spark, raw_root).where(F.col("source") == MOVIE_SOURCE)


def scan_episode_array(spark: SparkSession, root: str) -> DataFrame:
    """Schedule entries read from the text raw zone, one row per array element."""
    raw_root = land_raw_text(spark, root)
    return files.read_episode_arrays(spark, raw_root).where(F.col("source") == EPISODE_SOURCE)


def scan_json_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Standard movie records stored as formatted JSON Lines, read back with an inferred
    schema (as a converter does when it is given no schema)."""
    lake_root = fresh_lake_root(spark, "inferred")
    movies = standardize_movies(unnest_movie_results(read_table(spark, root, "movie_pages")), keep=("snapshot_date",))
    replace_days_json(movies, f"{lake_root}/formatted/{MOVIE_SOURCE}")
    return files.read_json_inferred(spark, f"{lake_root}/formatted/{MOVIE_SOURCE}")


def filter_corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Schedule entries of the text raw zone without the records the reader marked corrupt."""
    return files.drop_corrupt_records(scan_episode_array(spark, root))


def read_stored_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One stored catalog day; a missing day is an error, not an empty result."""
    rows = read_days(spark, path, STORED_CATALOG_DDL, [day])
    require_rows(rows.select("snapshot_date"), f"stored day {day} in {path}")
    return rows


def sink_search_bulk(spark: SparkSession, root: str, batch_size: int = 500) -> DataFrame:
    """Bulk request bodies of every stored catalog day, stored by day for delivery."""
    out = f"{fresh_lake_root(spark, 'bulk-files')}/bulk"
    docs = search.search_documents(read_table(spark, root, "catalog_history"))
    bodies = search.bulk_bodies(docs, batch_size=batch_size)
    bodies.write.mode("overwrite").partitionBy("snapshot_date").parquet(out)
    return spark.read.parquet(out)
