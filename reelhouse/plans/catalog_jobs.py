"""Jobs that build and store the catalog from the parsed feed tables.

Each job takes DataFrames and paths; the `run_*` functions at the bottom read the input
tables below a root folder and store their zones below a fresh lake root in the shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.combine import stack_catalog
from reelhouse.operators.standardize import (
    standard_records_as_text_genres,
    standardize_episodes,
    standardize_movies,
    unnest_movie_results,
)
from reelhouse.schemas import (
    EPISODE_SOURCE,
    EPISODE_STANDARD_DDL,
    MOVIE_SOURCE,
    MOVIE_STANDARD_DDL,
    STORED_CATALOG_DDL,
)
from reelhouse.sinks.snapshots import (
    read_days,
    replace_days_json,
    replace_days_parquet,
    replace_days_without_records,
    require_rows,
)
from reelhouse.tables import fresh_lake_root, read_table


def feed_days(movie_pages: DataFrame, episode_entries: DataFrame) -> DataFrame:
    """One row per snapshot day with flags telling which feed has rows for it.

    The frame has at most one row per calendar day, so it stays small at any scale.
    """
    movie_days = movie_pages.select("snapshot_date").distinct().withColumn("has_movies", F.lit(True))
    episode_days = episode_entries.select("snapshot_date").distinct().withColumn("has_episodes", F.lit(True))
    return movie_days.join(episode_days, "snapshot_date", "full_outer").select(
        "snapshot_date",
        F.coalesce("has_movies", F.lit(False)).alias("has_movies"),
        F.coalesce("has_episodes", F.lit(False)).alias("has_episodes"),
    )


def days_with_both_feeds(movie_pages: DataFrame, episode_entries: DataFrame) -> list[dt.date]:
    """The snapshot days present in both feeds, ascending (bounded by the calendar)."""
    rows = feed_days(movie_pages, episode_entries).where("has_movies AND has_episodes").orderBy("snapshot_date").collect()
    return [r.snapshot_date for r in rows]


def latest_day_with_both_feeds(movie_pages: DataFrame, episode_entries: DataFrame) -> dt.date:
    days = days_with_both_feeds(movie_pages, episode_entries)
    if not days:
        raise ValueError("no snapshot day has both feeds")
    return days[-1]


def build_catalog(movie_pages: DataFrame, episode_entries: DataFrame) -> DataFrame:
    """Catalog rows of every day present in the inputs: movie elements plus episode rows."""
    movies = standardize_movies(unnest_movie_results(movie_pages), keep=("snapshot_date",))
    episodes = standardize_episodes(episode_entries)
    return stack_catalog(movies, episodes)


def _one_day(df: DataFrame, day: dt.date) -> DataFrame:
    return df.where(F.col("snapshot_date") == F.lit(day))


def require_both_feeds(movie_pages: DataFrame, episode_entries: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The day's rows of both feeds; fails, before anything is written, if one is missing."""
    movies, episodes = _one_day(movie_pages, day), _one_day(episode_entries, day)
    require_rows(movies.select("page_key"), f"movie pages of {day}")
    require_rows(episodes.select("id"), f"schedule entries of {day}")
    return movies, episodes


def standardize_feeds(
    spark: SparkSession, movie_pages: DataFrame, episode_entries: DataFrame, day: dt.date, lake_root: str
) -> DataFrame:
    """Standardize both feeds of one day and store each as JSON Lines under its own root.

    Movie genres stay integer ids in the movie root. Only day `day` is replaced in each
    root. Returns both feeds' records read back, with genres as text.
    """
    movies_raw, episodes_raw = require_both_feeds(movie_pages, episode_entries, day)
    movies = standardize_movies(unnest_movie_results(movies_raw), keep=("snapshot_date",))
    episodes = standardize_episodes(episodes_raw)
    movie_root, episode_root = formatted_root(lake_root, MOVIE_SOURCE), formatted_root(lake_root, EPISODE_SOURCE)
    for records, path in ((movies, movie_root), (episodes, episode_root)):
        if records.isEmpty():  # pages without results
            replace_days_without_records(spark, path, [day])
        else:
            replace_days_json(records, path)
    back_movies = read_days(spark, movie_root, MOVIE_STANDARD_DDL + ", snapshot_date date", [day], fmt="json")
    back_episodes = read_days(spark, episode_root, EPISODE_STANDARD_DDL + ", snapshot_date date", [day], fmt="json")
    return standard_records_as_text_genres(back_movies, back_episodes)


def formatted_root(lake_root: str, source: str) -> str:
    return f"{lake_root}/formatted/{source}"


def catalog_root(lake_root: str) -> str:
    return f"{lake_root}/catalog"


def combine_catalog(
    spark: SparkSession, movie_pages: DataFrame, episode_entries: DataFrame, day: dt.date, catalog_path: str
) -> DataFrame:
    """Build one day's catalog and store it, replacing only that day; returns the stored day."""
    movies_raw, episodes_raw = require_both_feeds(movie_pages, episode_entries, day)
    replace_days_parquet(build_catalog(movies_raw, episodes_raw), catalog_path)
    return read_days(spark, catalog_path, STORED_CATALOG_DDL, [day])


def backfill_catalog(
    spark: SparkSession, movie_pages: DataFrame, episode_entries: DataFrame, lake_root: str
) -> tuple[DataFrame, DataFrame]:
    """Build and store the catalog of every day that both feeds cover, in one write.

    Each built day replaces only itself. Days with one feed are not built; they are
    stored in a `skipped_days` table with the feed that is present. Returns the stored
    catalog of the built days and the skipped days.
    """
    days = feed_days(movie_pages, episode_entries)
    skipped = days.where(~(F.col("has_movies") & F.col("has_episodes")))
    skipped.write.mode("overwrite").parquet(f"{lake_root}/skipped_days")
    built = days_with_both_feeds(movie_pages, episode_entries)
    if not built:
        raise ValueError("no snapshot day has both feeds")
    day_filter = F.col("snapshot_date").isin(built)
    catalog = build_catalog(movie_pages.where(day_filter), episode_entries.where(day_filter))
    replace_days_parquet(catalog, catalog_root(lake_root))
    stored = read_days(spark, catalog_root(lake_root), STORED_CATALOG_DDL, built)
    return stored, spark.read.parquet(f"{lake_root}/skipped_days")


def replace_catalog_day(
    spark: SparkSession, movie_pages: DataFrame, episode_entries: DataFrame, day: dt.date, catalog_path: str
) -> DataFrame:
    """Store a freshly built day into an existing stored catalog; returns the whole store."""
    combine_catalog(spark, movie_pages, episode_entries, day, catalog_path)
    return read_days(spark, catalog_path, STORED_CATALOG_DDL)


def write_formatted_json(spark: SparkSession, episode_entries: DataFrame, day: dt.date, formatted_path: str) -> DataFrame:
    """Store one day's standard episode records as JSON Lines and read them back."""
    episodes = standardize_episodes(_one_day(episode_entries, day))
    replace_days_json(episodes, formatted_path)
    back = read_days(spark, formatted_path, EPISODE_STANDARD_DDL + ", snapshot_date date", [day], fmt="json")
    return back.select("snapshot_date", *[c for c in back.columns if c != "snapshot_date"])


# Entry points over a folder of input tables.


def run_standardize_feeds(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    pages, entries = read_table(spark, root, "movie_pages"), read_table(spark, root, "episode_entries")
    day = day or latest_day_with_both_feeds(pages, entries)
    return standardize_feeds(spark, pages, entries, day, fresh_lake_root(spark, "standardize"))


def run_combine_catalog(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    pages, entries = read_table(spark, root, "movie_pages"), read_table(spark, root, "episode_entries")
    day = day or latest_day_with_both_feeds(pages, entries)
    return combine_catalog(spark, pages, entries, day, catalog_root(fresh_lake_root(spark, "combine")))


def run_backfill_catalog(spark: SparkSession, root: str) -> DataFrame:
    pages, entries = read_table(spark, root, "movie_pages"), read_table(spark, root, "episode_entries")
    stored, _ = backfill_catalog(spark, pages, entries, fresh_lake_root(spark, "backfill"))
    return stored


def run_write_formatted_json(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    entries = read_table(spark, root, "episode_entries")
    if day is None:
        day = entries.agg(F.max("snapshot_date")).first()[0]
    path = formatted_root(fresh_lake_root(spark, "formatted"), EPISODE_SOURCE)
    return write_formatted_json(spark, entries, day, path)


def covered_days_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of every day both feed tables cover, computed without storing it."""
    pages, entries = read_table(spark, root, "movie_pages"), read_table(spark, root, "episode_entries")
    in_both = F.col("snapshot_date").isin(days_with_both_feeds(pages, entries))
    return build_catalog(pages.where(in_both), entries.where(in_both))
