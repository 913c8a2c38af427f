"""Align both feeds' standard records to the thirteen catalog columns and stack them.

The union is by name: each feed fills its own three columns and leaves the other feed's
three null. Movie genre ids are cast to text first, so both `genres` columns share one
element type whatever the session's ANSI setting. The plan is a Union of two narrow
projections: no Exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.fallbacks import typed_null
from reelhouse.schemas import CATALOG_COLUMNS

SHARED_COLUMNS = ("title", "release_date", "overview", "popularity", "image", "genres", "id")
MOVIE_OWN = ("vote_average", "vote_count", "language")
EPISODE_OWN = ("vote_average_tv", "vote_count_tv", "original_language")


def widen_genres(records: DataFrame) -> DataFrame:
    """Cast `genres` to array<string> (integer ids become decimal text)."""
    return records.withColumn("genres", F.col("genres").cast("array<string>"))


def movie_catalog_rows(movies: DataFrame, extra: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Movie standard records as catalog rows: the shared seven plus vote and language."""
    return widen_genres(movies).select(
        *SHARED_COLUMNS,
        *MOVIE_OWN,
        typed_null("double").alias("vote_average_tv"),
        typed_null("bigint").alias("vote_count_tv"),
        typed_null("string").alias("original_language"),
        *extra,
    )


def episode_catalog_rows(episodes: DataFrame, extra: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Episode standard records as catalog rows.

    The episode's language becomes `original_language` and its votes the `_tv` columns.
    """
    renamed = widen_genres(episodes).withColumnsRenamed(
        {"language": "original_language", "vote_count": "vote_count_tv", "vote_average": "vote_average_tv"}
    )
    return renamed.select(
        *SHARED_COLUMNS,
        typed_null("double").alias("vote_average"),
        typed_null("bigint").alias("vote_count"),
        typed_null("string").alias("language"),
        *EPISODE_OWN,
        *extra,
    )


def stack_catalog(movies: DataFrame, episodes: DataFrame, extra: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """UNION ALL by name of both feeds' catalog rows, duplicates kept, catalog column order."""
    stacked = movie_catalog_rows(movies, extra).unionByName(episode_catalog_rows(episodes, extra), allowMissingColumns=True)
    return stacked.select(*CATALOG_COLUMNS, *extra)
