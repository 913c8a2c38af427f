"""Declared schemas of every zone, as Spark DDL.

Declaring types (instead of inferring them on each run) keeps the zones stable from one
day to the next and lets readers skip schema inference passes over the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Fields of one raw movie inside a "now playing" page, in the feed's own order.
RAW_MOVIE_FIELDS = (
    ("adult", "boolean"),
    ("backdrop_path", "string"),
    ("genre_ids", "array<bigint>"),
    ("id", "bigint"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("overview", "string"),
    ("popularity", "double"),
    ("poster_path", "string"),
    ("release_date", "string"),
    ("title", "string"),
    ("video", "boolean"),
    ("vote_average", "double"),
    ("vote_count", "bigint"),
)

RAW_MOVIE_DDL = ", ".join(f"{name} {kind}" for name, kind in RAW_MOVIE_FIELDS)

# One schedule entry as the standardizer reads it.
SHOW_DDL = (
    "name string, summary string, weight bigint, language string, genres array<string>, "
    "rating struct<average: double>, image struct<original: string, medium: string>"
)
RAW_EPISODE_DDL = f"id bigint, airdate string, summary string, show struct<{SHOW_DDL}>"

# The ten-field standard record shared by both feeds, in its stored order.
STANDARD_FIELDS = (
    "title",
    "release_date",
    "overview",
    "popularity",
    "vote_average",
    "vote_count",
    "image",
    "language",
    "genres",
    "id",
)


def standard_ddl(genre_type: str) -> str:
    """Standard record DDL; movies carry integer genre ids, episodes genre names."""
    return (
        "title string, release_date string, overview string, popularity double, "
        "vote_average double, vote_count bigint, image string, language string, "
        f"genres array<{genre_type}>, id bigint"
    )


MOVIE_STANDARD_DDL = standard_ddl("bigint")
EPISODE_STANDARD_DDL = standard_ddl("string")

# The thirteen catalog columns, in catalog order, then the day partition.
CATALOG_COLUMNS = (
    "title",
    "release_date",
    "overview",
    "popularity",
    "image",
    "genres",
    "id",
    "vote_average",
    "vote_count",
    "language",
    "vote_average_tv",
    "vote_count_tv",
    "original_language",
)
CATALOG_DDL = (
    "title string, release_date string, overview string, popularity double, image string, "
    "genres array<string>, id bigint, vote_average double, vote_count bigint, "
    "language string, vote_average_tv double, vote_count_tv bigint, original_language string"
)
STORED_CATALOG_DDL = CATALOG_DDL + ", snapshot_date date"

# Names of the two feeds as they appear in the `source` column.
MOVIE_SOURCE = "now_playing"
EPISODE_SOURCE = "schedule"

# Search index that receives the catalog documents.
SEARCH_INDEX = "movies_index"


def struct_type(ddl: str) -> StructType:
    """Parse a DDL field list into a StructType."""
    return StructType.fromDDL(ddl)
