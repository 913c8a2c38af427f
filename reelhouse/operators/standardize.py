"""Raw feed rows to the ten-field standard record.

Every mapping here is one narrow `select`: rows map one to one, no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.fallbacks import (
    image_fallback,
    nonzero_double,
    nonzero_long,
    popularity_fallback,
    poster_url,
    text_fallback,
    typed_null,
)
from reelhouse.schemas import EPISODE_SOURCE, MOVIE_SOURCE, RAW_MOVIE_FIELDS, STANDARD_FIELDS

RAW_MOVIE_NAMES = [name for name, _ in RAW_MOVIE_FIELDS]


def unnest_movie_results(pages: DataFrame) -> DataFrame:
    """One row per element of each page's `results`, with its 1-based position.

    Empty or null arrays give no rows; an element that is null itself still gives a row
    of null fields. Repeated captures of a page give their own rows.
    """
    exploded = pages.select(
        "page_key",
        "snapshot_date",
        "page",
        F.posexplode("results").alias("pos", "movie"),
    )
    return exploded.select(
        "page_key",
        "snapshot_date",
        "page",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("movie")[name].alias(name) for name in RAW_MOVIE_NAMES],
    )


def movie_standard_columns(movie: Column | None = None) -> list[Column]:
    """The ten standard fields of a raw movie (fields read from `movie`, or top level)."""

    def field(name: str) -> Column:
        return movie[name] if movie is not None else F.col(name)

    return [
        text_fallback(field("title"), field("original_title")).alias("title"),
        field("release_date").alias("release_date"),
        field("overview").alias("overview"),
        nonzero_double(field("popularity")).alias("popularity"),
        nonzero_double(field("vote_average")).alias("vote_average"),
        nonzero_long(field("vote_count")).alias("vote_count"),
        poster_url(field("poster_path")).alias("image"),
        field("original_language").alias("language"),
        field("genre_ids").alias("genres"),
        nonzero_long(field("id")).alias("id"),
    ]


def standardize_movies(raw_movies: DataFrame, keep: tuple[str, ...] = ("page_key", "position", "snapshot_date")) -> DataFrame:
    """Map raw movie rows (one per results element) to standard records, one to one.

    title falls back to original_title when empty; zero popularity, votes and ids become
    null; the poster path becomes a full image address; text and arrays are copied.
    """
    return raw_movies.select(*keep, *movie_standard_columns())


def flatten_show_fields(entries: DataFrame) -> DataFrame:
    """Expose the leaves of each entry's nested show, rating and image as flat columns.

    A null show (or rating, or image) gives null leaves; values are copied unchanged.
    """
    return entries.select(
        "id",
        "snapshot_date",
        "airdate",
        "summary",
        F.col("show.name").alias("show_name"),
        F.col("show.summary").alias("show_summary"),
        F.col("show.weight").alias("show_weight"),
        F.col("show.language").alias("show_language"),
        F.col("show.genres").alias("show_genres"),
        F.col("show.rating.average").alias("rating_average"),
        F.col("show.image.original").alias("image_original"),
        F.col("show.image.medium").alias("image_medium"),
    )


def episode_standard_columns() -> list[Column]:
    """The ten standard fields of a schedule entry with a nested `show`."""
    rating = F.col("show.rating.average")
    weight = F.col("show.weight")
    return [
        F.col("show.name").alias("title"),
        F.col("airdate").alias("release_date"),
        text_fallback(F.col("summary"), F.col("show.summary")).alias("overview"),
        popularity_fallback(rating, weight).alias("popularity"),
        nonzero_double(rating).alias("vote_average"),
        typed_null("bigint").alias("vote_count"),
        image_fallback(F.col("show.image")).alias("image"),
        F.col("show.language").alias("language"),
        F.col("show.genres").alias("genres"),
        F.col("id").alias("id"),
    ]


def standardize_episodes(entries: DataFrame, keep: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Map schedule entries to standard records, one to one.

    overview falls back from the entry's summary to the show's; popularity takes the
    first non-zero of rating and weight; the image prefers the original size; the
    episode id is kept as is, so 0 stays 0.
    """
    return entries.select(*keep, *episode_standard_columns())


def standard_records_as_text_genres(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Both feeds' standard records in one frame with a `source` column.

    Movie genre ids become decimal text so that both feeds share `array<string>`.
    """
    fields = [c for c in STANDARD_FIELDS if c != "genres"]
    movie_rows = movies.select(
        F.lit(MOVIE_SOURCE).alias("source"),
        "snapshot_date",
        *fields[:8],
        F.col("genres").cast("array<string>").alias("genres"),
        "id",
    )
    episode_rows = episodes.select(
        F.lit(EPISODE_SOURCE).alias("source"),
        "snapshot_date",
        *fields[:8],
        F.col("genres").cast("array<string>").alias("genres"),
        "id",
    )
    return movie_rows.unionByName(episode_rows)
