"""Reports over a stored catalog: facets, quality counts, calendars, copies and day diffs.

All of them are aggregations with map-side partial aggregation, so a value that carries
a large share of the rows (one genre, one language, one group of copies) is reduced on
every executor before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import strict_iso_date
from reelhouse.functions.text import terms
from reelhouse.schemas import CATALOG_COLUMNS, EPISODE_SOURCE, MOVIE_SOURCE


def genre_counts_per_day(catalog: DataFrame) -> DataFrame:
    """Rows and distinct ids per day and genre value; a value twice in one array counts once."""
    values = catalog.select(
        "snapshot_date",
        "id",
        F.explode(F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))).alias("genre"),
    )
    return values.groupBy("snapshot_date", "genre").agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


def language_mix_per_day(catalog: DataFrame) -> DataFrame:
    """Rows per day, language column and value; the two language columns stay apart."""
    entries = catalog.select(
        "snapshot_date",
        F.explode(
            F.array(
                F.struct(F.lit("language").alias("field"), F.col("language").alias("value")),
                F.struct(F.lit("original_language").alias("field"), F.col("original_language").alias("value")),
            )
        ).alias("e"),
    ).where(F.col("e.value").isNotNull())
    return entries.groupBy("snapshot_date", F.col("e.field").alias("field"), F.col("e.value").alias("value")).agg(
        F.count("*").alias("n_rows")
    )


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Per day, rows lacking a title, image, overview, genres or popularity, null apart from empty."""

    def nulls(c):
        return F.count_if(F.col(c).isNull()).alias(f"null_{c}")

    def empties(c):
        return F.count_if(F.col(c) == "").alias(f"empty_{c}")

    return catalog.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"),
        nulls("title"),
        empties("title"),
        nulls("image"),
        empties("image"),
        nulls("overview"),
        empties("overview"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
        F.count_if(F.size("genres") == 0).alias("empty_genres"),
        nulls("popularity"),
    )


def release_calendar(catalog: DataFrame) -> DataFrame:
    """Rows and distinct ids per month of valid release dates; one null month for the rest."""
    month = F.date_format(strict_iso_date(F.col("release_date")), "yyyy-MM")
    return catalog.groupBy(month.alias("release_month")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


def dedupe_catalog_rows(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog row (all fourteen columns) with its number of copies.

    Grouping keys compare nulls as equal, arrays element by element and doubles by value.
    """
    return catalog.groupBy(*CATALOG_COLUMNS, "snapshot_date").agg(F.count("*").alias("copies"))


def catalog_day_diff(catalog: DataFrame, day_a: dt.date, day_b: dt.date) -> DataFrame:
    """Whole catalog rows added or removed from day A to day B, as multisets."""
    two_days = catalog.where(F.col("snapshot_date").isin(day_a, day_b))
    counted = two_days.groupBy(*CATALOG_COLUMNS).agg(
        F.count_if(F.col("snapshot_date") == F.lit(day_a)).alias("a"),
        F.count_if(F.col("snapshot_date") == F.lit(day_b)).alias("b"),
    )
    changed = counted.where(F.col("a") != F.col("b"))
    return changed.select(
        F.when(F.col("b") > F.col("a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("b") - F.col("a")).alias("copies"),
        *CATALOG_COLUMNS,
    )


def title_search_terms(catalog: DataFrame) -> DataFrame:
    """Term-to-title postings: per term and id, rows whose title has the term and the first day."""
    titled = catalog.where(F.col("id").isNotNull() & F.col("title").isNotNull())
    postings = titled.select("id", "snapshot_date", F.explode(F.array_distinct(terms(F.col("title")))).alias("term"))
    return postings.groupBy("term", "id").agg(F.count("*").alias("n_rows"), F.min("snapshot_date").alias("first_day"))


def join_small(left: DataFrame, right: DataFrame, on, how: str = "inner", max_rows: int = 100_000) -> DataFrame:
    """Join with `right` broadcast when it holds at most `max_rows` rows, else a shuffle join.

    The bound is checked by counting at most `max_rows + 1` rows of `right`, so a lookup
    table that grows past it falls back to a sort-merge join instead of being shipped to
    every executor.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def genre_names_per_day(catalog: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Genre entries and distinct ids per day and genre name, over both feeds.

    Each distinct non-null value of a row's genres is one entry. Movie genre ids (decimal
    text) are resolved to their names through the genre list (broadcast when it is small,
    as it is by design); ids without a name keep their text; episode genre names are used
    as they are, so both feeds share one facet vocabulary.
    """
    values = catalog.select(
        "snapshot_date",
        "id",
        F.explode(F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))).alias("genre"),
    ).withColumn("genre_id", F.expr("try_cast(genre AS bigint)"))
    names = genre_list.select("genre_id", F.col("name").alias("genre_name"))
    named = join_small(values, names, "genre_id", "left").select(
        "snapshot_date", "id", F.coalesce("genre_name", "genre").alias("genre_name")
    )
    return named.groupBy("snapshot_date", "genre_name").agg(
        F.count("*").alias("n_entries"), F.count_distinct("id").alias("n_ids")
    )


def stored_kinds() -> tuple[Column, Column]:
    """Whether a stored row has values that only movies have, and ones that only episodes have."""
    movie = F.coalesce("vote_average", F.col("vote_count").cast("double")).isNotNull() | F.col("language").isNotNull()
    episode = F.coalesce("vote_average_tv", F.col("vote_count_tv").cast("double")).isNotNull() | F.col("original_language").isNotNull()
    return movie, episode


def catalog_freshness(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Stored movie and episode rows per day beside what that day's captures held.

    `partial` marks days stored from incomplete captures: a request without a good capture, a
    feed without any, or more captured than stored.
    """
    movie, episode = stored_kinds()
    stored = catalog.groupBy("snapshot_date").agg(
        F.count_if(movie & ~episode).alias("movie_rows"), F.count_if(episode & ~movie).alias("episode_rows"), F.count_if(movie == episode).alias("unclear_rows")
    )
    is_good = F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("items").isNotNull()
    latest = F.max(F.when(is_good, F.struct("fetched_at", "capture_id", "items")))
    requests = captures.groupBy("snapshot_date", "source", "request").agg(latest["items"].alias("items"))

    def of(source: str) -> Column:
        return F.when(F.col("source") == source, F.col("items"))

    captured = requests.groupBy("snapshot_date").agg(
        F.sum(of(MOVIE_SOURCE)).alias("movies"), F.sum(of(EPISODE_SOURCE)).alias("episodes"), F.count_if(F.col("items").isNull()).alias("failed")
    )
    movies, episodes, failed = (F.coalesce(c, F.lit(0)) for c in ("movies", "episodes", "failed"))
    all_rows = F.col("movie_rows") + F.col("episode_rows") + F.col("unclear_rows")
    partial = (failed > 0) | F.col("movies").isNull() | F.col("episodes").isNull() | (movies + episodes > all_rows)
    return stored.join(captured, "snapshot_date", "left").select(
        "snapshot_date", "movie_rows", "episode_rows", "unclear_rows",
        movies.alias("captured_movies"), episodes.alias("captured_episodes"), failed.alias("failed_requests"), partial.alias("partial"),
    )
