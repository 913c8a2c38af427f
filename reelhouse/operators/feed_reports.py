"""Reports over the parsed feeds: page completeness, field profiles, genre facets and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.catalog_reports import join_small
from reelhouse.schemas import EPISODE_SOURCE, MOVIE_SOURCE, RAW_MOVIE_FIELDS


def movie_page_completeness(movie_pages: DataFrame) -> DataFrame:
    """Per day: expected pages, pages captured, missing page numbers, extra captures, movies.

    Missing pages come from an anti-join of the expected page numbers with the captured
    ones, so no day's captured pages are ever collected into one list.
    """
    per_day = movie_pages.groupBy("snapshot_date").agg(
        F.max("total_pages").alias("pages_expected"),
        F.count_distinct("page").alias("pages_captured"),
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("results").isNotNull(), F.size("results"))), F.lit(0)).cast("long").alias("results_total"),
    )
    expected = per_day.where(F.col("pages_expected") >= 1).select(
        "snapshot_date", F.explode(F.sequence(F.lit(1).cast("long"), F.col("pages_expected"))).alias("page")
    )
    captured = movie_pages.select("snapshot_date", "page").distinct()
    missing = expected.join(captured, ["snapshot_date", "page"], "left_anti").groupBy("snapshot_date").agg(
        F.array_sort(F.collect_list("page")).alias("missing_pages")
    )
    return per_day.join(missing, "snapshot_date", "left").select(
        "snapshot_date",
        "pages_expected",
        "pages_captured",
        F.coalesce("missing_pages", F.array().cast("array<bigint>")).alias("missing_pages"),
        (F.col("n_rows") - F.col("pages_captured")).alias("extra_captures"),
        "results_total",
    )


def _profile_entry(name: str, kind: str):
    value = F.col(name)
    if kind == "string":
        key, empty, zero = value, value == "", F.lit(False)
    elif kind == "array<bigint>":
        key, empty, zero = F.to_json(value), F.size(value) == 0, F.lit(False)
    elif kind == "double":
        key, empty, zero = (value + F.lit(0.0)).cast("string"), F.lit(False), value == 0
    elif kind == "bigint":
        key, empty, zero = value.cast("string"), F.lit(False), value == 0
    else:
        key, empty, zero = value.cast("string"), F.lit(False), F.lit(False)
    return F.struct(
        F.lit(name).alias("field"),
        key.alias("value"),
        F.coalesce(empty, F.lit(False)).alias("is_empty"),
        F.coalesce(zero, F.lit(False)).alias("is_zero"),
    )


def raw_field_profile(raw_movies: DataFrame) -> DataFrame:
    """Nulls, empties, zeros and distinct values of every raw movie field.

    Each element gives one (field, value) entry per field; entries are counted per
    distinct value first (merged map-side), then per field, in two small aggregations.
    """
    entries = raw_movies.select(F.explode(F.array(*[_profile_entry(n, k) for n, k in RAW_MOVIE_FIELDS])).alias("e"))
    per_value = entries.groupBy("e.field", "e.value").agg(
        F.count("*").alias("n"),
        F.count_if("e.is_empty").alias("n_empty"),
        F.count_if("e.is_zero").alias("n_zero"),
    )
    return per_value.groupBy("field").agg(
        F.sum("n").alias("n_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum("n_empty").alias("n_empty"),
        F.sum("n_zero").alias("n_zero"),
        F.count("value").alias("n_distinct"),
    )


def genre_facets_named(standard_movies: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Distinct movies per day and genre id, with the genre's name (null when unknown).

    The genre list is joined after the counts (one row per day and genre), broadcast
    only when its row count is under the bound checked by `join_small`.
    """
    tagged = standard_movies.where(F.col("id").isNotNull()).select(
        "snapshot_date", "id", F.explode(F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))).alias("genre_id")
    )
    counts = tagged.groupBy("snapshot_date", "genre_id").agg(F.count_distinct("id").alias("n_movies"))
    return join_small(counts, genre_list.select("genre_id", "name"), "genre_id", "left").select(
        "snapshot_date", "genre_id", "name", "n_movies"
    )


def cross_feed_id_collisions(standard_movies: DataFrame, entries: DataFrame) -> DataFrame:
    """Ids used on the same day by a movie and an episode, with the rows of each feed.

    Both sides are counted per (day, id) before the join, so the join sees one row per
    key and side.
    """
    movie_ids = standard_movies.where(F.col("id").isNotNull()).groupBy("snapshot_date", "id").agg(F.count("*").alias("movie_rows"))
    episode_ids = entries.where(F.col("id").isNotNull()).groupBy("snapshot_date", "id").agg(F.count("*").alias("episode_rows"))
    return movie_ids.join(episode_ids, ["snapshot_date", "id"])


def standard_overviews(standard_movies: DataFrame, standard_episodes: DataFrame, column: str) -> DataFrame:
    """A column of both feeds' standard records with the feed's source name."""
    return standard_movies.select(F.lit(MOVIE_SOURCE).alias("source"), "snapshot_date", column).unionByName(
        standard_episodes.select(F.lit(EPISODE_SOURCE).alias("source"), "snapshot_date", column)
    )


def overview_length_stats(standard_movies: DataFrame, standard_episodes: DataFrame) -> DataFrame:
    """Missing, empty and length (in code points) of overviews per source and day."""
    overviews = standard_overviews(standard_movies, standard_episodes, "overview")
    text = F.when(F.col("overview") != "", F.char_length("overview"))
    return overviews.groupBy("source", "snapshot_date").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("overview").isNull()).alias("n_null"),
        F.count_if(F.col("overview") == "").alias("n_empty"),
        F.avg(text).alias("avg_chars"),
        F.max(text).cast("int").alias("max_chars"),
    )


def snapshot_coverage_gaps(movie_pages: DataFrame, entries: DataFrame, captures: DataFrame) -> DataFrame:
    """Weekly days, from the earliest to the latest seen anywhere, on which a feed is missing.

    `captures` holds every capture (source, snapshot_date, accepted). Every day set is at
    most one row per calendar day.
    """
    movie_days = movie_pages.select("snapshot_date").distinct().withColumn("has_movie_pages", F.lit(True))
    episode_days = entries.select("snapshot_date").distinct().withColumn("has_episode_entries", F.lit(True))
    capture_days = captures.where("accepted").groupBy("snapshot_date").agg(
        F.max(F.col("source") == MOVIE_SOURCE).alias("has_movie_capture"),
        F.max(F.col("source") == EPISODE_SOURCE).alias("has_schedule_capture"),
    )
    all_days = (
        movie_pages.select("snapshot_date")
        .unionByName(entries.select("snapshot_date"))
        .unionByName(captures.select("snapshot_date"))
    )
    bounds = all_days.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    weekly = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("snapshot_date"))
    flags = (
        weekly.join(movie_days, "snapshot_date", "left")
        .join(episode_days, "snapshot_date", "left")
        .join(capture_days, "snapshot_date", "left")
    )
    filled = flags.select(
        "snapshot_date",
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c)
            for c in ("has_movie_pages", "has_episode_entries", "has_movie_capture", "has_schedule_capture")
        ],
    )
    return filled.where(
        ~(F.col("has_movie_pages") & F.col("has_episode_entries") & F.col("has_movie_capture") & F.col("has_schedule_capture"))
    )
