"""Report entry points: each reads the input tables below `root` and returns one DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import catalog_reports as cr
from reelhouse.operators import comparable_scores as cs
from reelhouse.operators import episode_links
from reelhouse.operators import feed_reports as fr
from reelhouse.operators import movie_history as mh
from reelhouse.operators import schedule_reports as sr
from reelhouse.operators import sketches as sk
from reelhouse.operators.standardize import (
    standard_records_as_text_genres,
    standardize_episodes,
    standardize_movies,
    unnest_movie_results,
)
from reelhouse.sources.responses import classify_responses
from reelhouse.tables import read_table, read_text_table


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_history")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "episode_entries")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_pages")


def _standard_movies(spark: SparkSession, root: str) -> DataFrame:
    return standardize_movies(unnest_movie_results(_pages(spark, root)))


def _day_records(spark: SparkSession, root: str) -> DataFrame:
    return mh.day_records(_standard_movies(spark, root))


# Stored catalog reports.


def genre_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return cr.genre_counts_per_day(_catalog(spark, root))


def language_mix_per_day(spark: SparkSession, root: str) -> DataFrame:
    return cr.language_mix_per_day(_catalog(spark, root))


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return cr.catalog_quality_report(_catalog(spark, root))


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cr.release_calendar(_catalog(spark, root))


def dedupe_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    return cr.dedupe_catalog_rows(_catalog(spark, root))


def catalog_day_diff(
    spark: SparkSession, root: str, day_a: dt.date = dt.date(2025, 12, 28), day_b: dt.date = dt.date(2026, 1, 4)
) -> DataFrame:
    return cr.catalog_day_diff(_catalog(spark, root), day_a, day_b)


def title_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return cr.title_search_terms(_catalog(spark, root))


def genre_names_per_day(spark: SparkSession, root: str) -> DataFrame:
    return cr.genre_names_per_day(_catalog(spark, root), read_table(spark, root, "genre_list"))


def approx_distinct_ids_per_day(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct_ids_per_day(_catalog(spark, root))


# Schedule reports.


def show_episode_counts(spark: SparkSession, root: str) -> DataFrame:
    return sr.show_episode_counts(_entries(spark, root))


def show_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    return sr.show_profile_latest(_entries(spark, root))


def premiere_episodes(spark: SparkSession, root: str) -> DataFrame:
    return sr.premiere_episodes(_entries(spark, root))


def network_schedule_load(spark: SparkSession, root: str) -> DataFrame:
    return sr.network_schedule_load(_entries(spark, root))


def airdate_lateness(spark: SparkSession, root: str) -> DataFrame:
    return sr.airdate_lateness(_entries(spark, root))


def episode_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return sr.episode_rating_changes(_entries(spark, root))


def approx_top_networks(spark: SparkSession, root: str) -> DataFrame:
    return sk.heavy_networks(_entries(spark, root))


# Movie list reports.


def movie_page_completeness(spark: SparkSession, root: str) -> DataFrame:
    return fr.movie_page_completeness(_pages(spark, root))


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return fr.raw_field_profile(unnest_movie_results(_pages(spark, root)))


def genre_facets_named(spark: SparkSession, root: str) -> DataFrame:
    return fr.genre_facets_named(_standard_movies(spark, root), read_table(spark, root, "genre_list"))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return mh.genre_cooccurrence(_day_records(spark, root))


def movie_run_lengths(spark: SparkSession, root: str) -> DataFrame:
    return mh.movie_run_lengths(_standard_movies(spark, root))


def popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    return mh.popularity_trend(_day_records(spark, root))


def top_movies_per_day(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return mh.top_movies_per_day(_day_records(spark, root), k)


def new_titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    return mh.new_titles_per_day(_day_records(spark, root), _pages(spark, root))


def dropped_titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    return mh.dropped_titles_per_day(_day_records(spark, root), _pages(spark, root))


def title_version_history(spark: SparkSession, root: str) -> DataFrame:
    return mh.title_version_history(_day_records(spark, root))


# Reports over both feeds.


def cross_feed_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return fr.cross_feed_id_collisions(_standard_movies(spark, root), _entries(spark, root))


def overview_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return fr.overview_length_stats(_standard_movies(spark, root), standardize_episodes(_entries(spark, root)))


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    values = fr.standard_overviews(_standard_movies(spark, root), standardize_episodes(_entries(spark, root)), "popularity")
    return sk.approx_quantiles(values, ("source", "snapshot_date"), "popularity")


def snapshot_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    captures = classify_responses(read_text_table(spark, root, "feed_responses"))
    return fr.snapshot_coverage_gaps(_pages(spark, root), _entries(spark, root), captures)


def comparable_popularity(spark: SparkSession, root: str) -> DataFrame:
    records = standard_records_as_text_genres(_standard_movies(spark, root), standardize_episodes(_entries(spark, root)))
    return cs.comparable_popularity(records)


def fill_missing_details(spark: SparkSession, root: str) -> DataFrame:
    return mh.fill_missing_details(_day_records(spark, root))


def catalog_freshness(spark: SparkSession, root: str) -> DataFrame:
    return cr.catalog_freshness(_catalog(spark, root), read_table(spark, root, "capture_log"))


def link_stored_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episode_links.link_stored_episodes(_catalog(spark, root), _entries(spark, root))
