"""Reports and intake views checked against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, oracle_rows

from reelhouse.operators.episode_links import link_stored_episodes
from reelhouse.plans import intake_jobs

REPORTS = [
    "genre_counts_per_day",
    "language_mix_per_day",
    "catalog_quality_report",
    "release_calendar",
    "dedupe_catalog_rows",
    "catalog_day_diff",
    "title_search_terms",
    "show_episode_counts",
    "show_profile_latest",
    "premiere_episodes",
    "network_schedule_load",
    "airdate_lateness",
    "episode_rating_changes",
    "movie_page_completeness",
    "raw_field_profile",
    "genre_facets_named",
    "genre_cooccurrence",
    "movie_run_lengths",
    "popularity_trend",
    "top_movies_per_day",
    "new_titles_per_day",
    "dropped_titles_per_day",
    "title_version_history",
    "cross_feed_id_collisions",
    "overview_length_stats",
    "snapshot_coverage_gaps",
    "genre_names_per_day",
    "comparable_popularity",
    "fill_missing_details",
    "catalog_freshness",
    "link_stored_episodes",
]

INTAKE = {
    "ingest_responses": intake_jobs.run_ingest_responses,
    "land_raw_snapshots": intake_jobs.run_land_raw_snapshots,
    "response_capture_stats": intake_jobs.run_response_capture_stats,
}


@pytest.mark.parametrize("name", sorted(INTAKE))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_intake_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same_rows(INTAKE[name](spark, root), oracle_rows(root, name))


def test_details_tell_shows_of_one_title_apart(spark):
    """Titles, images and ids are made up."""
    day = dt.date(2026, 1, 4)
    shows = [
        (1, "Harbour", "English", ["Drama"], "a.jpg"), (1, "Harbour", "English", ["Drama", "Crime"], None), (1, "Old Harbour", None, [], ""),
        (2, "Harbour", "French", ["Drama"], "b.jpg"), (3, "Harbour", None, None, None), (None, "Harbour", "English", ["Drama"], "a.jpg"),
        (4, "Quay", "English", [], "q.jpg"), (5, "", "English", [], None),
    ]
    entries = spark.createDataFrame(
        [(i, day, "", "", (show_id, name, "", 0, language, genres, (None,), (image, None))) for i, (show_id, name, language, genres, image) in enumerate(shows)] * 2,
        "id long, snapshot_date date, airdate string, summary string, show struct<id: long, name: string, summary: string, weight: long, "
        "language: string, genres: array<string>, rating: struct<average: double>, image: struct<original: string, medium: string>>",
    )
    cases = [
        ("Harbour", None, None, None, 3, None),
        ("Harbour", "a.jpg", ["Drama"], "English", 2, None),  # show 1, and show 3, of which nothing is known
        ("Harbour", "c.jpg", None, None, 1, 3),
        ("Harbour", "", ["Crime", "Drama"], "", 1, 3),  # in another order
        ("Old Harbour", "a.jpg", [], "English", 1, 1),
        ("harbour", None, None, None, 0, None),
        ("Quay", None, ["Drama"], "English", 1, 4),
        ("", None, None, None, 0, None),
        (None, None, None, None, 0, None),
    ]
    rows = [(day, i, *case[:4], None) for i, case in enumerate(cases)] * 2 + [(day, 99, "Harbour", None, None, None, "en")]
    catalog = spark.createDataFrame(
        rows, "snapshot_date date, id long, title string, image string, genres array<string>, original_language string, language string"
    ).selectExpr("*", *[f"cast(null as double) as {c}" for c in ("vote_average", "vote_count", "vote_average_tv", "vote_count_tv")])
    expected = [(day, i, case[0], *case[4:]) for i, case in enumerate(cases)] * 2
    assert_same_rows(link_stored_episodes(catalog, entries), expected)
