"""Standardizing and combining the feeds, checked against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows

from reelhouse.plans import catalog_jobs


def test_combine_has_no_exchange(spark, sf001):
    from reelhouse.operators.combine import stack_catalog
    from reelhouse.operators.standardize import standardize_episodes, standardize_movies, unnest_movie_results
    from reelhouse.tables import read_table

    movies = standardize_movies(unnest_movie_results(read_table(spark, sf001, "movie_pages")), keep=("snapshot_date",))
    episodes = standardize_episodes(read_table(spark, sf001, "episode_entries"))
    plan = stack_catalog(movies, episodes)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_combine_fails_for_missing_feed_and_writes_nothing(spark, odd, scratch_dir):
    from reelhouse.sinks.snapshots import path_exists
    from reelhouse.tables import read_table

    pages, entries = read_table(spark, odd, "movie_pages"), read_table(spark, odd, "episode_entries")
    with pytest.raises(ValueError):
        catalog_jobs.combine_catalog(spark, pages, entries, dt.date(1999, 1, 3), f"{scratch_dir}/catalog")
    assert not path_exists(spark, f"{scratch_dir}/catalog")


def test_replace_day_leaves_other_days(spark, odd, scratch_dir):
    from reelhouse.sinks.snapshots import replace_days_parquet
    from reelhouse.tables import read_table

    path = f"{scratch_dir}/catalog"
    history = read_table(spark, odd, "catalog_history")
    replace_days_parquet(history, path)
    pages, entries = read_table(spark, odd, "movie_pages"), read_table(spark, odd, "episode_entries")
    day = dt.date(2026, 1, 4)
    first = catalog_jobs.replace_catalog_day(spark, pages, entries, day, path).collect()
    second = catalog_jobs.replace_catalog_day(spark, pages, entries, day, path).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    others = [r for r in first if r.snapshot_date != day]
    assert sorted(map(repr, others)) == sorted(map(repr, history.where(history.snapshot_date != day).collect()))


def test_reading_one_stored_day_prunes_partitions(spark, odd, scratch_dir):
    from reelhouse.schemas import STORED_CATALOG_DDL
    from reelhouse.sinks.snapshots import read_days, replace_days_parquet
    from reelhouse.tables import read_table

    path = f"{scratch_dir}/catalog"
    replace_days_parquet(read_table(spark, odd, "catalog_history"), path)
    day = dt.date(2026, 1, 4)
    plan = read_days(spark, path, STORED_CATALOG_DDL, [day])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2026-01-04" in plan


def test_day_filter_reaches_the_table_scans(spark, sf001):
    from reelhouse.tables import read_table

    pages = read_table(spark, sf001, "movie_pages")
    entries = read_table(spark, sf001, "episode_entries")
    day = dt.date(2026, 1, 4)
    one = catalog_jobs.build_catalog(pages.where(pages.snapshot_date == day), entries.where(entries.snapshot_date == day))
    scans = [line for line in one._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert len(scans) == 2 and all("EqualTo(snapshot_date,2026-01-04)" in s for s in scans)


def test_formatted_lines_carry_all_ten_keys(spark, odd, scratch_dir):
    import json

    from reelhouse.schemas import STANDARD_FIELDS
    from reelhouse.tables import read_table

    entries = read_table(spark, odd, "episode_entries")
    day = entries.agg({"snapshot_date": "max"}).first()[0]
    path = f"{scratch_dir}/formatted"
    back = catalog_jobs.write_formatted_json(spark, entries, day, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == back.count() == entries.where(entries.snapshot_date == day).count()
    for line in lines:
        assert set(json.loads(line)) == set(STANDARD_FIELDS)
    assert any(json.loads(line)["vote_count"] is None for line in lines)


def test_standardizing_again_replaces_records_of_a_day_without_results(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    from reelhouse.tables import read_table

    pages, entries = read_table(spark, odd, "movie_pages"), read_table(spark, odd, "episode_entries")
    day = catalog_jobs.latest_day_with_both_feeds(pages, entries)
    before = catalog_jobs.standardize_feeds(spark, pages, entries, day, scratch_dir).count()
    n_episodes = entries.where(F.col("snapshot_date") == F.lit(day)).count()
    assert before > n_episodes
    emptied = pages.withColumn("results", F.slice("results", 1, 0))
    assert catalog_jobs.standardize_feeds(spark, emptied, entries, day, scratch_dir).count() == n_episodes
