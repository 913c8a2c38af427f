"""Row-level views of the parsed feed tables: unnested, flattened and standardized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import standardize as st
from reelhouse.tables import read_table


def unnest_movie_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per movie of every captured page, with its position and page key."""
    return st.unnest_movie_results(read_table(spark, root, "movie_pages"))


def standardize_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every captured movie as a standard record, keyed by page_key and position."""
    return st.standardize_movies(st.unnest_movie_results(read_table(spark, root, "movie_pages")))


def flatten_show_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every schedule entry with its show, rating and image leaves as flat columns."""
    return st.flatten_show_fields(read_table(spark, root, "episode_entries"))


def standardize_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every schedule entry as a standard record."""
    return st.standardize_episodes(read_table(spark, root, "episode_entries"))
