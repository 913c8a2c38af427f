"""Jobs around current titles and the schedule: the title index, searches, guides and salvaged captures."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import programme_guide as pg
from reelhouse.operators import title_search as ts
from reelhouse.operators.movie_history import current_titles
from reelhouse.operators.standardize import standardize_episodes, standardize_movies
from reelhouse.plans.publish_jobs import movie_state
from reelhouse.schemas import EPISODE_SOURCE, MOVIE_SOURCE, STANDARD_FIELDS
from reelhouse.sinks import search
from reelhouse.sources import payloads as pl
from reelhouse.sources.responses import classify_responses
from reelhouse.sources.salvage import mended_payloads
from reelhouse.tables import ensure_checkpoint_dir, fresh_lake_root, read_table, read_text_table

SEARCHES = ("lost city", "Detective murder", "rêve", "island letter promise")


def current_title_documents(spark: SparkSession, root: str) -> DataFrame:
    movies = current_titles(movie_state(read_table(spark, root, "movie_pages")))
    return ts.title_documents(movies, read_table(spark, root, "episode_entries"), read_table(spark, root, "genre_list"))


def publish_title_index(documents: DataFrame, outbox_path: str, batch_size: int = 500, sender: Callable | None = None) -> DataFrame:
    """Queue every title's document in bulk bodies under its own id, and deliver them if there is a sender.

    The id names the title, not the listing, so publishing again replaces its document.
    """
    fields = F.struct(*[c for c in documents.columns if c != "doc_id"])
    with_text = documents.select(F.col("last_listed").alias("snapshot_date"), "doc_id", F.to_json(fields, {"ignoreNullFields": "false"}).alias("document"))
    search.bulk_bodies(with_text, batch_size=batch_size, with_ids=True).write.parquet(outbox_path)
    if sender is not None:
        search.deliver(documents.sparkSession.read.parquet(outbox_path), sender)
    return documents


def run_publish_title_index(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    documents = current_title_documents(spark, root).checkpoint()
    return publish_title_index(documents, f"{fresh_lake_root(spark, 'titles')}/outbox")


def run_search_titles(spark: SparkSession, root: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """Answer searches over all current titles from a stored index of their terms."""
    ensure_checkpoint_dir(spark)
    documents = current_title_documents(spark, root).select("doc_id", "title", "overview").checkpoint()
    index_path = f"{fresh_lake_root(spark, 'search')}/index"
    ts.inverted_index(documents).write.parquet(index_path)
    return ts.search_titles(documents, spark.read.parquet(index_path), searches, k)


def run_programme_guide(spark: SparkSession, root: str) -> DataFrame:
    """Every network's guide; listings that can't be placed are stored with the reason."""
    ensure_checkpoint_dir(spark)
    listings = pg.current_listings(read_table(spark, root, "episode_entries")).checkpoint()
    listings.where("reason is not null").write.parquet(f"{fresh_lake_root(spark, 'guide')}/unusable_listings")
    return pg.programme_guide(listings)


def run_missing_episodes(spark: SparkSession, root: str) -> DataFrame:
    return pg.missing_episodes(read_table(spark, root, "episode_entries"))


def salvage_captures(spark: SparkSession, responses: DataFrame, report_path: str) -> DataFrame:
    """Standard records recovered from damaged captures of requests that have no good one.

    The report holds, per damaged capture, how many elements were recovered and whether it is
    the one that counts for its request.
    """
    ensure_checkpoint_dir(spark)
    mended = mended_payloads(classify_responses(responses, keep_body=True))
    mended.drop("payload").write.parquet(report_path)
    best = mended.where("is_best")
    movies, _ = pl.parse_movie_envelopes(best.where(F.col("source") == MOVIE_SOURCE))
    episodes, _ = pl.parse_episode_arrays(best.where(F.col("source") == EPISODE_SOURCE))
    keep = ("snapshot_date", "request", "position")
    records = {MOVIE_SOURCE: standardize_movies(movies, keep=keep), EPISODE_SOURCE: standardize_episodes(episodes, keep=keep)}
    named = [
        rows.withColumn("genres", F.col("genres").cast("array<string>")).select(F.lit(source).alias("source"), *keep, *STANDARD_FIELDS)
        for source, rows in records.items()
    ]
    return named[0].unionByName(named[1])


def run_salvage_damaged_captures(spark: SparkSession, root: str) -> DataFrame:
    return salvage_captures(spark, read_text_table(spark, root, "feed_responses"), f"{fresh_lake_root(spark, 'salvage')}/report")
