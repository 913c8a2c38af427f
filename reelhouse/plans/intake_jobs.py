"""Jobs from captured responses to stored zones, the catalog and its search documents.

Zone layout below a lake root:

    classified                   every capture with its body, accepted flag and reason
    capture_counts               accepted and rejected captures per source and day
    rejects/responses            rejected captures with their reason
    rejects/payloads             rejected envelopes, arrays and elements
    raw/                         kept payloads, by source and snapshot_date
    formatted/<source>/          standard records as JSON Lines, by snapshot_date
    parquet/<source>/            standard records as Parquet, by snapshot_date
    catalog/                     catalog rows, by snapshot_date
    documents/                   search documents, by snapshot_date
    day_coverage                 per day, which feeds are present; days missing one are skipped

Each stage writes its zone and the next stage reads it back, so a failure restarts from
the last stored zone and no lineage grows across stages. All zones but `classified` and `raw`
keep versions of their days (see `sinks/day_versions`): a refresh replaces every day that it
was asked for, also with nothing. Read them with `read_current`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.combine import stack_catalog
from reelhouse.operators.standardize import standardize_episodes, standardize_movies
from reelhouse.schemas import EPISODE_SOURCE, MOVIE_SOURCE, STORED_CATALOG_DDL
from reelhouse.sinks.day_versions import read_current, store_days
from reelhouse.sinks.search import search_documents
from reelhouse.sinks.snapshots import path_exists, read_days, replace_days_parquet
from reelhouse.sources import formatted as fl
from reelhouse.sources import payloads as pl
from reelhouse.sources import responses as rs
from reelhouse.tables import fresh_lake_root, read_text_table


CONVERTED_DDL = (
    "title string, release_date string, overview string, popularity double, vote_average double, vote_count bigint, "
    "image string, language string, genres array<string>, id bigint, source string, snapshot_date date"
)
COVERAGE_DDL = "snapshot_date date, has_movies boolean, has_episodes boolean"


def zone(lake_root: str, *parts: str) -> str:
    return "/".join([lake_root.rstrip("/"), *parts])


def _days_of(df: DataFrame) -> list[dt.date]:
    """The snapshot days of a table, bounded by the calendar."""
    return sorted(r.snapshot_date for r in df.select("snapshot_date").distinct().collect())


def ingest_responses(
    spark: SparkSession, responses: DataFrame, lake_root: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Classify every capture; store the classification, the rejects with their body and
    reason, and per-day counts. Bodies are checked once: the classification is stored
    first and the other two tables are derived from it. `days` are the days whose rejects and
    counts are replaced, by default those that have captures."""
    checked = rs.with_reason(responses)
    classified_path = zone(lake_root, "classified")
    checked.select(
        "response_id", "source", "snapshot_date", "request", "fetched_at", "status", "content_type", "body",
        F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"),
    ).write.mode("overwrite").parquet(classified_path)
    stored = spark.read.parquet(classified_path)
    days = _days_of(stored) if days is None else days
    store_days(stored.where(~F.col("accepted")).drop("accepted"), zone(lake_root, "rejects", "responses"), days)
    store_days(rs.capture_counts(stored), zone(lake_root, "capture_counts"), days)
    return stored.select("response_id", "source", "snapshot_date", "request", "fetched_at", "accepted", "reason")


def parse_raw_zone(raw: DataFrame, keep: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw movie rows, raw episode rows and the rejects of both parsers."""
    movies, movie_rejects = pl.parse_movie_envelopes(raw.where(F.col("source") == MOVIE_SOURCE), keep)
    episodes, episode_rejects = pl.parse_episode_arrays(raw.where(F.col("source") == EPISODE_SOURCE), keep)
    return movies, episodes, movie_rejects.unionByName(episode_rejects)


def convert_formatted(spark: SparkSession, lines: DataFrame, parquet_root: str) -> tuple[DataFrame, dict]:
    """Convert standardized JSON lines to Parquet per source, partitioned by day.

    Corrupt lines are dropped and counted; blank lines are ignored. Only the days present
    among the valid rows are replaced, so a day with no valid line keeps its earlier
    Parquet. Returns the valid rows written and the line counts by status.
    """
    from pyspark.sql import Observation

    classified = fl.classify_lines(lines)
    if fl.valid_records(classified).isEmpty():
        counts = classified.groupBy("status").count().collect()
        return fl.valid_records(classified), {r.status: r["count"] for r in counts}
    # The first action on an observed plan fills the observation; that must be the write.
    observation = Observation("formatted_lines")
    classified = classified.observe(
        observation,
        F.count_if(F.col("status") == fl.VALID).alias("valid"),
        F.count_if(F.col("status") == fl.CORRUPT).alias("corrupt"),
        F.count_if(F.col("status") == fl.BLANK).alias("blank"),
    )
    valid = fl.valid_records(classified)
    replace_days_parquet(valid, parquet_root, partition_by=("source", "snapshot_date"))
    return valid, dict(observation.get)


def build_days_from_raw(
    spark: SparkSession, movies: DataFrame, episodes: DataFrame, lake_root: str, days: Iterable[dt.date]
) -> tuple[list[dt.date], DataFrame]:
    """Standardize, format, convert and combine those of `days` that have both feeds.

    The other days are left without records, coverage aside. Returns the built days and the
    stored catalog rows of those days.
    """
    with_movies, with_episodes = set(_days_of(movies)), set(_days_of(episodes))
    coverage = [(day, day in with_movies, day in with_episodes) for day in sorted(set(days))]
    store_days(spark.createDataFrame(coverage, COVERAGE_DDL), zone(lake_root, "day_coverage"), days)
    built = [day for day, has_movies, has_episodes in coverage if has_movies and has_episodes]
    in_built = F.col("snapshot_date").isin(built)

    records = {
        MOVIE_SOURCE: standardize_movies(movies.where(in_built), keep=("snapshot_date",)),
        EPISODE_SOURCE: standardize_episodes(episodes.where(in_built)),
    }
    converted = {}
    for source, standard in records.items():
        formatted, parquet = zone(lake_root, "formatted", source), zone(lake_root, "parquet", source)
        store_days(standard, formatted, days, fmt="json")
        text = read_current(spark, formatted, "value string, snapshot_date date", built, fmt="text")
        lines = text.select(F.lit(source).alias("source"), "snapshot_date", F.col("value").alias("line"))
        store_days(fl.valid_records(fl.classify_lines(lines)), parquet, days)
        converted[source] = read_current(spark, parquet, CONVERTED_DDL, built)
    store_days(stack_catalog(converted[MOVIE_SOURCE], converted[EPISODE_SOURCE]), zone(lake_root, "catalog"), days)
    stored = read_current(spark, zone(lake_root, "catalog"), STORED_CATALOG_DDL, built)
    store_days(search_documents(stored), zone(lake_root, "documents"), days, fmt="json")
    return built, stored


def refresh_catalog(
    spark: SparkSession, responses: DataFrame, lake_root: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """From captured responses to the stored catalog and documents of every day with both feeds.

    `days` limits the run to some snapshot days; by default every day is rebuilt that has captures
    now or payloads from earlier. The date never comes from the clock.
    """
    if days is not None:
        responses = responses.where(F.col("snapshot_date").isin(list(days)))
    ingest_responses(spark, responses, lake_root, days)
    with_bodies = spark.read.parquet(zone(lake_root, "classified"))
    raw = rs.land_raw_snapshots(spark, with_bodies, zone(lake_root, "raw"))
    if days is None:
        days = {*_days_of(with_bodies), *_days_of(raw)}
    return rebuild_days(spark, raw.where(F.col("snapshot_date").isin(list(days))), lake_root, days)


def rebuild_days(spark: SparkSession, raw: DataFrame, lake_root: str, days: Iterable[dt.date]) -> DataFrame:
    """Replace everything stored about `days` by what their raw payloads give; returns the catalog rows."""
    movies, episodes, rejects = parse_raw_zone(raw, keep=True)
    store_days(rejects, zone(lake_root, "rejects", "payloads"), days)
    _, stored = build_days_from_raw(spark, movies, episodes, lake_root, days)
    return stored


# Entry points over a folder of input tables.


def run_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    return ingest_responses(spark, read_text_table(spark, root, "feed_responses"), fresh_lake_root(spark, "ingest"))


def run_land_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    classified = rs.classify_responses(read_text_table(spark, root, "feed_responses"), keep_body=True)
    return rs.land_raw_snapshots(spark, classified, zone(fresh_lake_root(spark, "land"), "raw"))


def _kept_payloads(spark: SparkSession, root: str) -> DataFrame:
    classified = rs.classify_responses(read_text_table(spark, root, "feed_responses"), keep_body=True)
    return rs.latest_accepted_payloads(classified)


def run_parse_movie_envelopes(spark: SparkSession, root: str) -> DataFrame:
    payloads = _kept_payloads(spark, root).where(F.col("source") == MOVIE_SOURCE)
    movies, rejects = pl.parse_movie_envelopes(payloads, keep=True)
    rejects.write.mode("overwrite").parquet(zone(fresh_lake_root(spark, "parse-movies"), "rejects"))
    return movies


def run_parse_episode_arrays(spark: SparkSession, root: str) -> DataFrame:
    payloads = _kept_payloads(spark, root).where(F.col("source") == EPISODE_SOURCE)
    episodes, rejects = pl.parse_episode_arrays(payloads, keep=True)
    rejects.write.mode("overwrite").parquet(zone(fresh_lake_root(spark, "parse-episodes"), "rejects"))
    return episodes


def run_response_capture_stats(spark: SparkSession, root: str) -> DataFrame:
    return rs.capture_stats(read_text_table(spark, root, "feed_responses"))


def run_convert_formatted_to_parquet(
    spark: SparkSession, root: str, source: str = MOVIE_SOURCE, day: dt.date | None = None
) -> DataFrame:
    """Convert one feed's lines of one day (by default its latest day) and read them back."""
    lines = read_text_table(spark, root, "formatted_lines").where(F.col("source") == source)
    if day is None:
        day = lines.agg(F.max("snapshot_date")).first()[0]
    lines = lines.where(F.col("snapshot_date") == F.lit(day))
    lake_root = fresh_lake_root(spark, "convert")
    parquet_root = zone(lake_root, "parquet")
    valid, counts = convert_formatted(spark, lines, parquet_root)
    line_counts = spark.createDataFrame([(source, day, *c) for c in counts.items()], "source string, snapshot_date date, status string, n_lines long")
    line_counts.write.parquet(zone(lake_root, "line_counts"))
    if not path_exists(spark, parquet_root):
        return valid.select(*fl.CONVERTED_COLUMNS)
    stored = read_days(spark, parquet_root, CONVERTED_DDL, [day]).where(F.col("source") == source)
    return stored.select(*fl.CONVERTED_COLUMNS)


def run_quarantine_corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    return fl.corrupt_lines(fl.classify_lines(read_text_table(spark, root, "formatted_lines")))


def run_infer_formatted_schema(spark: SparkSession, root: str) -> DataFrame:
    return fl.inferred_types(read_text_table(spark, root, "formatted_lines"), ("source",))


def run_schema_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per source, day and key, the type the day's lines carry, and whether it varies by day."""
    per_day = fl.inferred_types(read_text_table(spark, root, "formatted_lines"), ("source", "snapshot_date"))
    kinds = per_day.groupBy("source", "field").agg(F.count_distinct("data_type").alias("n_types"))
    return per_day.join(kinds, ["source", "field"]).select(
        "source", "snapshot_date", "field", "data_type", (F.col("n_types") > 1).alias("drifts")
    )


def run_refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    return refresh_catalog(spark, read_text_table(spark, root, "feed_responses"), fresh_lake_root(spark, "refresh"))


def skipped_days(spark: SparkSession, lake_root: str) -> DataFrame:
    """Days that were not built because one feed had no rows."""
    coverage = read_current(spark, zone(lake_root, "day_coverage"), COVERAGE_DDL)
    return coverage.where(~(F.col("has_movies") & F.col("has_episodes")))


def read_built_catalog(spark: SparkSession, lake_root: str) -> DataFrame:
    """The stored catalog of every day that had both feeds when it was last built."""
    return read_current(spark, zone(lake_root, "catalog"), STORED_CATALOG_DDL)


def rejects_by_reason(classified: DataFrame, payload_rejects: DataFrame) -> DataFrame:
    """Rejected captures, envelopes and elements counted per feed, day, level and reason."""
    captures = classified.where(~F.col("accepted")).select(
        "source", "snapshot_date", F.lit("capture").alias("level"), "reason"
    )
    payloads = payload_rejects.select(
        "source",
        "snapshot_date",
        F.when(F.col("position").isNull(), F.lit("payload")).otherwise(F.lit("element")).alias("level"),
        "reason",
    )
    return captures.unionByName(payloads).groupBy("source", "snapshot_date", "level", "reason").agg(
        F.count("*").alias("n_rejected")
    )


def run_rejects_by_reason_per_day(spark: SparkSession, root: str) -> DataFrame:
    """What kind of damage each feed day carries, before the day is rebuilt."""
    classified = rs.classify_responses(read_text_table(spark, root, "feed_responses"), keep_body=True).persist()
    _, _, payload_rejects = parse_raw_zone(rs.latest_accepted_payloads(classified), keep=True)
    return rejects_by_reason(classified, payload_rejects)
