"""Incremental jobs with Structured Streaming.

Every job reads a folder of Parquet files as a file stream (new files are picked up once,
tracked in the checkpoint's file log) and runs with `trigger(availableNow=True)`: it
processes everything that has landed since the last run and stops, so a scheduler can
call it as often as it likes and a restart resumes from the checkpoint.

Sinks are written by `foreachBatch`, which may replay a batch after a failure. Every
write below is therefore idempotent for a batch: per-batch outputs go to a partition
named by the batch id and replace it, and merges (raw zone, catalog days, current
titles) are recomputed from stored state, so replaying gives the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import SECONDS_PER_DAY
from reelhouse.plans import intake_jobs as ij
from reelhouse.plans import publish_jobs as pj
from reelhouse.sinks import search
from reelhouse.sinks.snapshots import path_exists, replace_days_parquet
from reelhouse.sources import formatted as fl
from reelhouse.sources import responses as rs
from reelhouse.tables import ensure_checkpoint_dir, spread


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one table landing in `folder`.

    A table is a file or a folder of part files, `<table>.parquet` or `<table>-*.parquet`;
    the schema is taken from the files present, as streams need one up front.
    """
    landed = f"{folder.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _replace_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write one batch's rows into its own partition(s), replacing an earlier attempt."""
    replace_days_parquet(df.withColumn("batch_id", F.lit(batch_id)), path, partition_by=(*extra_partitions, "batch_id"))


# Responses: classify as they land.


def stream_ingest_responses(spark: SparkSession, landing: str, lake_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify every capture once; accepted and rejected rows, with their bodies, go to separate tables."""
    accepted_path, rejected_path = f"{lake_root}/accepted", f"{lake_root}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = rs.classify_responses(spread(batch), keep_body=True).cache()
        _replace_batch(classified.where("accepted"), accepted_path, batch_id)
        _replace_batch(classified.where("NOT accepted"), rejected_path, batch_id)
        classified.unpersist()

    stream = file_stream(spark, landing, "feed_responses", max_files_per_trigger)
    _run(stream, f"{lake_root}/_checkpoints/ingest", handle)
    # A table that never got a row has no files to take a schema from.
    empty = spark.createDataFrame([], stream.schema)
    stored, shown = rs.classify_responses(empty, keep_body=True).schema, rs.classify_responses(empty).columns
    parts = [spark.read.schema(stored).parquet(p).select(shown) for p in (accepted_path, rejected_path) if path_exists(spark, p)]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], stored).select(shown))


# Formatted lines: convert as they land.


def stream_convert_formatted_lines(spark: SparkSession, landing: str, lake_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Convert standardized lines to Parquet per source and day, appending batch by batch."""
    parquet_path, counts_path = f"{lake_root}/parquet", f"{lake_root}/line_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = fl.classify_lines(spread(batch)).cache()
        _replace_batch(fl.valid_records(classified), parquet_path, batch_id, ("source", "snapshot_date"))
        counts = classified.groupBy("source", "snapshot_date", "status").count()
        _replace_batch(counts, counts_path, batch_id)
        classified.unpersist()

    _run(file_stream(spark, landing, "formatted_lines", max_files_per_trigger), f"{lake_root}/_checkpoints/convert", handle)
    if not path_exists(spark, parquet_path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _converted_ddl()))
    return spark.read.parquet(parquet_path).select(*fl.CONVERTED_COLUMNS)


def _converted_ddl():
    return [
        ("source", "string"),
        ("snapshot_date", "date"),
        ("title", "string"),
        ("release_date", "string"),
        ("overview", "string"),
        ("popularity", "double"),
        ("vote_average", "double"),
        ("vote_count", "bigint"),
        ("image", "string"),
        ("language", "string"),
        ("genres", "array<string>"),
        ("id", "bigint"),
    ]


# Catalog refresh: rebuild the days touched by each batch.


def refresh_touched_days(spark: SparkSession, batch: DataFrame, batch_id: int, lake_root: str) -> None:
    """Fold one batch of captures into the lake and rebuild the days it touches.

    The raw zone keeps, per (source, day, request), the latest accepted capture seen so
    far; the batch's candidates are merged with the stored rows of the touched days and
    those (source, day) partitions are replaced. The touched days are then rebuilt from
    the whole raw zone of those days, never from the batch alone.
    """
    ensure_checkpoint_dir(spark)
    batch = spread(batch)
    classified = rs.classify_responses(batch, keep_body=True).cache()
    rejects = batch.join(classified.where("NOT accepted").select("response_id", "reason"), "response_id")
    _replace_batch(rejects, f"{lake_root}/rejects/responses", batch_id)
    touched = sorted(r.snapshot_date for r in classified.select("snapshot_date").distinct().collect())
    raw_root = f"{lake_root}/raw"
    fresh = classified.where("accepted").select(
        "source", "snapshot_date", "request", "response_id", "fetched_at", F.regexp_replace("body", "[\r\n]", "").alias("payload")
    )
    if path_exists(spark, raw_root):
        stored = rs.read_raw_zone(spark, raw_root, days=touched)
        candidates = stored.unionByName(fresh)
    else:
        candidates = fresh
    winners = candidates.groupBy("source", "snapshot_date", "request").agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    )
    kept = candidates.join(winners, ["source", "snapshot_date", "request", "response_id"], "left_semi")
    kept = kept.dropDuplicates(["response_id"]).checkpoint(eager=True)
    if not kept.isEmpty():
        replace_days_parquet(kept, raw_root, partition_by=("source", "snapshot_date"))
    classified.unpersist()
    if not path_exists(spark, raw_root):
        return
    raw = rs.read_raw_zone(spark, raw_root, days=touched)
    ij.rebuild_days(spark, raw, lake_root, touched)


def stream_refresh_catalog(spark: SparkSession, landing: str, lake_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored catalog current as captures land; returns the stored catalog."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_touched_days(spark, batch, batch_id, lake_root)

    _run(file_stream(spark, landing, "feed_responses", max_files_per_trigger), f"{lake_root}/_checkpoints/refresh", handle)
    return ij.read_built_catalog(spark, lake_root)


# Search documents: publish each stored day as it lands.


def stream_export_documents(
    spark: SparkSession, landing: str, lake_root: str, sender=None, batch_size: int = 500, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliver documents with stable ids for every catalog row that lands.

    A replayed batch redelivers the same ids, which overwrite instead of adding copies.
    The delivered documents are kept per batch; the index holds their distinct ids.
    """
    delivered = f"{lake_root}/delivered"

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = search.documents_with_ids(batch).select("snapshot_date", "doc_id", "document").cache()
        _replace_batch(docs, delivered, batch_id)
        bodies = search.bulk_bodies(docs, batch_size=batch_size, with_ids=True)
        _replace_batch(bodies, f"{lake_root}/outbox", batch_id)
        if sender is not None:
            search.deliver(spark.read.parquet(f"{lake_root}/outbox").where(F.col("batch_id") == batch_id), sender)
        docs.unpersist()

    _run(file_stream(spark, landing, "catalog_history", max_files_per_trigger), f"{lake_root}/_checkpoints/export", handle)
    return spark.read.parquet(delivered).select("snapshot_date", "doc_id", "document").distinct()


# Current titles: merge pages as they land.


def stream_upsert_current_titles(spark: SparkSession, landing: str, lake_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every landed batch of pages into the current-title table."""
    table = f"{lake_root}/current_titles"

    def handle(batch: DataFrame, batch_id: int) -> None:
        pj.merge_into_current_table(spark, table, pj.movie_state(batch))

    _run(file_stream(spark, landing, "movie_pages", max_files_per_trigger), f"{lake_root}/_checkpoints/current", handle)
    return pj.read_current_table(spark, table)


# Capture counts in daily windows of arrival time.


def capture_windows(responses: DataFrame) -> DataFrame:
    """Captures per source and UTC arrival day: all, accepted, and backfills.

    A backfill is a capture whose snapshot day is more than one day before the day it
    arrived. There is no watermark: a capture arriving days late still updates its window.
    The state is one row per source and day.
    """
    arrival_day = F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY)
    marked = rs.with_reason(responses).select(
        "source",
        "fetched_at",
        F.col("_reason").isNull().alias("accepted"),
        (F.unix_date("snapshot_date") < arrival_day - 1).alias("backfill"),
    )
    counted = marked.groupBy("source", F.window("fetched_at", "1 day").alias("w")).agg(
        F.count("*").alias("n_captures"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if("backfill").alias("n_backfill"),
    )
    return counted.select(
        "source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_captures", "n_accepted", "n_backfill"
    )


def stream_capture_counts(spark: SparkSession, landing: str, lake_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-source daily arrival counts; each batch stores the complete result."""
    out = f"{lake_root}/capture_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    counts = capture_windows(file_stream(spark, landing, "feed_responses", max_files_per_trigger))
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{lake_root}/_checkpoints/capture_counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


# Entry points over a folder where the input tables land.


def run_stream_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.tables import fresh_lake_root

    return stream_ingest_responses(spark, root, fresh_lake_root(spark, "stream-ingest"))


def run_stream_convert_formatted_lines(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.tables import fresh_lake_root

    return stream_convert_formatted_lines(spark, root, fresh_lake_root(spark, "stream-convert"))


def run_stream_refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.tables import fresh_lake_root

    return stream_refresh_catalog(spark, root, fresh_lake_root(spark, "stream-refresh"))


def run_stream_export_documents(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.tables import fresh_lake_root

    return stream_export_documents(spark, root, fresh_lake_root(spark, "stream-export"))


def run_stream_upsert_current_titles(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.tables import fresh_lake_root

    return stream_upsert_current_titles(spark, root, fresh_lake_root(spark, "stream-current"))


def run_stream_capture_counts(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.tables import fresh_lake_root

    return stream_capture_counts(spark, root, fresh_lake_root(spark, "stream-counts"))
