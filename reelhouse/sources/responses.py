"""Captured feed responses: accept or reject each capture, and land accepted payloads.

A capture is accepted when its status is exactly 200 and its body, trimmed, is one
complete JSON object or array with nothing after it. Repeated keys are allowed; the last
value counts. Everything is decided by native expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import day_start_seconds
from reelhouse.functions.json_checks import is_blank, is_single_document, with_parsed
from reelhouse.sinks.snapshots import read_days, replace_days_parquet

# Reject reasons, in the order they are tested.
NO_STATUS, BAD_STATUS, EMPTY_BODY, BAD_JSON = "no_status", "bad_status", "empty_body", "bad_json"

RAW_ZONE_DDL = "request string, response_id bigint, fetched_at timestamp, payload string, source string, snapshot_date date"


def reject_reason(status: Column, body: Column, document_ok: Column | None = None) -> Column:
    """The first reason that rejects a capture, or null for an accepted one.

    `document_ok` may carry an already computed strict-JSON verdict for the body.
    """
    well_formed = is_single_document(body) if document_ok is None else document_ok
    return (
        F.when(status.isNull(), F.lit(NO_STATUS))
        .when(status != 200, F.lit(BAD_STATUS))
        .when(is_blank(body), F.lit(EMPTY_BODY))
        .when(~well_formed, F.lit(BAD_JSON))
    )


def with_reason(responses: DataFrame) -> DataFrame:
    """Captures with their reject reason, the body parsed once per row."""
    checked = with_parsed(responses, "_document_ok", is_single_document(F.col("body")))
    return checked.withColumn("_reason", reject_reason(F.col("status"), F.col("body"), F.col("_document_ok")))


def classify_responses(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per capture with `accepted` and `reason`; every capture is kept."""
    reason = F.col("_reason")
    body = [F.col("body")] if keep_body else []
    return with_reason(responses).select(
        "response_id",
        "source",
        "snapshot_date",
        "request",
        "fetched_at",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        *body,
    )


def capture_counts(classified: DataFrame) -> DataFrame:
    """Accepted and rejected captures per source and day."""
    return classified.groupBy("source", "snapshot_date").agg(
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
    )


def latest_accepted_payloads(classified: DataFrame) -> DataFrame:
    """The payload kept per (source, snapshot_date, request).

    Among accepted captures of a request it is the latest fetched_at, then the larger
    response_id. Line breaks are removed so each payload is one line; nothing else in the
    text changes. The winner is found on (fetched_at, response_id) alone, a fixed-width
    hash aggregate, and the bodies are joined back once.
    """
    accepted = classified.where("accepted")
    winners = accepted.groupBy("source", "snapshot_date", "request").agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    )
    kept = accepted.join(winners.select("response_id"), "response_id", "left_semi")
    return kept.select(
        "source",
        "snapshot_date",
        "request",
        "response_id",
        "fetched_at",
        F.regexp_replace("body", "[\r\n]", "").alias("payload"),
    )


def land_raw_snapshots(spark: SparkSession, classified: DataFrame, raw_root: str) -> DataFrame:
    """Store the kept payloads as a raw zone partitioned by source and day.

    Only days with an accepted capture are written, so a day whose captures were all
    rejected keeps what an earlier run stored. Returns the stored rows of those days.
    """
    payloads = latest_accepted_payloads(classified)
    replace_days_parquet(payloads, raw_root, partition_by=("source", "snapshot_date"))
    return read_raw_zone(spark, raw_root)


def read_raw_zone(spark: SparkSession, raw_root: str, source: str | None = None, days=None) -> DataFrame:
    raw = read_days(spark, raw_root, RAW_ZONE_DDL, days)
    if source is not None:
        raw = raw.where(F.col("source") == source)
    return raw.select("source", "snapshot_date", "request", "response_id", "fetched_at", "payload")


def capture_stats(responses: DataFrame) -> DataFrame:
    """The capture log summarized per source and day.

    Attempts, distinct requests, accepted and rejected captures, requests captured more
    than once, captures fetched on or after the UTC midnight that ends the snapshot day,
    and body bytes (UTF-8). Two aggregations: per request, then per day.
    """
    classified = with_reason(responses).select(
        "source",
        "snapshot_date",
        "request",
        F.col("_reason").isNull().alias("accepted"),
        (F.unix_seconds("fetched_at") >= day_start_seconds(F.date_add("snapshot_date", 1))).alias("late"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("bytes"),
    )
    per_request = classified.groupBy("source", "snapshot_date", "request").agg(
        F.count("*").alias("n"),
        F.count_if("accepted").alias("acc"),
        F.count_if("late").alias("late"),
        F.sum("bytes").alias("bytes"),
    )
    return per_request.groupBy("source", "snapshot_date").agg(
        F.sum("n").alias("n_captures"),
        F.count("request").alias("n_requests"),
        F.sum("acc").alias("n_accepted"),
        (F.sum("n") - F.sum("acc")).alias("n_rejected"),
        F.count_if(F.col("n") > 1).alias("n_retried"),
        F.sum("late").alias("n_late"),
        F.sum("bytes").alias("body_bytes"),
    )
