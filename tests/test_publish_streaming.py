"""Search publishing, current titles, and streaming jobs against their batch definitions."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from support import assert_same_rows, normalized, oracle_rows

from reelhouse.plans import intake_jobs, publish_jobs
from reelhouse.schemas import CATALOG_COLUMNS
from reelhouse.sinks import search
from reelhouse.sinks.day_versions import read_current
from reelhouse.streaming import jobs as streams
from reelhouse.tables import read_table


def land_in_pieces(source_root: str, table: str, landing: str, pieces: int, order_by: str | None = None, descending=False):
    """Copy a table into `pieces` files named after it, in the given row order."""
    data = pq.read_table(f"{source_root}/{table}.parquet")
    if order_by:
        data = data.sort_by([(order_by, "descending" if descending else "ascending")])
    os.makedirs(landing, exist_ok=True)
    step = -(-data.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = f"{landing}/{table}-{i:03d}.parquet.staged"
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def publish(path: str) -> None:
    os.rename(path, path[: -len(".staged")])


def test_documents_parse_back_to_catalog_rows(spark, odd):
    catalog = read_table(spark, odd, "catalog_history")
    day = publish_jobs.latest_stored_day(catalog)
    docs = search.search_documents(catalog.where(catalog.snapshot_date == day)).collect()
    parsed = [tuple(json.loads(d.document)[c] for c in CATALOG_COLUMNS) for d in docs]
    assert all(list(json.loads(d.document)) == list(CATALOG_COLUMNS) for d in docs)
    want = [tuple(r[c] for c in CATALOG_COLUMNS) for r in catalog.where(catalog.snapshot_date == day).collect()]
    assert normalized(parsed) == normalized(want)
    assert {d["index"] for d in docs} == {"movies_index"}


def test_export_fails_for_missing_day(spark, odd, scratch_dir):
    with pytest.raises(ValueError):
        publish_jobs.export_search_documents(read_table(spark, odd, "catalog_history"), dt.date(1999, 1, 1), scratch_dir)


def test_bulk_batches_respect_the_size_and_keep_every_document(spark, odd, scratch_dir):
    catalog = read_table(spark, odd, "catalog_history").repartition(3)
    day = publish_jobs.latest_stored_day(catalog)
    sent = f"{scratch_dir}/sent"
    bodies = publish_jobs.bulk_index_actions(catalog, day, f"{scratch_dir}/outbox", batch_size=7, sender=search.FolderSender(sent))
    rows = bodies.collect()
    assert all(1 <= r.n_docs <= 7 for r in rows)
    docs = Counter()
    for r in rows:
        lines = r.body.split("\n")
        assert lines[-1] == "" and len(lines) == 2 * r.n_docs + 1
        assert all(line == '{"index":{"_index":"movies_index"}}' for line in lines[0:-1:2])
        docs.update(lines[1:-1:2])
    want = Counter(d.document for d in search.search_documents(catalog.where(catalog.snapshot_date == day)).collect())
    assert docs == want
    assert len(os.listdir(sent)) == len(rows)


def test_bulk_batches_of_five_rows_in_one_partition(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame([(dt.date(2026, 1, 4), f'{{"n": {i}}}') for i in range(5)], "snapshot_date date, document string")
    sizes = sorted(r.n_docs for r in search.bulk_bodies(docs.coalesce(1), batch_size=2).collect())
    assert sizes == [1, 2, 2]


def test_document_ids_are_stable_and_merge_copies(spark, odd):
    first = {(r.snapshot_date, r.document): (r.doc_id, r.copies) for r in publish_jobs.run_search_document_ids(spark, odd).collect()}
    second = {(r.snapshot_date, r.document): (r.doc_id, r.copies) for r in publish_jobs.run_search_document_ids(spark, odd).collect()}
    assert first == second
    assert all(len(doc_id) == 64 for doc_id, _ in first.values())
    assert sum(c for _, c in first.values()) == read_table(spark, odd, "catalog_history").count()
    assert len({doc_id for doc_id, _ in first.values()}) == len(first)


def test_stream_ingest_survives_restarts(spark, odd, scratch_dir):
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    pieces = land_in_pieces(odd, "feed_responses", landing, 4)
    for p in pieces[:2]:
        publish(p)
    streams.stream_ingest_responses(spark, landing, lake, max_files_per_trigger=1)
    for p in pieces[2:]:
        publish(p)
    streams.stream_ingest_responses(spark, landing, lake, max_files_per_trigger=1)
    result = streams.stream_ingest_responses(spark, landing, lake)
    assert_same_rows(result, oracle_rows(odd, "ingest_responses"))


def test_stream_convert_matches_batch_validity(spark, odd, scratch_dir):
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    for p in land_in_pieces(odd, "formatted_lines", landing, 3):
        publish(p)
    result = streams.stream_convert_formatted_lines(spark, landing, lake, max_files_per_trigger=1)
    from reelhouse.sources import formatted as fl

    expected = fl.valid_records(fl.classify_lines(read_table(spark, odd, "formatted_lines"))).collect()
    assert_same_rows(result, [tuple(r) for r in expected])


def test_stream_refresh_equals_batch_refresh(spark, odd, scratch_dir):
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    pieces = land_in_pieces(odd, "feed_responses", landing, 3, order_by="fetched_at")
    publish(pieces[0])
    streams.stream_refresh_catalog(spark, landing, lake)
    for p in pieces[1:]:
        publish(p)
    streams.stream_refresh_catalog(spark, landing, lake, max_files_per_trigger=1)
    streamed = streams.stream_refresh_catalog(spark, landing, lake)
    batch = intake_jobs.run_refresh_catalog(spark, odd)
    assert_same_rows(streamed, [tuple(r) for r in batch.collect()])


def test_stream_export_delivers_each_id_once(spark, odd, scratch_dir):
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    pieces = land_in_pieces(odd, "catalog_history", landing, 3)
    publish(pieces[0])
    streams.stream_export_documents(spark, landing, lake, sender=search.FolderSender(f"{scratch_dir}/sent"))
    for p in pieces[1:]:
        publish(p)
    result = streams.stream_export_documents(spark, landing, lake, max_files_per_trigger=1)
    expected = [(r.snapshot_date, r.doc_id, r.document) for r in publish_jobs.run_search_document_ids(spark, odd).collect()]
    assert_same_rows(result, expected)


def test_stream_capture_counts_match_sql(spark, odd, scratch_dir):
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    pieces = land_in_pieces(odd, "feed_responses", landing, 3, order_by="fetched_at", descending=True)
    for p in pieces[:2]:
        publish(p)
    streams.stream_capture_counts(spark, landing, lake, max_files_per_trigger=1)
    publish(pieces[2])
    result = streams.stream_capture_counts(spark, landing, lake, max_files_per_trigger=1)
    assert_same_rows(result, oracle_rows(odd, "stream_capture_counts"))


def test_stream_refresh_drops_a_day_that_loses_a_feed(spark, scratch_dir):
    # Made-up captures for the test: one movie page and one schedule array for a day,
    # then a later capture of the same movie request whose page has no results.
    import pandas as pd

    day = dt.date(2026, 1, 4)
    movie = json.dumps({"page": 1, "results": [{"id": 7, "title": "A", "popularity": 2.0}], "total_pages": 1})
    schedule = json.dumps([{"id": 9, "airdate": "2026-01-04", "show": {"name": "S"}}])
    empty = json.dumps({"page": 1, "results": [], "total_pages": 1})

    def capture(rid, source, request, hour, body):
        return {
            "response_id": rid, "source": source, "snapshot_date": day, "request": request,
            "fetched_at": pd.Timestamp(2026, 1, 4, hour, tz="UTC"), "status": 200,
            "content_type": "application/json", "body": body,
        }

    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    os.makedirs(landing)
    first = pd.DataFrame([capture(1, "now_playing", "/p1", 1, movie), capture(2, "schedule", "/s", 1, schedule)])
    first.to_parquet(f"{landing}/feed_responses-000.parquet", index=False, coerce_timestamps="us")
    built = streams.stream_refresh_catalog(spark, landing, lake)
    assert sorted(r.id for r in built.collect()) == [7, 9]
    pd.DataFrame([capture(3, "now_playing", "/p1", 2, empty)]).to_parquet(f"{landing}/feed_responses-001.parquet", index=False, coerce_timestamps="us")
    assert streams.stream_refresh_catalog(spark, landing, lake).count() == 0
    assert read_current(spark, f"{lake}/documents", "document string, snapshot_date date", fmt="json").count() == 0
