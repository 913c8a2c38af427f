"""The title index, searches, guides, gaps and salvaged captures; captures and listings are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows

from reelhouse.operators import programme_guide as pg
from reelhouse.operators import title_search as ts
from reelhouse.plans import title_jobs
from reelhouse.schemas import MOVIE_SOURCE
from reelhouse.sinks.search import FolderSender
from reelhouse.sources.salvage import intact_elements

JOBS = {
    "publish_title_index": title_jobs.run_publish_title_index,
    "search_titles": title_jobs.run_search_titles,
    "programme_guide": title_jobs.run_programme_guide,
    "missing_episodes": title_jobs.run_missing_episodes,
}


def test_publishing_twice_leaves_the_same_documents(spark, odd, scratch_dir):
    documents = title_jobs.current_title_documents(spark, odd).checkpoint()
    indexed = {}
    for attempt in ("first", "second"):
        sent = f"{scratch_dir}/{attempt}"
        title_jobs.publish_title_index(documents, f"{scratch_dir}/outbox-{attempt}", batch_size=50, sender=FolderSender(sent))
        for name in os.listdir(sent):
            with open(f"{sent}/{name}", encoding="utf-8") as body:
                lines = body.read().splitlines()
            assert len(lines) <= 100
            for action, document in zip(lines[::2], lines[1::2]):
                indexed[json.loads(action)["index"]["_id"]] = json.loads(document)
        assert set(indexed) == {r.doc_id for r in documents.collect()}
    assert all(key == f"{document['kind']}:{document['id']}" for key, document in indexed.items())


def test_ties_at_the_cut_are_kept(spark):
    rows = [(f"movie:{i}", "Night road", None) for i in range(5)] + [("show:1", "Night-ROAD night", ""), ("show:2", None, None)]
    documents = spark.createDataFrame(rows, "doc_id string, title string, overview string")
    found = ts.search_titles(documents, ts.inverted_index(documents), ["night", "absent", "?"], k=2).collect()
    assert sorted((r.doc_id, r.rank) for r in found) == [*((f"movie:{i}", 2) for i in range(5)), ("show:1", 1)]


LISTING = "id long, snapshot_date date, airstamp string, runtime long, season long, number long, show struct<id: long, name: string, network: struct<id: long>>"


def _listing(id, airstamp, runtime=30, day=4, number=None, network=1):
    return (id, dt.date(2026, 1, day), airstamp, runtime, 1, number, (7, "S", (network,)))


def test_guide_of_back_to_back_repeated_and_moved_programmes(spark):
    rows = [
        _listing(1, "2026-01-04T20:00:00+00:00"), _listing(1, "2026-01-04T20:00:00+00:00"), _listing(2, "2026-01-04T21:30:00+01:00"),
        _listing(3, "2026-01-04T20:15:00+00:00"), _listing(4, "2026-01-04T20:00:00+00:00", network=2), _listing(5, "2026-02-30T20:00:00+00:00"),
        _listing(6, "2026-01-04T20:00:00+00:00"), _listing(6, None, day=11), _listing(7, "2026-01-04T20:00:00+00:00", runtime=0), _listing(8, "2026-01-04 20:00"),
    ]
    listings = pg.current_listings(spark.createDataFrame(rows, LISTING))
    assert {r.id: r.reason for r in listings.where("reason is not null").collect()} == {5: "bad_airstamp", 6: "bad_airstamp", 7: "no_runtime", 8: "bad_airstamp"}
    found = {r.id: (r.next_start and r.next_start.minute, r.clashes) for r in pg.programme_guide(listings).collect()}
    assert found == {1: (15, 1), 2: (None, 1), 3: (30, 2), 4: (None, 0)}


def test_guide_of_programmes_that_share_starts_or_lack_a_name_or_network(spark):
    at = "2026-01-04T{}:00+00:00".format
    rows = [
        _listing(1, at("20:00"), runtime=90), _listing(2, at("20:00"), runtime=90), _listing(3, at("20:10"), runtime=10), _listing(4, at("20:30"), runtime=10),
        _listing(5, at("22:00"), runtime=1)[:-1] + ((7, None, (1,)),), _listing(6, at("22:00"), network=None), _listing(7, at("21:00"), network=2), _listing(None, at("23:00")),
    ]
    listings = pg.current_listings(spark.createDataFrame(rows, LISTING))
    guide = pg.programme_guide(listings).withColumn("next_start", F.date_format("next_start", "HH:mm"))
    found = {r.id: (r.show_name, r.next_start, r.clashes) for r in guide.collect()}
    assert found == {
        1: ("S", "20:10", 3), 2: ("S", "20:10", 3), 3: ("S", "20:30", 2), 4: ("S", "22:00", 2), 5: (None, "23:00", 0), 7: ("S", None, 0), None: ("S", None, 0),
    }
    assert pg.programme_guide(listings.where("false")).count() == 0


def test_guide_does_not_read_on_to_the_last_start_for_every_listing(spark):
    listings = pg.current_listings(spark.createDataFrame([_listing(1, "2026-01-04T20:00:00+00:00")], LISTING))
    assert "unboundedfollowing" not in pg.programme_guide(listings)._jdf.queryExecution().optimizedPlan().toString().lower()


def test_guide_deals_out_a_networks_instants_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        listings = pg.current_listings(spark.createDataFrame([_listing(1, "2026-01-04T20:00:00+00:00")], LISTING))
        plan = pg.programme_guide(listings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    by_network = re.findall(r"(Reused)?Exchange[^\n]*hashpartitioning\(network_id#\d+L, \d+\)", plan)
    assert sorted(by_network) == ["", "Reused"]


def test_gaps_of_a_season_with_a_very_large_number(spark):
    rows = [_listing(i, None, number=n) for i, n in enumerate([2, 3, 7, 7, None, 0, 10**12])]
    found = [(r.first_missing, r.last_missing, r.n_missing) for r in pg.missing_episodes(spark.createDataFrame(rows, LISTING)).collect()]
    assert sorted(found) == [(1, 1, 1), (4, 6, 3), (8, 10**12 - 1, 10**12 - 8)]


ELEMENTS = [{"id": 1, "title": 'a "]},{ b\\'}, {"id": 2, "genre_ids": [3, [4]], "x": {"results": [9]}}, {"id": 3, "title": "é\n"}]


@pytest.mark.parametrize("indent", [None, 2])
def test_cuts_at_every_place_leave_the_elements_before(indent):
    array = json.dumps(ELEMENTS, indent=indent)
    for before, after in (("", ""), ('{"page": 1, "dates": {"results": [5]}, "results": ', ', "total_pages": 1}')):
        body = before + array + after
        texts = [json.dumps(e, indent=indent) for e in ELEMENTS]
        if indent:
            texts = [t.replace("\n", "\n  ") for t in texts]
        ends = [body.index(t) + len(t) for t in texts]
        for cut in range(len(body)):
            found = intact_elements(body[:cut], in_results=bool(before))
            assert [json.loads(t) for t in found] == [e for e, end in zip(ELEMENTS, ends) if end <= cut]
        assert len(intact_elements(body + " <html>", in_results=bool(before))) == 3
    for body in (None, "", "<html>", "12", '{"page": 1', "[", "[1,", '{"results": [{"id": 1}], "results": nul'):
        assert intact_elements(body, in_results=True) == []


def test_only_requests_without_a_good_capture_are_salvaged(spark, scratch_dir):
    day, at = dt.date(2026, 1, 4), dt.datetime(2026, 1, 4, 8)
    page = json.dumps({"results": [{"id": 5, "title": "A"}, {"id": "6"}, {"id": 7, "genre_ids": [1]}, {"id": 8}]})
    bodies = [("/1", page[:-12]), ("/1", page[:40]), ("/1", page[:-13]), ("/2", page[:-3]), ("/2", page), ("/3", "<html>")]
    rows = [(i, MOVIE_SOURCE, day, request, at, 200, "application/json", body) for i, (request, body) in enumerate(bodies)]
    schema = "response_id long, source string, snapshot_date date, request string, fetched_at timestamp, status int, content_type string, body string"
    found = title_jobs.salvage_captures(spark, spark.createDataFrame(rows, schema), f"{scratch_dir}/report").collect()
    assert sorted((r.request, r.position, r.id, r.genres) for r in found) == [("/1", 1, 5, None), ("/1", 3, 7, ["1"])]
    report = {r.response_id: (r.n_intact, r.is_best) for r in spark.read.parquet(f"{scratch_dir}/report").collect()}
    assert report == {0: (3, False), 1: (1, False), 2: (3, True), 5: (0, False)}


def test_salvaging_reads_the_captures_once(spark, scratch_dir):
    day, at, seen = dt.date(2026, 1, 4), dt.datetime(2026, 1, 4, 8), spark.sparkContext.accumulator(0)
    # Made-up captures: cut off, sound, without a request or source, of another feed, and one that comes twice.
    captures = [
        (1, MOVIE_SOURCE, "/1", '{"results": [{"id": 5}, {"id'), (2, MOVIE_SOURCE, "/2", '{"results": [{"id": 6}, {"id'), (3, MOVIE_SOURCE, "/2", '{"results": []}'),
        (4, MOVIE_SOURCE, None, '{"results": [{"id": 7}, {"id'), (5, MOVIE_SOURCE, None, '{"results": []}'), (6, None, "/1", "[]"), (7, None, "/1", "[{}, {"),
        (8, "other", "/1", "[{}, {"), (9, MOVIE_SOURCE, "/3", None), (1, MOVIE_SOURCE, "/1", '{"results": [{"id": 5}, {"id'),
    ]
    rows = [(i, source, day, request, at, 200, "application/json", body) for i, source, request, body in captures]

    def counted(row):
        seen.add(1)
        return row

    schema = "response_id long, source string, snapshot_date date, request string, fetched_at timestamp, status int, content_type string, body string"
    responses = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)
    found = title_jobs.salvage_captures(spark, responses, f"{scratch_dir}/report").collect()
    passes = seen.value / len(rows)
    report = Counter((r.response_id, r.n_intact, r.is_best) for r in spark.read.parquet(f"{scratch_dir}/report").collect())
    assert report == {(1, 1, True): 2, (4, 1, True): 1}
    assert Counter((r.request, r.id) for r in found) == {("/1", 5): 2, (None, 7): 1}
    assert passes == 1


def test_salvaged_rows_of_the_tables_come_from_damaged_captures(spark, sf001):
    rows = title_jobs.run_salvage_damaged_captures(spark, sf001).collect()
    per_request = Counter((r.source, r.snapshot_date, r.request, r.position) for r in rows)
    assert rows and set(per_request.values()) == {1}
    bodies = {(r.source, r.snapshot_date, r.request): "" for r in rows}
    for r in spark.read.parquet(f"{sf001}/feed_responses.parquet").where("status = 200 and body is not null").collect():
        key = (r.source, r.snapshot_date, r.request)
        if key in bodies:
            bodies[key] += r.body
    assert all(re.search(rf'"id"\s*:\s*{r.id}\b', bodies[r.source, r.snapshot_date, r.request]) for r in rows if r.id is not None)
