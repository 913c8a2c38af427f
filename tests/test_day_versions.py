"""Days that are replaced with nothing, and array elements that are text and not objects. All captures are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from reelhouse.plans import intake_jobs
from reelhouse.sinks import day_versions as dv
from reelhouse.sources import files, payloads
from reelhouse.streaming import jobs as streams

DAY, NEXT = dt.date(2026, 1, 4), dt.date(2026, 1, 11)
ROWS = "n int, snapshot_date date"
REJECTS = "source string, request string, position int, reason string, snapshot_date date"
RESPONSE_REJECTS = "response_id long, reason string, snapshot_date date"


def test_an_empty_result_replaces_a_day(spark, scratch_dir):
    path = f"{scratch_dir}/zone"
    assert dv.read_current(spark, path, ROWS).count() == 0
    both = spark.createDataFrame([(1, DAY), (2, DAY), (3, NEXT)], ROWS)
    dv.store_days(both, path, [DAY, NEXT])
    earlier = dv.read_current(spark, path, ROWS)
    dv.store_days(both.limit(0), path, [DAY])
    assert [tuple(r) for r in dv.read_current(spark, path, ROWS).collect()] == [(3, NEXT)]
    assert dv.stored_days(spark, path) == [NEXT]
    assert dv.read_current(spark, path, ROWS, [DAY]).count() == 0
    assert earlier.count() == 3  # who read before keeps their version
    dv.store_days(both.where("n = 2"), path, [DAY])
    assert sorted(r.n for r in dv.read_current(spark, path, ROWS).collect()) == [2, 3]


def test_rows_of_other_days_are_refused(spark, scratch_dir):
    path = f"{scratch_dir}/zone"
    with pytest.raises(ValueError):
        dv.store_days(spark.createDataFrame([(1, DAY)], ROWS), path, [NEXT])
    assert dv.read_current(spark, path, ROWS).count() == 0


def _captures(*rows) -> pd.DataFrame:
    columns = ["response_id", "source", "request", "hour", "status", "body"]
    frame = pd.DataFrame(rows, columns=columns)
    frame["snapshot_date"], frame["content_type"] = DAY, "application/json"
    frame["fetched_at"] = [pd.Timestamp(2026, 1, 4, hour, tz="UTC") for hour in frame.pop("hour")]
    return frame


MOVIES = json.dumps({"results": [{"id": 7, "title": "A"}]})
DAMAGED = json.dumps({"results": [{"id": 7, "title": "A"}, {"id": "8"}]})
SCHEDULE = json.dumps([{"id": 9, "show": {"name": "S"}}])
FIRST = _captures((1, "now_playing", "/p1", 1, 200, DAMAGED), (2, "schedule", "/s", 1, 200, SCHEDULE), (3, "schedule", "/t", 1, 500, None))
AGAIN = _captures((4, "now_playing", "/p1", 2, 200, MOVIES))


def test_a_clean_recapture_leaves_no_rejects(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    payload_rejects, response_rejects = f"{lake}/rejects/payloads", f"{lake}/rejects/responses"
    intake_jobs.refresh_catalog(spark, spark.createDataFrame(FIRST), lake)
    assert [(r.position, r.reason) for r in dv.read_current(spark, payload_rejects, REJECTS).collect()] == [(2, "bad_field_type")]
    assert [r.response_id for r in dv.read_current(spark, response_rejects, RESPONSE_REJECTS).collect()] == [3]
    clean = pd.concat([FIRST[FIRST.response_id < 3], AGAIN])
    built = intake_jobs.refresh_catalog(spark, spark.createDataFrame(clean), lake, [DAY])
    assert sorted(r.id for r in built.collect()) == [7, 9]
    assert dv.read_current(spark, payload_rejects, REJECTS).count() == 0
    assert dv.read_current(spark, response_rejects, RESPONSE_REJECTS).count() == 0


def test_a_clean_recapture_leaves_no_rejects_in_streaming(spark, scratch_dir):
    landing, lake = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    os.makedirs(landing)
    for number, (captures, n_rejects) in enumerate(((FIRST, 1), (AGAIN, 0))):
        captures.to_parquet(f"{landing}/feed_responses-{number}.parquet", index=False, coerce_timestamps="us")
        assert sorted(r.id for r in streams.stream_refresh_catalog(spark, landing, lake).collect()) == [7, 9]
        assert dv.read_current(spark, f"{lake}/rejects/payloads", REJECTS).count() == n_rejects


# Texts that hold an object, beside equal and other real objects, with repeated keys and escapes.
ARRAYS = {
    r'[{"id":5},"{\"id\":5}"]': [1],
    r'["{\"id\":5,\"summary\":\"a\/b\"}"]': [],
    r'["{\"id\":5}", {"id": 5, "id": 6}, 3, null, "x", {"summary": "\"{\""}]': [2, 6],
    r'[{"id":5,"id":5},"{\"id\":5,\"id\":5}"]': [1],
}


def test_quoted_objects_are_no_objects(spark, scratch_dir):
    for number, (text, good) in enumerate(ARRAYS.items()):
        for document, parse in ((text, payloads.parse_episode_arrays), (f'{{"results": {text}}}', payloads.parse_movie_envelopes)):
            kept, rejects = parse(spark.createDataFrame([(DAY, "/r", document)], "snapshot_date date, request string, payload string"))
            assert sorted(r.position for r in kept.collect()) == good
            assert sorted(r.position for r in rejects.collect()) == sorted(set(range(1, len(json.loads(text)) + 1)) - set(good))
        folder = f"{scratch_dir}/{number}"
        os.makedirs(folder)
        with open(f"{folder}/part.json", "w", encoding="utf-8") as out:
            out.write(text + "\n")
        assert files.drop_corrupt_records(files.read_episode_arrays(spark, folder)).count() == len(good)
