"""JSON files of the zones: both layouts read alike, corrupt records cost one row each."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from reelhouse.plans import file_jobs
from reelhouse.sources import files

# Made-up movie envelope for the tests, with escapes, accents and CJK text.
ENVELOPE = {
    "dates": {"maximum": "2026-01-05", "minimum": "2025-12-01"},
    "page": 1,
    "results": [
        {"id": 1, "title": 'Le "Quai" désert', "overview": "夜風 and été", "genre_ids": [3, 7], "popularity": 1.5},
        {"id": 2, "title": "", "original_title": "사랑", "genre_ids": [], "vote_count": 0},
    ],
    "total_pages": 1,
    "total_results": 2,
}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_indented_and_line_files_give_the_same_rows(spark, scratch_dir):
    _write(f"{scratch_dir}/indented/page.json", json.dumps(ENVELOPE, indent=4, ensure_ascii=False))
    _write(f"{scratch_dir}/lines/page.json", json.dumps(ENVELOPE) + "\n")
    indented = files.unnest_envelopes(files.read_movie_envelopes(spark, f"{scratch_dir}/indented", multi_line=True))
    lines = files.unnest_envelopes(files.read_movie_envelopes(spark, f"{scratch_dir}/lines"))
    assert sorted(map(repr, indented.collect())) == sorted(map(repr, lines.collect()))
    rows = {r.id: r for r in lines.collect()}
    assert rows[1].title == 'Le "Quai" désert' and rows[1].overview == "夜風 and été"
    assert rows[2].original_title == "사랑" and rows[2].genre_ids == [] and rows[2].vote_count == 0


def test_a_truncated_line_costs_one_row(spark, scratch_dir):
    # Made-up schedule lines for the test: two good arrays and one truncated line.
    good = json.dumps([{"id": 1, "airdate": "2026-01-04", "show": {"name": "A"}}])
    other = json.dumps([{"id": 2, "airdate": "2026-01-04", "show": None}])
    _write(f"{scratch_dir}/lines/part.json", "\n".join([good, other, good[:20]]) + "\n")
    read = files.read_episode_arrays(spark, f"{scratch_dir}/lines")
    kept = files.drop_corrupt_records(read)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert len(read.where(read._corrupt_record.isNotNull()).select("id", "_corrupt_record").collect()) == 1
    assert files.drop_corrupt_records(kept) is kept


def test_stored_day_must_exist(spark, odd, scratch_dir):
    from reelhouse.sinks.snapshots import replace_days_parquet
    from reelhouse.tables import read_table

    path = f"{scratch_dir}/catalog"
    replace_days_parquet(read_table(spark, odd, "catalog_history"), path)
    with pytest.raises(ValueError):
        file_jobs.read_stored_day(spark, path, dt.date(1999, 1, 3))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_envelopes_from_files_hold_every_kept_movie_payload(spark, request, which):
    root = request.getfixturevalue(which)
    envelopes = file_jobs.scan_movie_envelope(spark, root)
    from reelhouse.plans.intake_jobs import _kept_payloads

    kept = _kept_payloads(spark, root).where("source = 'now_playing'").count()
    assert envelopes.count() == kept
