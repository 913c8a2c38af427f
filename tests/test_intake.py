"""Response intake and formatted lines, checked against brute-force Python parsers.

The Python versions decode every body with the standard library's strict JSON decoder
(repeated keys: the last one wins; trailing text and NaN are refused) and apply the type
rules field by field, one row at a time.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest
from support import assert_same_rows

from reelhouse.plans import intake_jobs
from reelhouse.schemas import RAW_MOVIE_FIELDS
from reelhouse.sources import formatted as fl
from reelhouse.sources import responses as rs
from reelhouse.tables import read_table


def _refuse_constant(text):
    raise ValueError(text)


def strict_loads(text):
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=_refuse_constant), True
    except ValueError:
        return None, False


def _is_int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _is_num(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def _is_str(v):
    return v is None or isinstance(v, str)


def _is_bool(v):
    return v is None or isinstance(v, bool)


def _is_list_of(v, check):
    return v is None or (isinstance(v, list) and all(x is None or check(x) for x in v))


def _int_not_bool(x):
    return isinstance(x, int) and not isinstance(x, bool)


MOVIE_CHECKS = {
    "bigint": _is_int,
    "double": _is_num,
    "string": _is_str,
    "boolean": _is_bool,
    "array<bigint>": lambda v: _is_list_of(v, _int_not_bool),
}


def kept_payloads(rows):
    """The latest accepted capture per (source, day, request), decoded in Python."""
    best = {}
    for r in rows:
        if r.status != 200 or r.body is None or not r.body.strip(" \t\r\n\f\v"):
            continue
        value, ok = strict_loads(r.body)
        if not ok or not isinstance(value, (dict, list)):
            continue
        key = (r.source, r.snapshot_date, r.request)
        rank = (r.fetched_at, r.response_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return [r for _, r in best.values()]


def python_movies(payload_rows):
    out = []
    for r in payload_rows:
        if r.source != "now_playing":
            continue
        env, _ = strict_loads(r.body.replace("\r", "").replace("\n", ""))
        if not isinstance(env, dict) or not isinstance(env.get("results"), list):
            continue
        for pos, m in enumerate(env["results"], start=1):
            if not isinstance(m, dict):
                continue
            if not all(MOVIE_CHECKS[kind](m.get(name)) for name, kind in RAW_MOVIE_FIELDS):
                continue
            values = []
            for name, kind in RAW_MOVIE_FIELDS:
                v = m.get(name)
                values.append(float(v) if kind == "double" and v is not None else v)
            out.append((r.snapshot_date, r.request, pos, *values))
    return out


def python_episodes(payload_rows):
    out = []
    for r in payload_rows:
        if r.source != "schedule":
            continue
        items, _ = strict_loads(r.body.replace("\r", "").replace("\n", ""))
        if not isinstance(items, list):
            continue
        for pos, e in enumerate(items, start=1):
            if not isinstance(e, dict):
                continue
            show = e.get("show")
            if show is not None and not isinstance(show, dict):
                continue
            show = show or {}
            rating, image = show.get("rating"), show.get("image")
            if rating is not None and not isinstance(rating, dict):
                continue
            if image is not None and not isinstance(image, dict):
                continue
            checks = [
                _is_int(e.get("id")),
                _is_str(e.get("airdate")),
                _is_str(e.get("summary")),
                _is_str(show.get("name")),
                _is_str(show.get("summary")),
                _is_int(show.get("weight")),
                _is_str(show.get("language")),
                _is_list_of(show.get("genres"), lambda x: isinstance(x, str)),
                _is_num((rating or {}).get("average")),
                _is_str((image or {}).get("original")),
                _is_str((image or {}).get("medium")),
            ]
            if not all(checks):
                continue
            if e.get("show") is None:
                show_value = None
            else:
                avg = (rating or {}).get("average")
                show_value = (
                    show.get("name"),
                    show.get("summary"),
                    show.get("weight"),
                    show.get("language"),
                    show.get("genres"),
                    None if rating is None else (None if avg is None else float(avg),),
                    None if image is None else (image.get("original"), image.get("medium")),
                )
            out.append((r.snapshot_date, r.request, pos, e.get("id"), e.get("airdate"), e.get("summary"), show_value))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_accepts_exactly_strict_json(spark, request, which):
    root = request.getfixturevalue(which)
    raw = read_table(spark, root, "feed_responses")
    got = {r.response_id: (r.accepted, r.reason) for r in rs.classify_responses(raw).collect()}
    rows = raw.collect()
    assert len(got) == len(rows)
    for r in rows:
        value, ok = strict_loads(r.body)
        if r.status is None:
            want = "no_status"
        elif r.status != 200:
            want = "bad_status"
        elif r.body is None or not r.body.strip(" \t\r\n\f\v"):
            want = "empty_body"
        elif not ok or not isinstance(value, (dict, list)):
            want = "bad_json"
        else:
            want = None
        assert got[r.response_id] == (want is None, want), r.response_id


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_movie_envelopes_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    expected = python_movies(kept_payloads(read_table(spark, root, "feed_responses").collect()))
    assert_same_rows(intake_jobs.run_parse_movie_envelopes(spark, root), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_episode_arrays_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    expected = python_episodes(kept_payloads(read_table(spark, root, "feed_responses").collect()))
    assert_same_rows(intake_jobs.run_parse_episode_arrays(spark, root), expected)


def test_bad_elements_are_rejected_one_by_one(spark):
    # Made-up payloads for the test: one good movie, one quoted number, one fraction id,
    # one non-object element, and an envelope without results.
    payloads = spark.createDataFrame(
        [
            ("2026-01-04", "/p1", '{"page": 1, "page": 2, "results": [{"id": 1, "title": "A"}, {"id": "2"}, {"id": 3.5}, 7]}'),
            ("2026-01-04", "/p2", '{"page": 1}'),
            ("2026-01-04", "/p3", '{"results": []}'),
        ],
        "day string, request string, payload string",
    ).selectExpr("CAST(day AS DATE) AS snapshot_date", "request", "payload")
    from reelhouse.sources.payloads import parse_movie_envelopes

    movies, rejects = parse_movie_envelopes(payloads)
    assert [(r.request, r.position, r.id, r.title) for r in movies.collect()] == [("/p1", 1, 1, "A")]
    reasons = Counter((r.request, r.position, r.reason) for r in rejects.collect())
    assert reasons == Counter(
        {("/p1", 2, "bad_field_type"): 1, ("/p1", 3, "bad_field_type"): 1, ("/p1", 4, "not_an_object"): 1, ("/p2", None, "no_results_array"): 1}
    )


def python_line_status(source, line):
    if line is None or not line.strip():
        return "blank", None
    value, ok = strict_loads(line)
    if not ok or not isinstance(value, dict):
        return "corrupt", None
    checks = {name: MOVIE_CHECKS[kind] for name, kind in fl.SCALAR_FIELDS}
    if not all(check(value.get(name)) for name, check in checks.items()):
        return "corrupt", None
    genre_check = _int_not_bool if source == "now_playing" else (lambda x: isinstance(x, str))
    if not _is_list_of(value.get("genres"), genre_check):
        return "corrupt", None
    return "valid", value


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_classification_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    lines = read_table(spark, root, "formatted_lines")
    got = {r.line_id: r.status for r in fl.classify_lines(lines).select("line_id", "status").collect()}
    for r in lines.collect():
        assert got[r.line_id] == python_line_status(r.source, r.line)[0], r.line


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_plus_valid_plus_blank_is_everything(spark, request, which):
    root = request.getfixturevalue(which)
    lines = read_table(spark, root, "formatted_lines")
    classified = fl.classify_lines(lines)
    corrupt = intake_jobs.run_quarantine_corrupt_lines(spark, root).count()
    valid = fl.valid_records(classified).count()
    blank = classified.where("status = 'blank'").count()
    assert corrupt + valid + blank == lines.count()


def python_kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        inner = merge_kinds(python_kind(x) for x in v)
        return ("array", inner)
    return "object"


def merge_kinds(kinds):
    kinds = [k for k in kinds if k is not None]
    if not kinds:
        return None
    if all(isinstance(k, tuple) for k in kinds):
        return ("array", merge_kinds(k[1] for k in kinds))
    if any(isinstance(k, tuple) for k in kinds):
        return "mixed"
    unique = set(kinds)
    if unique <= {"bigint", "double"}:
        return "double" if "double" in unique else "bigint"
    return unique.pop() if len(unique) == 1 else "mixed"


def render(kind):
    if isinstance(kind, tuple):
        return f"array<{render(kind[1])}>"
    return "string" if kind in (None, "mixed") else kind


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inferred_types_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    lines = read_table(spark, root, "formatted_lines").collect()
    per_key: dict = {}
    for r in lines:
        value, ok = strict_loads(r.line)
        if ok and isinstance(value, dict):
            for key, v in value.items():
                per_key.setdefault((r.source, key), []).append(python_kind(v))
    expected = [(src, key, render(merge_kinds(kinds))) for (src, key), kinds in per_key.items()]
    assert_same_rows(intake_jobs.run_infer_formatted_schema(spark, root), expected)


def test_convert_skips_empty_input_and_keeps_earlier_day(spark, scratch_dir):
    # Made-up standardized lines for the test: one valid movie line and one quoted number.
    good = spark.createDataFrame(
        [(1, "now_playing", "2026-01-04", '{"title": "A", "id": 5, "genres": [1, 2]}')],
        "line_id bigint, source string, day string, line string",
    ).selectExpr("line_id", "source", "CAST(day AS DATE) AS snapshot_date", "line")
    bad = good.selectExpr("line_id", "source", "snapshot_date", """'{"title": "B", "id": "6"}' AS line""")
    root = f"{scratch_dir}/parquet"
    _, counts = intake_jobs.convert_formatted(spark, good, root)
    assert counts["valid"] == 1
    _, counts = intake_jobs.convert_formatted(spark, bad, root)
    assert counts.get("corrupt") == 1
    stored = spark.read.parquet(root).collect()
    assert [(r.title, r.id, r.genres) for r in stored] == [("A", 5, ["1", "2"])]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reject_counts_add_up(spark, request, which):
    root = request.getfixturevalue(which)
    counts = intake_jobs.run_rejects_by_reason_per_day(spark, root).collect()
    by_level = Counter()
    for r in counts:
        by_level[r.level] += r.n_rejected
    raw = read_table(spark, root, "feed_responses")
    assert by_level["capture"] == rs.classify_responses(raw).where("NOT accepted").count()
    from reelhouse.plans.intake_jobs import _kept_payloads, parse_raw_zone

    _, _, rejects = parse_raw_zone(_kept_payloads(spark, root))
    assert by_level["payload"] + by_level["element"] == rejects.count()
    assert all(r.n_rejected > 0 and r.reason for r in counts)
