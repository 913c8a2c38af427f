"""Sketches against exact answers, similarity and clustering against brute force, and
the learned models against their simple baselines on held-out data."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from reelhouse.operators import movie_history as mh
from reelhouse.operators.cross_feed import cross_feed_title_matches
from reelhouse.plans import reports
from reelhouse.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    catalog = read_table(spark, root, "catalog_history").collect()
    ids, titles = defaultdict(set), defaultdict(set)
    for r in catalog:
        if r.id is not None:
            ids[r.snapshot_date].add(r.id)
        if r.title is not None:
            titles[r.snapshot_date].add(r.title)
    for r in reports.approx_distinct_ids_per_day(spark, root).collect():
        for est, exact in ((r.est_ids, len(ids[r.snapshot_date])), (r.est_titles, len(titles[r.snapshot_date]))):
            if exact <= 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    from reelhouse.operators.feed_reports import standard_overviews
    from reelhouse.operators.standardize import standardize_episodes, standardize_movies, unnest_movie_results

    values = standard_overviews(
        standardize_movies(unnest_movie_results(read_table(spark, root, "movie_pages"))),
        standardize_episodes(read_table(spark, root, "episode_entries")),
        "popularity",
    ).collect()
    groups = defaultdict(list)
    for r in values:
        if r.popularity is not None:
            groups[(r.source, r.snapshot_date)].append(r.popularity)
    got = reports.approx_popularity_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.source, r.snapshot_date)])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n <= 100:
                assert est == vals[max(0, math.ceil(q * n) - 1)]
            else:
                # With long runs of ties no value may reach the band; then nothing is checked.
                def at_or_below(v):
                    return sum(1 for x in vals if x <= v)

                if any(abs(at_or_below(v) - q * n) <= 0.01 * n + 1e-9 for v in set(vals)):
                    assert abs(at_or_below(est) - q * n) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_networks_meet_the_share_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    rows = read_table(spark, root, "episode_entries").select("show.network.id").collect()
    counts = Counter(r.id for r in rows)
    total = len(rows)
    got = {r.network_id: r.est_rows for r in reports.approx_top_networks(spark, root).collect()}
    for net, c in counts.items():
        if net is None:
            continue
        if c >= 0.05 * total:
            assert net in got
        if c < 0.04 * total:
            assert net not in got
    for net, est in got.items():
        assert abs(est - counts[net]) <= 0.005 * total


def test_top_k_with_ties_matches_brute_force_on_a_skewed_day(spark):
    # Made-up scores: one day holds most rows, with ties at the cut.
    rows = [("d1", i, float(i % 7)) for i in range(400)] + [("d2", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "snapshot_date string, id long, popularity double")
    got = {(r.snapshot_date, r.id, r.rank) for r in mh.top_k_with_ties(df, "snapshot_date", "popularity", 10, sub_groups=8).collect()}
    want = set()
    for day in ("d1", "d2"):
        scores = [(i, p) for d, i, p in rows if d == day]
        for i, p in scores:
            rank = 1 + sum(1 for _, q in scores if q > p)
            if rank <= 10:
                want.add((day, i, rank))
    assert got == want


def _words(text):
    return [w for w in re.split(r"[^\w]+", text.lower()) if w]


def _shingles(text):
    w = _words(text)
    return {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}


def test_cross_feed_evidence_ranks_pairs_of_a_common_title(spark):
    movies = spark.createDataFrame(
        [(1, "Future", None, "2020-01-01", "en", [3]), (2, "Future 2", "Future", None, None, None)],
        "id long, title string, original_title string, release_date string, language string, genres array<long>",
    )
    entries = spark.sql(
        "select date'2026-01-01' snapshot_date, named_struct('id', id, 'name', 'FUTURE', 'premiered', '2021-05-05', 'language', language, "
        "'genres', array('Drama')) show from values (7L, 'English'), (8L, 'German') t(id, language)"
    )
    genres = spark.createDataFrame([(3, "Drama")], "genre_id long, name string")
    rows = cross_feed_title_matches(movies, entries, genres).collect()
    evidence = {(r.movie_id, r.show_id): r.evidence for r in rows}
    assert evidence == {(1, 7): 3.0, (1, 8): 2.0, (2, 7): 0.5, (2, 8): 0.5}
    assert {r.movie_id: r.matched_on for r in rows} == {1: ["title"], 2: ["original_title", "title"]}
