"""Properties of the fallback rules over generated values, and of the pipeline's counts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.fallbacks import (
    POSTER_URL_PREFIX,
    image_fallback,
    nonzero_double,
    nonzero_long,
    popularity_fallback,
    poster_url,
    text_fallback,
)
from reelhouse.operators.combine import stack_catalog
from reelhouse.operators.standardize import standardize_episodes, standardize_movies, unnest_movie_results
from reelhouse.tables import read_table

texts = st.one_of(st.none(), st.sampled_from(["", " ", "a", "B c", "é", "夜"]), st.text(max_size=4))
numbers = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 0.5, -1.5, 7.9]), st.floats(-1e6, 1e6, allow_nan=False))
weights = st.one_of(st.none(), st.integers(-5, 100))
images = st.one_of(st.none(), st.tuples(texts, texts))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(texts, texts, numbers, weights, images), min_size=1, max_size=40))
def test_fallbacks_follow_python_truthiness(spark, rows):
    df = spark.createDataFrame(
        rows, "a string, b string, x double, w bigint, img struct<original: string, medium: string>"
    )
    got = df.select(
        text_fallback(F.col("a"), F.col("b")),
        nonzero_double(F.col("x")),
        nonzero_long(F.col("x")),
        popularity_fallback(F.col("x"), F.col("w")),
        poster_url(F.col("a")),
        image_fallback(F.col("img")),
    ).collect()
    for (a, b, x, w, img), r in zip(rows, got):
        assert r[0] == (a or b)
        assert r[1] == (float(x) if x else None)
        assert r[2] == (int(x) if x else None)
        assert r[3] == (float(x or w) if (x or w) else None)
        assert r[4] == (POSTER_URL_PREFIX + a if a else None)
        assert r[5] == ((img[0] or img[1]) if img is not None else None)


def test_standardizing_keeps_rows_and_the_union_adds_them(spark, odd):
    pages = read_table(spark, odd, "movie_pages")
    entries = read_table(spark, odd, "episode_entries")
    raw = unnest_movie_results(pages)
    movies = standardize_movies(raw, keep=("snapshot_date",))
    episodes = standardize_episodes(entries)
    elements = pages.select(F.sum(F.coalesce(F.size("results"), F.lit(0)))).first()[0]
    assert raw.count() == movies.count() == elements
    assert episodes.count() == entries.count()
    assert stack_catalog(movies, episodes).count() == movies.count() + episodes.count()
