"""Value-level rules of the feeds, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.dates import day_from_path, snapshot_key, strict_iso_date
from reelhouse.functions.fallbacks import (
    POSTER_URL_PREFIX,
    image_fallback,
    nonzero_double,
    nonzero_long,
    popularity_fallback,
    poster_url,
    text_fallback,
)
from reelhouse.functions.text import shingles, terms


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _values(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_text_fallback(spark, ansi):
    rows = [("A", "B"), ("", "B"), (None, "B"), (None, ""), ("", None), (" ", "B")]
    got = _values(spark, rows, "a string, b string", text_fallback(F.col("a"), F.col("b")))
    assert got == ["A", "B", "B", "", None, " "]


def test_nonzero_double_and_long(spark, ansi):
    doubles = _values(spark, [(0.0,), (-0.0,), (None,), (-1.5,), (7.0,)], "x double", nonzero_double(F.col("x")))
    assert doubles == [None, None, None, -1.5, 7.0]
    longs = _values(spark, [(0.0,), (12.0,), (7.9,), (0.5,)], "x double", nonzero_long(F.col("x")))
    assert longs == [None, 12, 7, 0]


def test_popularity_fallback(spark, ansi):
    rows = [(8.5, 90), (0.0, 90), (None, 90), (0.0, 0)]
    got = _values(spark, rows, "r double, w bigint", popularity_fallback(F.col("r"), F.col("w")))
    assert got == [8.5, 90.0, 90.0, None]


def test_poster_url(spark, ansi):
    got = _values(spark, [("/a.jpg",), ("",), (None,)], "p string", poster_url(F.col("p")))
    assert got == [POSTER_URL_PREFIX + "/a.jpg", None, None]


def test_image_fallback(spark, ansi):
    rows = [(None,), ((None, None),), (("", "m"),), ((None, ""),)]
    got = _values(spark, rows, "img struct<original: string, medium: string>", image_fallback(F.col("img")))
    assert got == [None, None, "m", ""]


def test_dates(spark):
    rows = [("2026-02-28",), ("2026-02-30",), ("2026-2-3",), (" 2026-01-01",), ("",), (None,)]
    got = _values(spark, rows, "d string", strict_iso_date(F.col("d")))
    assert got == [dt.date(2026, 2, 28), None, None, None, None, None]
    key = _values(spark, [(dt.date(2024, 6, 11),)], "d date", snapshot_key(F.col("d")))
    assert key == ["20240611"]
    paths = [("file:/lake/combined/20240611/part-0.parquet",), ("file:/lake/combined/x/part-0.parquet",)]
    assert _values(spark, paths, "p string", day_from_path(F.col("p"))) == [dt.date(2024, 6, 11), None]


def test_terms_ignore_case_and_punctuation(spark):
    rows = [("Night-Road",), ("night road",), ("東京物語 2",), ("Le Cœur, d'été!",)]
    got = _values(spark, rows, "t string", terms(F.col("t")))
    assert got[0] == got[1] == ["night", "road"]
    assert got[2] == ["東京物語", "2"]
    assert got[3] == ["le", "cœur", "d", "été"]


def test_shingles(spark):
    rows = [(["a", "b", "c", "d"],), (["a", "b"],), (["x", "y", "x", "y", "x"],)]
    got = _values(spark, rows, "w array<string>", shingles(F.col("w")))
    assert got == [["a b c", "b c d"], [], ["x y x", "y x y"]]
