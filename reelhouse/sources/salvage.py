"""Recover intact movies and episodes from response bodies that were cut off or carry trailing text.

`intact_elements` reads a broken body value by value up to the damage. What it finds is put
together as a sound payload, which then goes through the same parsers as any other.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import EPISODE_SOURCE, MOVIE_SOURCE
from reelhouse.sources.responses import BAD_JSON

_SPACE = " \t\r\n"


def _refuse(constant: str):
    raise ValueError(constant)


_value_at = json.JSONDecoder(parse_constant=_refuse).raw_decode


def _after_space(text: str, place: int) -> int:
    while place < len(text) and text[place] in _SPACE:
        place += 1
    return place


def _elements(text: str, place: int) -> tuple[list[str], int]:
    """The intact elements of the array that opens at `place`, and where it ends, or -1 if damaged."""
    found: list[str] = []
    place = _after_space(text, place + 1)
    if text[place : place + 1] == "]":
        return found, place + 1
    while True:
        try:
            _, end = _value_at(text, place)
        except (ValueError, RecursionError):
            return found, -1
        after = _after_space(text, end)
        # A number at the very end may have lost digits, but it is the start of a valid text.
        found.append(text[place:end])
        if text[after : after + 1] != ",":
            return found, after + 1 if text[after : after + 1] == "]" else -1
        place = _after_space(text, after + 1)


def intact_elements(body: str | None, in_results: bool) -> list[str]:
    """The texts of all elements before the damage, of the top-level array or of `results` in an object.

    Of a repeated `results`, the last one counts.
    """
    text = body or ""
    place = _after_space(text, 0)
    if not in_results:
        return _elements(text, place)[0] if text[place : place + 1] == "[" else []
    found: list[str] = []
    if text[place : place + 1] != "{":
        return found
    while True:
        try:
            place = _after_space(text, place + 1)
            if text[place : place + 1] != '"':
                return found
            key, place = _value_at(text, place)
            place = _after_space(text, place)
            if text[place : place + 1] != ":":
                return found
            place = _after_space(text, place + 1)
            if key == "results":
                found = []
            if key == "results" and text[place : place + 1] == "[":
                found, place = _elements(text, place)
            else:
                _, place = _value_at(text, place)
        except (ValueError, RecursionError):
            return found
        place = _after_space(text, place) if place >= 0 else len(text)
        if text[place : place + 1] != ",":
            return found


def _mend(bodies: pa.Array, sources: pa.Array) -> pa.Array:
    rows = []
    for body, source in zip(bodies, sources):
        in_results = source.as_py() == MOVIE_SOURCE
        found = intact_elements(body.as_py(), in_results)
        array = f"[{','.join(found)}]"
        rows.append((f'{{"results":{array}}}' if in_results else array, len(found)))
    payloads, sizes = zip(*rows) if rows else ((), ())
    return pa.StructArray.from_arrays([pa.array(payloads, pa.string()), pa.array(sizes, pa.int32())], ["payload", "n_intact"])


def mended_payloads(classified: DataFrame) -> DataFrame:
    """Damaged captures of requests that no capture was accepted for, with their mended payload.

    `n_intact` counts the recovered elements. `is_best` marks the capture of each request with
    the most of them, then the largest response_id; captures without any are never the best.
    """
    request = ["source", "snapshot_date", "request"]
    is_damaged = F.col("reason") == BAD_JSON
    of_feeds = classified.where(F.col("source").isin(MOVIE_SOURCE, EPISODE_SOURCE)).where(F.col("accepted") | is_damaged)
    # Classifying parses every body, so it runs once for both sides of the join; only damaged bodies are kept.
    checked = of_feeds.select("response_id", *request, "accepted", F.when(is_damaged, F.col("body")).alias("body")).checkpoint()
    open_ = checked.where("not accepted").join(checked.where("accepted").select(*request).distinct(), request, "left_anti")
    mend = F.arrow_udf(_mend, "payload string, n_intact int").asNondeterministic()
    mended = open_.select("response_id", *request, _one_line(mend(F.col("body"), F.col("source"))).alias("m"))
    mended = mended.select("response_id", *request, "m.payload", "m.n_intact").checkpoint()
    best = mended.where("n_intact > 0").groupBy(*request).agg(F.max(F.struct("n_intact", "response_id"))["response_id"].alias("response_id"))
    marked = best.select("response_id", F.lit(True).alias("is_best"))
    return mended.join(marked, "response_id", "left").withColumn("is_best", F.coalesce("is_best", F.lit(False)))


def _one_line(mended: Column) -> Column:
    return mended.withField("payload", F.regexp_replace(mended["payload"], "[\r\n]", ""))
