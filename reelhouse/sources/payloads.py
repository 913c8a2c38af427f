"""Stored payloads to raw feed rows, rejecting bad envelopes and elements one by one.

A payload is first split into its array elements as raw JSON text (one bad element
cannot spoil its neighbours), then each element is read as a struct of VARIANT leaves so
that every field keeps its JSON type for a strict check, and finally cast to the declared
type. Rejected envelopes and elements are returned with their request and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json_checks import (
    STRICT_JSON_OPTIONS,
    allow_repeated_keys,
    fields_conform,
    is_integer_leaf,
    is_number_leaf,
    is_text_array_leaf,
    is_text_leaf,
    leaf_value,
    trim_json_space,
    variant_struct_ddl,
    with_parsed,
    with_quoted_marked,
)
from reelhouse.schemas import RAW_MOVIE_FIELDS
from reelhouse.tables import ensure_checkpoint_dir

_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}

# Reasons recorded for rejected envelopes and elements.
NO_RESULTS, NOT_ARRAY, NOT_OBJECT, BAD_FIELD_TYPE = "no_results_array", "not_an_array", "not_an_object", "bad_field_type"

REJECT_COLUMNS = ("source", "snapshot_date", "request", "position", "reason", "text")

MOVIE_ELEMENT_DDL = f"{variant_struct_ddl(RAW_MOVIE_FIELDS)}, {_CORRUPT} string"

EPISODE_ELEMENT_DDL = (
    "id variant, airdate variant, summary variant, "
    "show struct<name: variant, summary: variant, weight: variant, language: variant, genres: variant, "
    "rating: struct<average: variant>, image: struct<original: variant, medium: variant>>, "
    f"{_CORRUPT} string"
)


def _starts_with(text, char: str):
    return F.substring(trim_json_space(text), 1, 1) == char


def _rejects(df: DataFrame, source: str, position, reason, text) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        "snapshot_date",
        "request",
        position.cast("int").alias("position"),
        reason.alias("reason"),
        text.alias("text"),
    )


def _element_rows(df: DataFrame, elements) -> DataFrame:
    """Explode an array of element texts with 1-based positions."""
    return df.select("snapshot_date", "request", F.posexplode(elements).alias("pos", "text")).withColumn(
        "position", (F.col("pos") + 1).cast("int")
    )


def _kept(df: DataFrame, keep: bool) -> DataFrame:
    if keep:
        ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint() if keep else df


def _is_object_text(text):
    return text.isNotNull() & (F.substring(text, 1, 1) == "{")


def parse_movie_envelopes(payloads: DataFrame, keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """Raw movie rows, one per element of each envelope's `results`, and the rejects.

    An envelope without a `results` array is rejected whole; an element is rejected when
    it is not an object or a present field has the wrong JSON type (quoted numbers,
    fractions in id or vote_count, genre_ids not integers, and so on). Integers are
    accepted for double fields. With `keep`, the checked elements are stored in the
    checkpoint folder, so that a job reading both outputs parses every payload once.
    """
    envelopes = with_parsed(
        payloads.select("snapshot_date", "request", "payload"),
        "env",
        F.from_json("payload", f"results array<string>, {_CORRUPT} string", _PARSE_OPTIONS),
    )
    envelope_ok = (
        _starts_with(F.col("payload"), "{") & F.col(f"env.{_CORRUPT}").isNull() & F.col("env.results").isNotNull()
    )
    bad_envelopes = _rejects(envelopes.where(~envelope_ok), "now_playing", F.lit(None), F.lit(NO_RESULTS), F.col("payload"))

    allow_repeated_keys(payloads.sparkSession)
    variants = F.from_json("payload", "results array<variant>", STRICT_JSON_OPTIONS)["results"]
    texts = with_quoted_marked(F.col("payload"), F.col("env.results"), variants)
    elements = with_parsed(_element_rows(envelopes.where(envelope_ok), texts), "m", F.from_json("text", MOVIE_ELEMENT_DDL, _PARSE_OPTIONS))
    is_object = _is_object_text(F.col("text")) & F.col("m").isNotNull() & F.col(f"m.{_CORRUPT}").isNull()
    typed_ok = fields_conform(F.col("m"), RAW_MOVIE_FIELDS)
    reason = F.when(~is_object, F.lit(NOT_OBJECT)).when(~typed_ok, F.lit(BAD_FIELD_TYPE))
    checked = _kept(elements.withColumn("reason", reason), keep)

    movies = checked.where(F.col("reason").isNull()).select(
        "snapshot_date",
        "request",
        "position",
        *[leaf_value(F.col("m")[name], kind).alias(name) for name, kind in RAW_MOVIE_FIELDS],
    )
    bad_elements = _rejects(checked.where(F.col("reason").isNotNull()), "now_playing", F.col("position"), F.col("reason"), F.col("text"))
    return movies, bad_envelopes.unionByName(bad_elements)


def _episode_checks(e):
    show = e["show"]
    return (
        is_integer_leaf(e["id"])
        & is_text_leaf(e["airdate"])
        & is_text_leaf(e["summary"])
        & is_text_leaf(show["name"])
        & is_text_leaf(show["summary"])
        & is_integer_leaf(show["weight"])
        & is_text_leaf(show["language"])
        & is_text_array_leaf(show["genres"])
        & is_number_leaf(show["rating"]["average"])
        & is_text_leaf(show["image"]["original"])
        & is_text_leaf(show["image"]["medium"])
    )


def parse_episode_arrays(payloads: DataFrame, keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """Raw episode rows, one per element of each top-level array payload, and the rejects.

    A payload that is not an array is rejected whole. An element is rejected when it is
    not an object, when show, rating or image is present but not an object, or when a
    field has the wrong JSON type. Missing or null objects give null leaves. `keep`
    stores the checked elements, as for movie envelopes.
    """
    arrays = with_parsed(
        payloads.select("snapshot_date", "request", "payload"),
        "items",
        F.from_json("payload", "array<string>", STRICT_JSON_OPTIONS),
    )
    array_ok = _starts_with(F.col("payload"), "[") & F.col("items").isNotNull()
    bad_arrays = _rejects(arrays.where(~array_ok), "schedule", F.lit(None), F.lit(NOT_ARRAY), F.col("payload"))

    allow_repeated_keys(payloads.sparkSession)
    variants = F.from_json("payload", "array<variant>", STRICT_JSON_OPTIONS)
    texts = with_quoted_marked(F.col("payload"), F.col("items"), variants)
    elements = with_parsed(_element_rows(arrays.where(array_ok), texts), "e", F.from_json("text", EPISODE_ELEMENT_DDL, _PARSE_OPTIONS))
    is_object = _is_object_text(F.col("text")) & F.col("e").isNotNull() & F.col(f"e.{_CORRUPT}").isNull()
    reason = F.when(~is_object, F.lit(NOT_OBJECT)).when(~_episode_checks(F.col("e")), F.lit(BAD_FIELD_TYPE))
    checked = _kept(elements.withColumn("reason", reason), keep)

    e = F.col("e")
    show, rating, image = e["show"], e["show"]["rating"], e["show"]["image"]
    rating_struct = F.when(rating.isNotNull(), F.struct(leaf_value(rating["average"], "double").alias("average")))
    image_struct = F.when(
        image.isNotNull(),
        F.struct(
            leaf_value(image["original"], "string").alias("original"),
            leaf_value(image["medium"], "string").alias("medium"),
        ),
    )
    show_struct = F.when(
        show.isNotNull(),
        F.struct(
            leaf_value(show["name"], "string").alias("name"),
            leaf_value(show["summary"], "string").alias("summary"),
            leaf_value(show["weight"], "bigint").alias("weight"),
            leaf_value(show["language"], "string").alias("language"),
            leaf_value(show["genres"], "array<string>").alias("genres"),
            rating_struct.alias("rating"),
            image_struct.alias("image"),
        ),
    )
    episodes = checked.where(F.col("reason").isNull()).select(
        "snapshot_date",
        "request",
        "position",
        leaf_value(e["id"], "bigint").alias("id"),
        leaf_value(e["airdate"], "string").alias("airdate"),
        leaf_value(e["summary"], "string").alias("summary"),
        show_struct.alias("show"),
    )
    bad_elements = _rejects(checked.where(F.col("reason").isNotNull()), "schedule", F.col("position"), F.col("reason"), F.col("text"))
    return episodes, bad_arrays.unionByName(bad_elements)
