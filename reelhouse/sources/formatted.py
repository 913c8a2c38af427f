"""Standardized JSON Lines: tell valid lines from corrupt ones and infer the types they carry.

A line is valid when it is one JSON object whose present, non-null fields have the types
of the standard record (text, numbers, integers, and genres as integer ids for movies or
names for episodes). Quoted numbers and genres given as text are corrupt. Blank lines are
neither valid nor corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json_checks import (
    STRICT_JSON_OPTIONS,
    fields_conform,
    is_blank,
    is_integer_array_leaf,
    is_single_document,
    is_text_array_leaf,
    kind_to_sql_type,
    leaf_value,
    variant_struct_ddl,
    with_parsed,
)
from reelhouse.schemas import MOVIE_SOURCE

VALID, CORRUPT, BLANK = "valid", "corrupt", "blank"

_CORRUPT = "_corrupt_record"

# Standard record fields other than genres, with their declared types.
SCALAR_FIELDS = (
    ("title", "string"),
    ("release_date", "string"),
    ("overview", "string"),
    ("popularity", "double"),
    ("vote_average", "double"),
    ("vote_count", "bigint"),
    ("image", "string"),
    ("language", "string"),
    ("id", "bigint"),
)
LINE_DDL = f"{variant_struct_ddl(SCALAR_FIELDS)}, genres variant, {_CORRUPT} string"

CONVERTED_COLUMNS = (
    "source",
    "snapshot_date",
    "title",
    "release_date",
    "overview",
    "popularity",
    "vote_average",
    "vote_count",
    "image",
    "language",
    "genres",
    "id",
)


def _genres_conform(source: Column, genres: Column) -> Column:
    return F.when(source == MOVIE_SOURCE, is_integer_array_leaf(genres)).otherwise(is_text_array_leaf(genres))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `status` ('valid', 'corrupt' or 'blank') and the parsed fields `rec`."""
    parsed = F.from_json("line", LINE_DDL, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
    with_rec = with_parsed(with_parsed(lines, "rec", parsed), "one_object", is_single_document(F.col("line"), "{"))
    rec = F.col("rec")
    valid = (
        F.col("one_object")
        & rec.isNotNull()
        & rec[_CORRUPT].isNull()
        & fields_conform(rec, SCALAR_FIELDS)
        & _genres_conform(F.col("source"), rec["genres"])
    )
    status = F.when(is_blank(F.col("line")), F.lit(BLANK)).when(valid, F.lit(VALID)).otherwise(F.lit(CORRUPT))
    return with_rec.withColumn("status", status).drop("one_object")


def valid_records(classified: DataFrame) -> DataFrame:
    """Typed standard records of the valid lines; movie genre ids become decimal text."""
    rec = F.col("rec")
    genres = F.when(
        F.col("source") == MOVIE_SOURCE, leaf_value(rec["genres"], "array<bigint>").cast("array<string>")
    ).otherwise(leaf_value(rec["genres"], "array<string>"))
    typed = {name: leaf_value(rec[name], kind) for name, kind in SCALAR_FIELDS}
    return classified.where(F.col("status") == VALID).select(
        "source",
        "snapshot_date",
        *[typed[name].alias(name) for name in ("title", "release_date", "overview", "popularity", "vote_average", "vote_count", "image", "language")],
        genres.alias("genres"),
        typed["id"].alias("id"),
    )


def corrupt_lines(classified: DataFrame) -> DataFrame:
    """Every corrupt line, whole, with its id, source and day."""
    return classified.where(F.col("status") == CORRUPT).select("line_id", "source", "snapshot_date", "line")


def _object_entries(lines: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """One row per top-level key of every line that is one JSON object; of a repeated key, the last counts."""
    objects = lines.where(is_single_document(F.col("line"), "{")).select(
        *group, F.map_entries(F.from_json("line", "map<string,variant>", STRICT_JSON_OPTIONS)).alias("entries")
    )
    keys = F.transform("entries", lambda e: e["key"])
    last = F.filter("entries", lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return objects.select(*group, F.inline(last).alias("field", "value"))


def inferred_types(lines: DataFrame, group: tuple[str, ...] = ("source",)) -> DataFrame:
    """The narrowest type each top-level key carries, per group.

    Integers give bigint; numbers with a decimal point or exponent give double; booleans
    boolean; arrays array<T> with T inferred from the elements (string when all are empty);
    text, only-null values and mixed kinds give string. Types are merged with
    `schema_of_variant_agg`, a bounded-memory aggregate with map-side partial merging.
    """
    entries = _object_entries(lines, group)
    merged = entries.groupBy(*group, "field").agg(F.schema_of_variant_agg("value").alias("kind"))
    return merged.select(*group, "field", kind_to_sql_type(F.col("kind")).alias("data_type"))
