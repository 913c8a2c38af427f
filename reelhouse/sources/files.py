"""JSON files of the raw and formatted zones: write payloads as text, read them back.

Kept payloads are one line each, so a raw zone can be stored as JSON Lines text files
partitioned by source and day: the file readers split them into tasks by byte ranges
(an indented multi-line file, by contrast, is read by one task per file). The readers
take declared schemas, so no pass over the data is spent on inference unless asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json_checks import STRICT_JSON_OPTIONS, allow_repeated_keys, with_quoted_marked
from reelhouse.schemas import RAW_MOVIE_DDL, SHOW_DDL

CORRUPT_COLUMN = "_corrupt_record"

MOVIE_ENVELOPE_DDL = (
    "dates struct<maximum: string, minimum: string>, page bigint, "
    f"results array<struct<{RAW_MOVIE_DDL}>>, total_pages bigint, total_results bigint"
)
EPISODE_ELEMENT_DDL = f"id bigint, airdate string, summary string, show struct<{SHOW_DDL}>"


def write_raw_text(payloads: DataFrame, raw_root: str) -> None:
    """Store kept payloads (one line each) as text files by source and day, replacing those days."""
    (
        payloads.select("source", "snapshot_date", "payload")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "snapshot_date")
        .text(raw_root)
    )


def _json_reader(spark: SparkSession, ddl: str | None, multi_line: bool):
    reader = spark.read.options(**STRICT_JSON_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    return reader.schema(ddl) if ddl else reader


def read_movie_envelopes(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Movie page envelopes from JSON files (JSON Lines by default, or one indented object per file).

    Day and source folders (`snapshot_date=...`) become columns. Records that break the
    declared types carry their text in `_corrupt_record`.
    """
    return _json_reader(spark, f"{MOVIE_ENVELOPE_DDL}, {CORRUPT_COLUMN} string", multi_line).json(path)


def read_episode_arrays(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Schedule entries from files holding top-level JSON arrays, one row per element.

    Every element is read by itself, so one that breaks the declared types doesn't spoil its
    neighbours. Its text is in `_corrupt_record`; a line (or file) that is no array is one
    such record.
    """
    text = spark.read.option("wholetext", str(multi_line).lower()).text(path)
    allow_repeated_keys(spark)
    variants = F.from_json("value", "array<variant>", STRICT_JSON_OPTIONS)
    items = with_quoted_marked(F.col("value"), F.from_json("value", "array<string>", STRICT_JSON_OPTIONS), variants)
    folders = [c for c in text.columns if c != "value"]
    elements = text.select(*folders, F.explode(F.coalesce(items, F.array("value"))).alias("text"))
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    read = F.from_json("text", f"{EPISODE_ELEMENT_DDL}, {CORRUPT_COLUMN} string", options)
    rows = elements.select(*folders, "text", F.explode(F.array(read)).alias("e")).select(*folders, "text", "e.*")
    is_object = F.coalesce(F.ltrim("text").startswith("{"), F.lit(False))
    corrupt = F.coalesce(CORRUPT_COLUMN, F.when(~is_object, F.coalesce("text", F.lit("null"))))
    return rows.withColumn(CORRUPT_COLUMN, corrupt).drop("text").select(*[c for c in rows.columns if c not in ("text", *folders)], *folders)


def read_json_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read JSON files and infer their schema (one extra pass over the files)."""
    return _json_reader(spark, None, multi_line).json(path)


def drop_corrupt_records(df: DataFrame) -> DataFrame:
    """Keep rows whose `_corrupt_record` is null and drop the column; no such column, no change.

    The reader refuses a query that uses only the corrupt-record column, so the filter
    keeps every other column in the plan.
    """
    if CORRUPT_COLUMN not in df.columns:
        return df
    return df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def unnest_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per movie of each envelope read from files, with its 1-based position."""
    keep = [c for c in ("source", "snapshot_date") if c in envelopes.columns]
    exploded = envelopes.select(*keep, "page", F.posexplode("results").alias("pos", "movie"))
    return exploded.select(*keep, "page", (F.col("pos") + 1).cast("int").alias("position"), "movie.*")
