"""Find the show that a stored catalog row belongs to.

The catalog keeps a show's title but not its id, and different shows may share a title. The
image, the genres and the language that were stored with the row tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.catalog_reports import stored_kinds
from reelhouse.operators.standardize import standardize_episodes

# Stored column -> column of the standard records.
DETAILS = {"image": "image", "genres": "genres", "original_language": "language"}


def _present(name: str) -> Column:
    """The value, or null where it is empty."""
    value = F.col(name)
    return F.when(F.size(value) > 0 if name == "genres" else value != "", value)


def _known_shows(entries: DataFrame) -> DataFrame:
    """(title, show_id, details): every title of a show, with all details that any of its listings has."""
    listings = standardize_episodes(entries.withColumn("show_id", F.col("show.id")).where("show_id is not null"), keep=("show_id",))
    values = listings.select("show_id", "title", *[_present(c).alias(c) for c in DETAILS.values()]).distinct()
    details = values.groupBy("show_id").agg(F.struct(*[F.collect_set(c).alias(c) for c in DETAILS.values()]).alias("known"))
    return values.where("title <> ''").select("title", "show_id").distinct().join(details, "show_id")


def link_stored_episodes(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """(snapshot_date, id, title, candidates, show_id) for every stored row that is not a movie's.

    A show is a candidate if one of its listings has the row's title and none of the row's
    details speaks against it. A detail does if the show's listings only have other values; one that
    is missing on either side says nothing. `show_id` is null unless there is exactly one candidate.

    Rows with equal title and details are looked up once, so a show with many stored rows
    meets the shows of the same title as a single row.
    """
    movie, episode = stored_kinds()
    described = F.struct(F.col("title"), *[_present(c).alias(c) for c in DETAILS]).alias("described")
    stored = catalog.where(~(movie & ~episode)).select("snapshot_date", "id", "title", described)

    def allows(stored_name: str, name: str) -> Column:
        value, known = F.col(f"described.{stored_name}"), F.col(f"known.{name}")
        return value.isNull() | (F.size(known) == 0) | F.array_contains(known, value)

    sought = stored.where("title <> ''").select("title", "described").distinct()
    pairs = sought.join(_known_shows(entries), "title")
    for names in DETAILS.items():
        pairs = pairs.where(allows(*names))
    found = pairs.groupBy("described").agg(F.count("*").alias("candidates"), F.min("show_id").alias("show_id"))
    return stored.join(found, "described", "left").select(
        "snapshot_date", "id", "title",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("show_id")).alias("show_id"),
    )
