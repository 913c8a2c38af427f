"""Reports over the schedule entries: shows, networks, premieres, lateness and rating changes.

Shows and networks are skewed (one streaming channel carries about a tenth of all rows),
so every per-show or per-network result is an aggregation that combines map-side before
its shuffle; "latest row" choices are `max` over a struct key instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import strict_iso_date


def show_episode_counts(entries: DataFrame) -> DataFrame:
    """Entries and distinct episodes per show and day; entries without a show are left out."""
    with_show = entries.where(F.col("show.id").isNotNull())
    return with_show.groupBy(F.col("show.id").alias("show_id"), "snapshot_date").agg(
        F.count("*").alias("n_entries"), F.count_distinct("id").alias("n_episodes")
    )


def show_profile_latest(entries: DataFrame) -> DataFrame:
    """One profile per show from its most recent listing.

    The listing is the row with the latest day, then the largest show.updated, then the
    largest episode id, then the largest weight and rating (nulls lowest).
    """
    show = F.col("show")
    ranked = F.struct(
        F.col("snapshot_date").alias("k_day"),
        show["updated"].alias("k_updated"),
        F.col("id").alias("k_id"),
        show["weight"].alias("k_weight"),
        show["rating"]["average"].alias("k_rating"),
        show["name"].alias("name"),
        show["type"].alias("type"),
        show["language"].alias("language"),
        show["genres"].alias("genres"),
        show["status"].alias("status"),
        show["weight"].alias("weight"),
        show["rating"]["average"].alias("rating_average"),
        show["network"]["id"].alias("network_id"),
        show["image"]["original"].alias("image_original"),
        show["premiered"].alias("premiered"),
    )
    latest = entries.where(show["id"].isNotNull()).groupBy(show["id"].alias("show_id")).agg(
        F.max(ranked).alias("p"), F.count_distinct("id").alias("episodes_seen")
    )
    return latest.select(
        "show_id",
        *[F.col(f"p.{c}").alias(c) for c in ("name", "type", "language", "genres", "status", "weight", "rating_average", "network_id", "image_original", "premiered")],
        F.col("p.k_day").alias("last_listed"),
        "episodes_seen",
    )


def premiere_episodes(entries: DataFrame) -> DataFrame:
    """First episodes of first seasons: when each was first listed and how often."""
    premieres = entries.where(
        (F.col("type") == "regular") & (F.col("season") == 1) & (F.col("number") == 1) & F.col("show.id").isNotNull()
    )
    first = F.min(F.struct("snapshot_date", F.col("airdate").isNull().alias("no_airdate"), "airdate"))
    grouped = premieres.groupBy(F.col("show.id").alias("show_id"), F.col("id").alias("episode_id")).agg(
        first.alias("f"), F.count("*").alias("n_listings")
    )
    return grouped.select(
        "show_id", "episode_id", F.col("f.snapshot_date").alias("first_listed"), "n_listings", F.col("f.airdate").alias("airdate")
    )


def network_schedule_load(entries: DataFrame) -> DataFrame:
    """Each network's entries, shows, episodes and share of the day's schedule.

    Rows without a show or network form the null network. The share divides by the day's
    total, computed over the already aggregated rows (one per network and day).
    """
    per_network = entries.groupBy("snapshot_date", F.col("show.network.id").alias("network_id")).agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("show.id").alias("n_shows"),
        F.count_distinct("id").alias("n_episodes"),
    )
    day_total = F.sum("n_entries").over(Window.partitionBy("snapshot_date"))
    return per_network.withColumn("share", F.col("n_entries") / day_total)


def airdate_status(airdate, snapshot_date):
    parsed = strict_iso_date(airdate)
    return (
        F.when(airdate.isNull() | (airdate == ""), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(parsed < snapshot_date, F.lit("late"))
        .when(parsed == snapshot_date, F.lit("on_time"))
        .otherwise(F.lit("ahead"))
    )


def airdate_lateness(entries: DataFrame) -> DataFrame:
    """Entries per day by how the air date relates to the snapshot; largest lag of late ones."""
    status = airdate_status(F.col("airdate"), F.col("snapshot_date"))
    lag = F.datediff(F.col("snapshot_date"), strict_iso_date(F.col("airdate")))
    classified = entries.select("snapshot_date", status.alias("airdate_status"), lag.alias("lag"))
    return classified.groupBy("snapshot_date", "airdate_status").agg(
        F.count("*").alias("n_rows"),
        F.max(F.when(F.col("airdate_status") == "late", F.col("lag"))).cast("int").alias("max_lag_days"),
    )


def episode_rating_changes(entries: DataFrame) -> DataFrame:
    """Episodes whose show rating or weight changed between consecutive listing days.

    The listing of an episode on a day is its row with the largest show.updated, then
    weight, then rating (nulls lowest). Each episode's listings are compared with the
    previous one in a window bounded by the number of days it was listed.
    """
    show = F.col("show")
    listing = entries.where(show.isNotNull()).groupBy("id", "snapshot_date").agg(
        F.max(
            F.struct(
                show["updated"].alias("u"),
                show["weight"].alias("weight"),
                show["rating"]["average"].alias("rating"),
            )
        ).alias("l")
    )
    by_episode = Window.partitionBy("id").orderBy("snapshot_date")
    paired = listing.select(
        "id",
        F.lag("snapshot_date").over(by_episode).alias("from_day"),
        F.col("snapshot_date").alias("to_day"),
        F.lag("l.rating").over(by_episode).alias("old_rating"),
        F.col("l.rating").alias("new_rating"),
        F.lag("l.weight").over(by_episode).alias("old_weight"),
        F.col("l.weight").alias("new_weight"),
    )
    changed = F.col("from_day").isNotNull() & (
        ~F.col("old_rating").eqNullSafe(F.col("new_rating")) | ~F.col("old_weight").eqNullSafe(F.col("new_weight"))
    )
    return paired.where(changed).select("id", "from_day", "to_day", "old_rating", "new_rating", "old_weight", "new_weight")
