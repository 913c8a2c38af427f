"""Networks' programme guides, and gaps in the numbers of a season's episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AIRSTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d$"


def current_listings(entries: DataFrame) -> DataFrame:
    """Each episode's latest listing, with `starts_at`, `ends_at` and why it can't be used, if so."""
    show = F.col("show")
    listing = F.struct(
        "snapshot_date", "airstamp", "runtime", show["network"]["id"].alias("network_id"), show["name"].alias("show_name")
    )
    latest = entries.groupBy("id").agg(F.max(listing).alias("l")).select("id", "l.*")
    written = F.when(F.col("airstamp").rlike(AIRSTAMP), F.col("airstamp"))
    starts_at = F.try_to_timestamp(written, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    reason = (
        F.when(F.col("network_id").isNull(), "no_network")
        .when(F.coalesce(F.col("runtime") <= 0, F.lit(True)), "no_runtime")
        .when(F.col("starts_at").isNull(), "bad_airstamp")
    )
    ends_at = F.timestamp_micros(F.unix_micros("starts_at") + F.col("runtime") * 60_000_000)
    timed = latest.withColumn("starts_at", starts_at).withColumn("reason", reason)
    return timed.withColumn("ends_at", F.when(F.col("reason").isNull(), ends_at))


def programme_guide(listings: DataFrame) -> DataFrame:
    """What starts next on the network of each usable listing, and how many others overlap it.

    Two programmes overlap when each starts before the other ends. So those that overlap one
    are all that start before it ends, less those that end by its start, less itself. Both
    numbers come from running totals over a network's distinct instants, to which starts and
    ends are added up first; the calendar bounds them, however many episodes a network drops.
    """
    usable = listings.where("reason is null").select("id", "network_id", "show_name", "starts_at", "ends_at")
    changes = usable.select("network_id", F.col("starts_at").alias("at"), F.lit(1).alias("start"), F.lit(0).alias("end")).unionByName(
        usable.select("network_id", F.col("ends_at").alias("at"), F.lit(0).alias("start"), F.lit(1).alias("end"))
    )
    instants = changes.groupBy("network_id", "at").agg(F.sum("start").alias("starts"), F.sum("end").alias("ends"))
    in_order = Window.partitionBy("network_id").orderBy("at")
    # Dealt out here and not by the windows, which leaves one shuffle for both tables made from the totals.
    dealt = instants.repartition("network_id").withColumn("start_at", F.when(F.col("starts") > 0, F.col("at")))
    totals = dealt.select(
        "network_id", "at", "start_at", "ends",
        (F.sum("starts").over(in_order) - F.col("starts")).alias("started_before"),
        F.sum("ends").over(in_order).alias("ended_by"),
        F.expr("lead(start_at) ignore nulls").over(in_order).alias("next_start"),
    )
    at_start = totals.where("start_at is not null").select("network_id", F.col("start_at").alias("starts_at"), "ended_by", "next_start")
    at_end = totals.where("ends > 0").select("network_id", F.col("at").alias("ends_at"), "started_before")
    return usable.join(at_end, ["network_id", "ends_at"]).join(at_start, ["network_id", "starts_at"]).select(
        "id", "network_id", "show_name", "starts_at", "ends_at", "next_start", (F.col("started_before") - F.col("ended_by") - 1).alias("clashes")
    )


def missing_episodes(entries: DataFrame) -> DataFrame:
    """Runs of episode numbers below a season's largest that no listing of the season has.

    Each present number is compared with the one before it, so a gap costs one row however
    long it is.
    """
    numbers = entries.where("show.id is not null and season is not null and number >= 1").select(F.col("show.id").alias("show_id"), "season", "number").distinct()
    before = F.coalesce(F.lag("number").over(Window.partitionBy("show_id", "season").orderBy("number")), F.lit(0))
    gaps = numbers.withColumn("before", before).where("number - before > 1")
    return gaps.select(
        "show_id", "season", (F.col("before") + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("before") - 1).alias("n_missing"),
    )
