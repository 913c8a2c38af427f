"""Popularity of both feeds on one scale: each value's place among those of its feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.tables import ensure_checkpoint_dir

GROUP = ["source", "snapshot_date"]


def _placed_values(records: DataFrame) -> DataFrame:
    """(source, snapshot_date, popularity, score) of every distinct value.

    Values are counted first and then ranged over tasks, so that no task has to sort a day.
    What lies in earlier ranges of a day is added from a small table of totals.
    """
    counts = records.where("popularity is not null").groupBy(*GROUP, "popularity").agg(F.count("*").alias("n"))
    ranged = counts.repartitionByRange(*GROUP, "popularity").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*GROUP, "range").agg(F.sum("n").alias("n_in_range"))
    day = Window.partitionBy(*GROUP)
    earlier = day.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*GROUP, "range", F.coalesce(F.sum("n_in_range").over(earlier), F.lit(0)).alias("n_earlier"), F.sum("n_in_range").over(day).alias("n_day"))
    up_to = F.sum("n").over(Window.partitionBy(*GROUP, "range").orderBy("popularity"))
    placed = ranged.withColumn("n_up_to", up_to).join(totals, [*GROUP, "range"])
    score = (F.col("n_earlier") + F.col("n_up_to") - F.col("n") / 2) / F.col("n_day")
    return placed.select(*GROUP, "popularity", score.alias("score"))


def comparable_popularity(records: DataFrame) -> DataFrame:
    """Standard records of both feeds with a `score` from 0 to 1.

    The score is the share of the feed's values of that day that are smaller, equal ones
    counting half. A record without popularity has none.
    """
    ensure_checkpoint_dir(records.sparkSession)
    scored = records.join(_placed_values(records), [*GROUP, "popularity"], "left")
    return scored.select("source", "snapshot_date", "id", "title", "popularity", "score")
