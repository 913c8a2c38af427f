"""Deal records out to shards of nearly equal size through a fixed number of virtual slots.

A record's slot follows from its key alone and never changes. Which shard a slot belongs to
is written in a small map, stored version by version. When the records or the number of
shards change, the map is edited: as few slots as possible move, and all other records stay
where they are.

Records with a null key count as one key of their own. Sizes must not be null.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 8_192


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(N_SLOTS)).cast("int")


def slot_loads(records: DataFrame, slot: str, size: str) -> dict[int, int]:
    """The summed size of every slot's records; at most one number per slot reaches the driver."""
    return {r["slot"]: r["load"] for r in records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("load")).collect()}


def plan_shards(loads: dict[int, int], n_shards: int, current: list[int] | None = None, tolerance: float = 0.001) -> list[int]:
    """The shard of every slot, as near to `current` as balance allows.

    Slots without a shard, or with one that no longer exists, go to the lightest shards, the
    heaviest slot first. Then single slots move from the heaviest to the lightest shard,
    until the two differ by less than `tolerance` of a fair share or no move helps.
    """
    plan = [shard if shard < n_shards else -1 for shard in current or [-1] * N_SLOTS]
    members: list[set[int]] = [set() for _ in range(n_shards)]
    for slot, shard in enumerate(plan):
        if shard >= 0:
            members[shard].add(slot)
    totals = [sum(loads.get(slot, 0) for slot in slots) for slots in members]
    lightest = [(totals[shard], len(members[shard]), shard) for shard in range(n_shards)]
    heapq.heapify(lightest)
    for slot in sorted((s for s in range(N_SLOTS) if plan[s] < 0), key=lambda s: (-loads.get(s, 0), s)):
        total, n_members, shard = heapq.heappop(lightest)
        members[shard].add(slot)
        totals[shard] = total + loads.get(slot, 0)
        heapq.heappush(lightest, (totals[shard], n_members + 1, shard))
    while True:
        low, high = min(range(n_shards), key=totals.__getitem__), max(range(n_shards), key=totals.__getitem__)
        gap = totals[high] - totals[low]
        useful = [slot for slot in members[high] if 0 < loads.get(slot, 0) < gap]
        if gap * n_shards <= tolerance * sum(totals) or not useful:
            break
        moved = min(useful, key=lambda slot: (abs(gap - 2 * loads[slot]), slot))
        members[high].remove(moved)
        members[low].add(moved)
        totals[high] -= loads[moved]
        totals[low] += loads[moved]
    for shard, slots in enumerate(members):
        for slot in slots:
            plan[slot] = shard
    return plan


def store_map(spark: SparkSession, path: str, plan: list[int], version: int) -> None:
    """Add a version of the map. A version that exists is never replaced."""
    rows = spark.createDataFrame(list(enumerate(plan)), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(slot, shard) as of a version."""
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def in_shards(records: DataFrame, slot: str, order: list[str], slot_map: DataFrame) -> DataFrame:
    """The records with `shard` and `position`, which counts each shard's records from 0.

    Within a shard, records are in the order of their slots, and within a slot by `order`.
    The map and the counts have one row per slot, so they are broadcast.
    """
    counts = records.groupBy(F.col(slot).alias("slot")).agg(F.count("*").alias("n_records"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(F.broadcast(counts), "slot").select(
        F.col("slot").alias("mapped_slot"), "shard", F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    placed = records.drop("shard", "position").withColumn("position", within.cast("long") - 1).join(F.broadcast(starts), F.col(slot) == F.col("mapped_slot"))
    return placed.withColumn("position", F.col("first") + F.col("position")).drop("mapped_slot", "first")
