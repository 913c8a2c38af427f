"""Connected components of a graph too large for one machine.

Alternating star contraction: a large-star step links every neighbour above a node to the
smallest node around it, a small-star step does the same for the neighbours below. The
two shorten every path until each component is one star around its smallest node, in a
number of rounds that grows with the logarithm of the longest path, not with its length.

A component may hold a third of all nodes, so a node can have very many edges. Minimums
are combined before their shuffle, and an edge is a pair of numbers, which a task sorts on
disk where memory is short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.tables import ensure_checkpoint_dir


EDGES_PER_TASK = 1_000_000


def _large_star(edges: DataFrame) -> DataFrame:
    """`edges` has (high, low); link everything above a node to the smallest node around it."""
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    upward = edges.join(lowest, edges["low"] == lowest["node"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    # A node also reaches its own smallest neighbour directly.
    return upward.unionByName(lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all nodes below it to the smallest of them."""
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    sideways = edges.join(lowest, edges["high"] == lowest["node"]).select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return (
        sideways.where("high <> low")
        .unionByName(lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node with an edge: `node` and `component`, the smallest node it can reach.

    `edges` has the columns `src` and `dst`, in either direction, repeats and loops allowed.
    Edges with a null end are ignored; nodes that have only such edges or loops are not in
    the result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(current)
    while before[0]:
        # Few edges need few tasks, however many the session has for its shuffles.
        tasks = 1 + before[0] // EDGES_PER_TASK
        linked = _large_star(current.coalesce(tasks)).coalesce(tasks).checkpoint()
        current = _small_star(linked).coalesce(tasks).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
