"""A Merkle tree over the records of a dataset, with a proof for every record.

Records are hashed to leaves, ordered within their group, and hashed in runs of `fanout`
consecutive digests, level by level, up to one digest per group. The groups' digests make
up a tree of their own, whose top stands for the whole dataset. A record's proof holds the
digests beside it on its way up; whoever has the record and the proof can recompute the top.

Proofs come from pointer jumping. Every node points at its parent and holds the digests
beside it. A self-join makes each node point as far again as its target does and appends the
target's digests, so the distance doubles until all nodes point at the top. Records join
last. A node is the target of at most fanout ** distance others, and from 16 steps on so few
nodes are high enough to be targets that Spark broadcasts them by their measured size.

A hash takes digests as hex text, side by side. A null group is a group of its own and comes
first; the others follow in the byte order of their names. Records without an order value
come first in their group, and ties are ordered by their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.tables import ensure_checkpoint_dir

NO_GROUP, ALL_GROUPS = "-", "/"


def _hex(digest) -> Column:
    return F.lower(F.hex(digest))


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes and a colon, or `-` for null."""
    texts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*texts), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their `position` in their tree, from 0, and the tree's `size`.

    Rows are ranged over tasks first, so that no task has to sort a whole tree.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"), F.sum("n").over(Window.partitionBy("tree")).alias("size")
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.withColumn("within", within).join(starts, ["tree", "range"]).withColumn("position", F.col("first") + F.col("within") - 1).drop("range", "first", "within")


def _node(level: int) -> Column:
    return F.struct("tree", F.lit(level).alias("level"), "position")


def _runs(nodes: DataFrame, level: int, fanout: int, *carried: str) -> DataFrame:
    """Hash every run of nodes below a common parent: the parent, its digest and its `members` in order."""
    above = F.floor(F.col("position") / fanout).alias("position")
    member = F.struct("position", "digest", "node", *carried)
    grouped = nodes.where("size > 1").groupBy("tree", above).agg(
        F.ceil(F.max("size") / fanout).alias("size"), F.sort_array(F.collect_list(member)).alias("members")
    )
    digest = F.unhex(F.sha2(F.array_join(F.transform("members.digest", _hex), ""), 256))
    return grouped.select(_node(level).alias("node"), "tree", "position", "size", digest.alias("digest"), "members").checkpoint()


def _grown(nodes: DataFrame, level: int, fanout: int, *carried: str) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash nodes up to one top per tree: the runs of all levels, the tops, and the last level."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    runs, tops = [], nodes.where("size = 1").select("tree", "node", "digest")
    while largest > 1 or not runs:
        level, largest = level + 1, -(-largest // fanout)
        nodes = _runs(nodes, level, fanout, *carried)
        runs, carried = [*runs, nodes], ()
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "node", "digest"))
    return runs, tops, level


def _edges(runs: DataFrame, *carried: str) -> DataFrame:
    """Every member with the node `above` it and its `steps` there: what lies before and after it in its run."""

    def joined(members: Column) -> Column:
        return F.unhex(F.array_join(F.transform(members, lambda m: F.hex(m["digest"])), ""))

    members = runs.select(F.col("node").alias("above"), "members", F.posexplode("members").alias("place", "member"))
    before = joined(F.slice("members", F.lit(1), F.col("place"))).alias("before")
    after = joined(F.slice("members", F.col("place") + 2, F.size("members"))).alias("after")
    return members.select("member.node", "member.digest", *[f"member.{c}" for c in carried], "above", F.array(F.struct(before, after)).alias("steps"))


def _jumped(paths: DataFrame, distance: int) -> DataFrame:
    """Every node that doesn't point at the top yet points on to where its target does."""
    targets = paths.where(F.col("node.level") >= distance).select(
        F.col("node").alias("above"), F.col("above").alias("further"), F.col("steps").alias("more"), F.col("group_digest").alias("met")
    )
    moved = paths.where("above is not null").join(targets, "above", "left").select(
        "node", F.col("further").alias("above"), _appended("steps", "more").alias("steps"), F.coalesce("group_digest", "met").alias("group_digest")
    )
    return paths.where("above is null").unionByName(moved)


def _appended(steps: str, more: str) -> Column:
    return F.when(F.col(more).isNull(), F.col(steps)).otherwise(F.concat(steps, more))


def with_proofs(records: DataFrame, group: str, order: str, leaf: str, fanout: int = 3) -> DataFrame:
    """The records with `subroot`, `root` (hex text) and `proof`, bottom up.

    `leaf` names the column with the record's digest as hex text. A proof is an array of steps
    with the digests `before` and `after` the record's branch, see `folded`. All columns of
    the records travel through the shuffles, so leave out long ones. Columns named like the
    new ones are replaced.
    """
    ensure_checkpoint_dir(records.sparkSession)
    record = F.struct(*[c for c in records.columns if c not in ("subroot", "root", "proof")]).alias("record")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(NO_GROUP)).alias("tree")
    rows = records.select(tree, F.col(order).alias("order"), F.unhex(leaf).alias("digest"), record)
    leaves = _placed(rows, ["order", "digest"]).withColumn("node", _node(0)).checkpoint()
    low, tops, n_low = _grown(leaves, 0, fanout, "record")
    groups = _placed(tops.select(F.lit(ALL_GROUPS).alias("tree"), F.col("tree").alias("name"), "node", "digest"), ["name"])
    high, roots, n_levels = _grown(groups, n_low, fanout)
    top = roots.select("digest").first()
    root = F.lit(top[0].hex() if top else None)

    paths = _edges(high[0]).withColumn("group_digest", F.col("digest"))
    for runs in low[1:] + high[1:]:
        paths = paths.unionByName(_edges(runs).withColumn("group_digest", F.lit(None).cast("binary")))
    paths, distance = paths.drop("digest").checkpoint(), 1
    while distance < n_levels - 1:
        paths, distance = _jumped(paths, distance).checkpoint(), 2 * distance

    in_runs = _edges(low[0], "record").select("record", F.col("above").alias("start"), F.col("steps").alias("own"))
    alone = leaves.where("size = 1").select("record", F.col("node").alias("start"), F.expr("array()").cast(in_runs.schema["own"].dataType).alias("own"))
    onwards = paths.select(F.col("node").alias("start"), "steps", "group_digest")
    proven = in_runs.unionByName(alone).join(onwards, "start", "left")
    # Where there is one group only, its top is the root.
    subroot = F.coalesce(_hex("group_digest"), root).alias("subroot")
    return proven.select("record.*", subroot, root.alias("root"), _appended("own", "steps").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The top that follows from a record's digest and its proof, as hex text."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of the proof, bottom up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)
