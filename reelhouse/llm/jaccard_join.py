"""Find documents whose sets of word shingles are nearly the same, and their linked classes.

Two documents link when their sets' Jaccard similarity reaches a percentage. The join is
exact, and its work follows the number of documents rather than the number of pairs:

1. A shingle that only one document has can't be shared. A document with too many of them
   links with nothing; most documents end here, after counting a fixed part of the
   shingles.
2. Documents with equal sets collapse to one. Each remaining set is ordered from its rarest
   shingle to its most frequent; linked sets share a shingle of their first few (the prefix).
3. Sets with the same prefix and size form a group, and groups that share a prefix shingle
   are compared by size and position.
4. Group members are verified against the whole sets. The first round compares every member
   with one hub per shingle only, the set whose shingles are the most common, which joins
   the members of large families of near copies.
   The second compares the pairs that are still in different classes and whose profiles (see
   `shingle_sets`) allow a link, so that no link between classes is missed and none inside
   a class is spelled out.

Texts that are null or have no words have an empty set and link with nothing, not even with
each other. Rows that repeat an id count as one document with several texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.id_filter import split_by_ids
from reelhouse.llm.shingle_sets import shingle_set
from reelhouse.operators.components import smallest_reachable
from reelhouse.tables import ensure_checkpoint_dir


def _drop_finished_shuffles(documents: DataFrame) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so when the driver's JVM collects garbage, which may be long after.
    """
    documents.sparkSession.sparkContext._jvm.System.gc()


def _counted(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, n_alone, keys): set size, how many counted shingles no other row has, and the sets' keys.

    Only the shingles whose hash divides by `one_in` are counted. That leaves enough to rule
    out a document of mostly unshared text, and never rules out one that has a link.
    """
    one_in = max(1, int(60 / (100 - percent))) if percent < 100 else 8
    sets = documents.select("id", shingle_set(F.col("text"), width, one_in).alias("s")).select("id", "s.*")
    # One more entry, without a shingle, carries the row's own id and key.
    entries = sets.select("id", "n_shingles", "key", F.explode(F.array_append("hashes", F.lit(None).cast("long"))).alias("shingle"))
    own = F.col("shingle").isNull()
    owners = entries.groupBy(
        "shingle", F.when(own, F.col("id")).alias("own_id"), F.when(own & (F.col("n_shingles") > 0), F.col("key")).alias("key")
    ).agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
    return (
        owners.where("shingle is null or n_rows = 1")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.count("shingle").alias("n_alone"), F.collect_set("key").alias("keys"))
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n_shingles, oddity, prefix): the shared shingles among the first n - ceil(p n) + 1, rarest first.

    Each comes with its position in the whole ordered set. Sets without any are left out.
    `oddity` is smallest for the sets whose shingles most other sets have too.
    """
    entries = sets.select("id", "n_shingles", F.explode("hashes").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1").checkpoint()
    length = F.expr(f"n_shingles - cast(ceil(n_shingles * {percent} / 100) as int) + 1")
    ordered = (
        entries.join(shared, "shingle")
        .groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_set(F.struct("frequency", "shingle"))).alias("ordered"))
        .withColumn("n_alone", F.col("n_shingles") - F.size("ordered"))
        .withColumn("n_kept", F.least(length - F.col("n_alone"), F.size("ordered")))
        .where("n_kept > 0")
    )
    commonness = F.aggregate("ordered", F.lit(0.0), lambda total, s: total + F.log2(s["frequency"]))
    return ordered.select(
        "id",
        "n_shingles",
        (-commonness / F.col("n_shingles")).alias("oddity"),
        F.transform(
            F.slice("ordered", 1, F.col("n_kept")),
            lambda s, i: F.struct(s["shingle"].alias("shingle"), (F.col("n_alone") + i + 1).alias("position")),
        ).alias("prefix"),
    )


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can still be similar enough, by their sizes and a shared shingle's positions."""
    return F.expr(
        f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles) and "
        f"{100 + percent} * (1 + least({a}.n_shingles - {a}.position, {b}.n_shingles - {b}.position))"
        f" >= {percent} * ({a}.n_shingles + {b}.n_shingles)"
    )


def _differ_little(a: str, b: str, percent: int) -> Column:
    """Whether two sets' profiles leave room for a link; unknown profiles do."""
    difference = F.expr(f"aggregate(zip_with({a}.profile, {b}.profile, (x, y) -> abs(x - y)), 0, (total, d) -> total + d)")
    allowed = F.expr(f"{100 - percent} * ({a}.n_shingles + {b}.n_shingles)")
    return F.coalesce((100 + percent) * difference <= allowed, F.lit(True))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("src"), F.col("n_shingles").alias("n_src"), F.col("hashes").alias("src_hashes"))
    right = sets.select(F.col("id").alias("dst"), F.col("n_shingles").alias("n_dst"), F.col("hashes").alias("dst_hashes"))
    common = F.size(F.array_intersect("src_hashes", "dst_hashes"))
    return (
        pairs.join(left, "src")
        .join(right, "dst")
        .select("src", "dst", "n_src", "n_dst", common.alias("common"))
        .where(f"100 * common >= {percent} * (n_src + n_dst - common)")
        .select("src", "dst")
    )


def _with_classes(ids: DataFrame, links: DataFrame) -> DataFrame:
    """`ids` with the column `class`: the smallest id reachable by the links."""
    classes = smallest_reachable(links).select(F.col("node").alias("id"), F.col("component").alias("class"))
    return ids.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between distinct sets, enough of them to connect all that are connected."""
    prefixes = _prefixes(sets, percent)
    group = F.min(F.struct("oddity", "id")).over(Window.partitionBy("n_shingles", "prefix"))["id"]
    members = prefixes.select("id", "n_shingles", "oddity", "prefix", group.alias("group")).checkpoint()
    _drop_finished_shuffles(sets)
    entries = members.where("id = group").select("group", "n_shingles", "oddity", F.inline("prefix"))
    in_groups, _ = split_by_ids(sets, "id", members)
    pool = in_groups.join(members.select("id"), "id", "left_semi").select("id", "n_shingles", "profile", "hashes").checkpoint()

    # The set with the fewest odd shingles is the likeliest to be near the others.
    hubs = entries.groupBy("shingle").agg(
        F.min(F.struct("oddity", "group"))["group"].alias("hub"), F.min("n_shingles").alias("smallest")
    )
    # A shingle that comes late in a set leaves no room for a link, unless some other set is small enough.
    in_reach = F.expr(f"{100 + percent} * (1 + n_shingles - position) >= {percent} * (n_shingles + smallest)")
    entries = entries.join(hubs, "shingle").where(in_reach).drop("oddity", "smallest").checkpoint()
    # Every member meets the hubs, as it may be near them and yet not near its own lead.
    to_hub = members.join(entries.select("group", "hub").distinct(), "group").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    to_lead = members.select(F.col("id").alias("src"), F.col("group").alias("dst"))
    first = _verified(to_hub.unionByName(to_lead).where("src <> dst").distinct(), pool, percent).checkpoint()

    profiles = pool.select("id", "profile").distinct()
    classed = _with_classes(members.select("id", "group", "n_shingles"), first).join(profiles, "id").checkpoint()
    # A group has a profile if all its members have the same.
    spans = classed.groupBy("group").agg(
        F.min("class").alias("low"), F.max("class").alias("high"),
        F.when(F.min("profile") == F.max("profile"), F.min("profile")).alias("profile"),
    )
    # Groups that share a shingle with a group of another class, by shingle.
    spread = entries.join(spans, "group").checkpoint()
    mixed = spread.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
    open_entries = spread.join(mixed.select("shingle"), "shingle").checkpoint()
    different = F.expr("not (a.low = a.high and b.low = b.high and a.low = b.low)")
    across = (
        open_entries.alias("a")
        .join(
            open_entries.alias("b"),
            F.expr("a.shingle = b.shingle and a.group < b.group")
            & different & _may_link("a", "b", percent) & _differ_little("a", "b", percent),
        )
        .select(F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b"))
        .distinct()
    )
    # Members of one group share no shingle before their prefix, which may already rule out their links.
    split = spread.alias("a").where(F.expr("a.low < a.high") & _may_link("a", "a", percent))
    within = split.select(F.col("group").alias("group_a"), F.col("group").alias("group_b")).distinct()
    pairs = across.unionByName(within).join(classed.alias("a"), F.expr("group_a = a.group"))
    rest = pairs.join(
        classed.alias("b"),
        F.expr("group_b = b.group and a.class <> b.class and (group_a <> group_b or a.id < b.id)")
        & _differ_little("a", "b", percent),
    ).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
    return first.unionByName(_verified(rest, pool, percent))


def similar_documents(documents: DataFrame, id_column: str, text_column: str, width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per document.

    `component_id` is the smallest id that links reach, the document's own included.
    `width` is the number of words in a shingle and `percent` the least similarity of a link.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = _counted(rows, width, percent).checkpoint()
    _drop_finished_shuffles(documents)
    possible = counted.where(f"n_shingles > 0 and 100 * (n_shingles - n_alone) >= {percent} * n_shingles")
    # Copies collapse to the smallest id; the others link to it and are not looked at again.
    keyed = possible.select("id", F.explode("keys").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("id").alias("first_id")).checkpoint()
    copies = keyed.join(firsts, "key").select(F.col("id").alias("src"), F.col("first_id").alias("dst")).where("src <> dst")
    first_ids = firsts.select(F.col("first_id").alias("id")).distinct()
    texts, _ = split_by_ids(rows, "id", first_ids)
    texts = texts.join(first_ids, "id", "left_semi").select("id", "text").distinct()
    sets = texts.select("id", shingle_set(F.col("text"), width).alias("s")).select("id", "s.*").where("n_shingles > 0").checkpoint()
    _drop_finished_shuffles(documents)
    links = copies.unionByName(_links(sets, percent))
    found = _with_classes(counted.select("id", "n_shingles"), links)
    return found.select(F.col("id").alias(id_column), F.col("n_shingles").cast("long").alias("n_shingles"), F.col("class").alias("component_id"))
