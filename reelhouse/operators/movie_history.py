"""A movie's life on the now-playing list: day records, current titles, versions and trends.

The unit is the *day record*: one standard record per movie id and snapshot day, chosen
among that day's captures by the highest popularity (null lowest), then the smallest
page_key, then the smallest position. Every report below starts from day records, so
repeated page captures never count twice.

Per-id windows are bounded by the number of days a movie is listed. Per-day rankings
never sort a whole day in one task: candidates are first cut to the top k inside hashed
sub-groups of the day, then ranked among themselves (`top_k_with_ties`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_FIELDS = ("title", "release_date", "overview", "popularity", "vote_average", "vote_count", "image", "language", "genres")
TRACKED_FIELDS = ("title", "release_date", "overview", "image", "language", "genres")


def _record_rank(popularity: Column, page_key: Column, position: Column) -> list[Column]:
    """Struct fields that order captures of one day: larger is better."""
    return [
        popularity.isNotNull().alias("r_has_pop"),
        popularity.alias("r_pop"),
        (-page_key).alias("r_page"),
        (-position).alias("r_pos"),
    ]


def day_records(standard_movies: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """One record per (id, snapshot_date) among standard movie rows with a non-null id.

    Keeps the ordering fields (r_*) so that records of different runs can be merged;
    `extra_fields` are carried along from the chosen row.
    """
    fields = (*RECORD_FIELDS, *extra_fields)
    with_id = standard_movies.where(F.col("id").isNotNull())
    best = F.max(
        F.struct(
            *_record_rank(F.col("popularity"), F.col("page_key"), F.col("position")),
            *[F.col(c) for c in fields],
        )
    )
    grouped = with_id.groupBy("id", "snapshot_date").agg(best.alias("rec"))
    return grouped.select(
        "id",
        "snapshot_date",
        *[F.col(f"rec.{c}").alias(c) for c in fields],
        *[F.col(f"rec.{c}").alias(c) for c in ("r_has_pop", "r_pop", "r_page", "r_pos")],
    )


CURRENT_STATE_COLUMNS = ("id", "latest", "first_seen", "last_seen", "seen_days")


def current_state(records: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable current-title state per id from day records.

    `latest` is the record of the latest day (ties on a day resolved by the record order);
    `seen_days` is the set of days the id was listed, bounded by the calendar.
    """
    latest = F.struct(
        F.col("snapshot_date").alias("day"),
        F.col("r_has_pop"),
        F.col("r_pop"),
        F.col("r_page"),
        F.col("r_pos"),
        *[F.col(c) for c in (*RECORD_FIELDS, *extra_fields)],
    )
    return records.groupBy("id").agg(
        F.max(latest).alias("latest"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.array_sort(F.collect_set("snapshot_date")).alias("seen_days"),
    )


def merge_current_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two current-title states: ids are inserted or updated, never deleted.

    The merge is associative and commutative, so merging days in any batches, in any
    order, or twice, gives the same state.
    """
    both = stored.select(*CURRENT_STATE_COLUMNS).unionByName(incoming.select(*CURRENT_STATE_COLUMNS))
    return both.groupBy("id").agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_days")))).alias("seen_days"),
    )


def current_titles(state: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """The current table: one row per id with the latest record and its listing span."""
    return state.select(
        "id",
        *[F.col(f"latest.{c}").alias(c) for c in (*RECORD_FIELDS, *extra_fields)],
        "first_seen",
        "last_seen",
        F.size("seen_days").cast("int").alias("days_seen"),
    )


def title_version_history(records: DataFrame) -> DataFrame:
    """Versions of each movie's descriptive attributes with their validity ranges.

    Walking an id's days in order, a day whose tracked attributes differ (null-safe) from
    the previous record opens a new version.
    """
    by_id = Window.partitionBy("id").orderBy("snapshot_date")
    same_as_previous = F.lit(True)
    for c in TRACKED_FIELDS:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(by_id))
    opens = F.when(F.lag("snapshot_date").over(by_id).isNull(), 1).when(same_as_previous, 0).otherwise(1)
    numbered = records.withColumn("opens", opens).withColumn(
        "version", F.sum("opens").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    openings = numbered.where(F.col("opens") == 1)
    by_version = Window.partitionBy("id").orderBy("version")
    return openings.select(
        "id",
        "version",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(by_version).alias("valid_to"),
        F.lead("snapshot_date").over(by_version).isNull().alias("is_current"),
        *TRACKED_FIELDS,
    )


def fill_missing_details(records: DataFrame) -> DataFrame:
    """Day records with missing details taken from the latest earlier record that had them.

    Null, '' and [] are missing. Every column is filled by itself, so values may come from
    different days; `filled` names the columns. Votes and popularity change by the day and
    are never filled.
    """
    earlier = Window.partitionBy("id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)

    def present(name: str) -> Column:
        is_empty = F.size(name) == 0 if name == "genres" else F.col(name) == ""
        return F.when(~is_empty, F.col(name))

    known = {name: F.last(present(name), ignorenulls=True).over(earlier) for name in TRACKED_FIELDS}
    looked_up = records.withColumns({f"known_{name}": value for name, value in known.items()})
    is_filled = {name: present(name).isNull() & F.col(f"known_{name}").isNotNull() for name in TRACKED_FIELDS}
    names = F.array_compact(F.array(*[F.when(is_filled[name], F.lit(name)) for name in TRACKED_FIELDS]))
    values = [F.when(is_filled[c], F.col(f"known_{c}")).otherwise(F.col(c)).alias(c) if c in TRACKED_FIELDS else F.col(c) for c in RECORD_FIELDS]
    return looked_up.select("id", "snapshot_date", *values, names.alias("filled"))


def movie_run_lengths(standard_movies: DataFrame) -> DataFrame:
    """How long each movie stays listed and when it peaked."""
    with_id = standard_movies.where(F.col("id").isNotNull())
    peak = F.max(F.struct(F.col("popularity").alias("p"), (-F.unix_date("snapshot_date")).alias("neg_day")))
    grouped = with_id.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").cast("int").alias("days_listed"),
        peak.alias("peak"),
    )
    return grouped.select(
        "id",
        "first_seen",
        "last_seen",
        "days_listed",
        (F.floor(F.datediff("last_seen", "first_seen") / 7) + 1).cast("int").alias("span_weeks"),
        F.col("peak.p").alias("peak_popularity"),
        F.when(F.col("peak.p").isNotNull(), F.date_from_unix_date(-F.col("peak.neg_day"))).alias("peak_day"),
    )


def popularity_trend(records: DataFrame) -> DataFrame:
    """Popularity against the movie's previous listed day."""
    by_id = Window.partitionBy("id").orderBy("snapshot_date")
    with_prev = records.select(
        "id",
        "snapshot_date",
        "popularity",
        F.lag("snapshot_date").over(by_id).alias("prev_day"),
        F.lag("popularity").over(by_id).alias("prev_popularity"),
    )
    change = F.col("popularity") - F.col("prev_popularity")
    return with_prev.withColumn("change", change).withColumn(
        "pct_change", F.when(F.col("prev_popularity") != 0, F.col("change") / F.col("prev_popularity"))
    )


def top_k_with_ties(df: DataFrame, group: str, score: str, k: int, sub_groups: int = 64, key: str = "id") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly higher score) is at most k.

    A row in the top k of its group is also in the top k of any subset of the group, so
    each group is first cut inside `sub_groups` hashed slices, and only those candidates
    are ranked per group. No task ever sorts more than k-plus-ties rows per slice.
    """
    slice_id = F.pmod(F.xxhash64(F.col(key)), F.lit(sub_groups))
    in_slice = Window.partitionBy(group, "_slice").orderBy(F.col(score).desc())
    candidates = df.withColumn("_slice", slice_id).withColumn("_r", F.rank().over(in_slice)).where(F.col("_r") <= k)
    in_group = Window.partitionBy(group).orderBy(F.col(score).desc())
    ranked = candidates.withColumn("rank", F.rank().over(in_group).cast("int")).where(F.col("rank") <= k)
    return ranked.drop("_slice", "_r")


def top_movies_per_day(records: DataFrame, k: int = 20) -> DataFrame:
    """The k most popular movies of each day, ties at the cut included."""
    scored = records.where(F.col("popularity").isNotNull()).select("snapshot_date", "id", "title", "popularity")
    return top_k_with_ties(scored, "snapshot_date", "popularity", k).select("snapshot_date", "id", "rank", "title", "popularity")


def previous_days(movie_pages: DataFrame) -> DataFrame:
    """Each captured day with the latest earlier captured day (one row per calendar day)."""
    days = movie_pages.select("snapshot_date").distinct()
    ordered = Window.orderBy("snapshot_date")
    return days.select("snapshot_date", F.lag("snapshot_date").over(ordered).alias("prev_day")).where(
        F.col("prev_day").isNotNull()
    )


def new_titles_per_day(records: DataFrame, movie_pages: DataFrame) -> DataFrame:
    """Ids listed on a day but not on the previous captured day."""
    listed = records.select("snapshot_date", "id", "title")
    current = listed.join(F.broadcast(previous_days(movie_pages)), "snapshot_date")
    before = listed.select(F.col("snapshot_date").alias("prev_day"), "id")
    return current.join(before, ["prev_day", "id"], "left_anti").select("snapshot_date", "id", "title")


def dropped_titles_per_day(records: DataFrame, movie_pages: DataFrame) -> DataFrame:
    """Ids listed on the previous captured day but not on the day."""
    listed = records.select(F.col("snapshot_date").alias("prev_day"), "id", F.col("title").alias("last_title"))
    carried = listed.join(F.broadcast(previous_days(movie_pages)), "prev_day")
    today = records.select("snapshot_date", "id")
    return carried.join(today, ["snapshot_date", "id"], "left_anti").select("snapshot_date", "id", "last_title")


def genre_pairs(genres: Column) -> Column:
    """Unordered pairs of distinct non-null genre ids within one array (smaller id first)."""
    ids = F.array_sort(F.array_distinct(F.filter(genres, lambda g: g.isNotNull())))
    n = F.size(ids)
    firsts = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(
        F.transform(
            firsts,
            lambda i: F.transform(
                F.slice(ids, i + 1, n), lambda b: F.struct(F.element_at(ids, i).alias("genre_a"), b.alias("genre_b"))
            ),
        )
    )


def genre_cooccurrence(records: DataFrame) -> DataFrame:
    """Day records tagged with both genres of each pair."""
    pairs = records.select(F.explode(genre_pairs(F.col("genres"))).alias("pair"))
    return pairs.groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b")).agg(
        F.count("*").alias("n_records")
    )
