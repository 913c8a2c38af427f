"""Publishing and maintenance jobs over a stored catalog and the movie feed.

* search documents of one day, their bulk request bodies and stable document ids;
* the current-title table, merged from day records and stored by id bucket so that a
  merge rewrites only the buckets it touches;
* compaction of a day-partitioned dataset into fewer files per day;
* reading zones that older runs stored in bare yyyyMMdd folders.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import day_from_path
from reelhouse.operators import movie_history as mh
from reelhouse.operators.standardize import standardize_movies, unnest_movie_results
from reelhouse.schemas import SEARCH_INDEX
from reelhouse.sinks import search
from reelhouse.sinks.snapshots import path_exists, replace_days_parquet, require_rows
from reelhouse.tables import ensure_checkpoint_dir, fresh_lake_root, read_table

BUCKET_COLUMNS = ("n_buckets", "id_bucket")


def catalog_day(catalog: DataFrame, day: dt.date) -> DataFrame:
    rows = catalog.where(F.col("snapshot_date") == F.lit(day))
    require_rows(rows.select("snapshot_date"), f"stored catalog day {day}")
    return rows


def latest_stored_day(catalog: DataFrame) -> dt.date:
    day = catalog.agg(F.max("snapshot_date")).first()[0]
    if day is None:
        raise ValueError("the stored catalog is empty")
    return day


def export_search_documents(
    catalog: DataFrame,
    day: dt.date,
    outbox_path: str,
    batch_size: int = 500,
    sender: Callable | None = None,
    index: str = SEARCH_INDEX,
) -> DataFrame:
    """One search document per catalog row of `day`, queued in bulk batches.

    Fails when the day is not stored. The bulk bodies are written to an outbox table and,
    when a sender is given, delivered through it (at least once; no document id).
    """
    documents = search.search_documents(catalog_day(catalog, day), index)
    bodies = search.bulk_bodies(documents, batch_size=batch_size, index=index)
    bodies.write.mode("overwrite").parquet(outbox_path)
    if sender is not None:
        search.deliver(documents.sparkSession.read.parquet(outbox_path), sender)
    return documents


def bulk_index_actions(
    catalog: DataFrame,
    day: dt.date,
    outbox_path: str,
    batch_size: int = 500,
    sender: Callable | None = None,
    index: str = SEARCH_INDEX,
) -> DataFrame:
    """Bulk request bodies of at most `batch_size` documents for one stored day.

    Bodies are stored in an outbox first, so a delivery retry resends the same batches.
    """
    documents = search.search_documents(catalog_day(catalog, day), index)
    search.bulk_bodies(documents, batch_size=batch_size, index=index).write.mode("overwrite").parquet(outbox_path)
    stored = documents.sparkSession.read.parquet(outbox_path)
    if sender is not None:
        search.deliver(stored, sender)
    return stored


def merge_into_current_table(spark: SparkSession, table_path: str, incoming_state: DataFrame, n_buckets: int = 64) -> None:
    """Merge a current-title state into the stored current table, by id bucket.

    Only buckets that receive ids are read and rewritten; ids are inserted or updated,
    never deleted. The merged buckets are checkpointed before they replace the stored
    ones, so the write never reads the files it replaces.

    `n_buckets` counts when the table is made: choose it so that a bucket holds some hundred
    MB. The table stores it as its outer partition column, and later merges keep to it.
    """
    exists = path_exists(spark, table_path)
    if exists:
        n_buckets = spark.read.parquet(table_path).select("n_buckets").first()["n_buckets"]
    bucket = F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
    if exists:
        touched = [r.id_bucket for r in incoming_state.select(bucket.alias("id_bucket")).distinct().collect()]
        stored = spark.read.parquet(table_path).where(F.col("id_bucket").isin(touched)).drop(*BUCKET_COLUMNS)
    else:
        stored = incoming_state.limit(0)
    ensure_checkpoint_dir(spark)
    merged = mh.merge_current_state(stored, incoming_state).withColumns({"n_buckets": F.lit(n_buckets), "id_bucket": bucket})
    replace_days_parquet(merged.checkpoint(eager=True), table_path, partition_by=BUCKET_COLUMNS)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return mh.current_titles(spark.read.parquet(table_path).drop(*BUCKET_COLUMNS))


def movie_state(movie_pages: DataFrame) -> DataFrame:
    """Current-title state of a set of captured pages."""
    return mh.current_state(mh.day_records(standardize_movies(unnest_movie_results(movie_pages))))


def compact_days(spark: SparkSession, dataset_path: str, target_file_bytes: int = 128 << 20) -> list[str]:
    """Rewrite each day of a day-partitioned Parquet dataset into fewer, larger files.

    Days already held in one file (or that cannot get fewer files) are left alone. The
    rows of the compacted days are spread over ceil(bytes / target) files per day by a
    hash of the whole row, checkpointed, and then swapped in by dynamic partition
    overwrite, so a day is replaced only once its rewrite is complete. Returns the days
    rewritten.
    """
    files_by_day = _data_files_by_partition(spark, dataset_path)
    plan = {}
    for day, files in files_by_day.items():
        total = sum(size for _, size in files)
        wanted = max(1, math.ceil(total / target_file_bytes))
        if len(files) > 1 and wanted < len(files):
            plan[day] = wanted
    if not plan:
        return []
    days = sorted(plan)
    data = spark.read.parquet(dataset_path).where(F.col("snapshot_date").isin([dt.date.fromisoformat(d) for d in days]))
    files_for_day = F.lit(1)
    for day, wanted in plan.items():
        files_for_day = F.when(F.col("snapshot_date") == F.lit(dt.date.fromisoformat(day)), F.lit(wanted)).otherwise(files_for_day)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in data.columns]), files_for_day)
    laid_out = data.withColumn("_file", spread).repartition(sum(plan.values()), "snapshot_date", "_file").drop("_file")
    ensure_checkpoint_dir(spark)
    replace_days_parquet(laid_out.checkpoint(eager=True), dataset_path)
    return days


def _data_files_by_partition(spark: SparkSession, dataset_path: str, column: str = "snapshot_date") -> dict:
    """Data files (path, bytes) per partition value, listed through the file system client."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(dataset_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    result: dict = {}
    prefix = f"{column}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        files = [
            (f.getPath().toString(), f.getLen())
            for f in fs.listStatus(status.getPath())
            if f.isFile() and not f.getPath().getName().startswith(("_", "."))
        ]
        result[name[len(prefix):]] = files
    return result


def read_dated_folders(spark: SparkSession, zone_root: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Read a zone stored as `<zone_root>/<yyyyMMdd>/...`, adding each row's snapshot_date.

    The day comes from the file's own path (`_metadata.file_path`), so folders of any day
    can be read together and the day still travels with every row.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    pattern = f"{zone_root.rstrip('/')}/[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9]"
    df = reader.parquet(pattern) if fmt == "parquet" else reader.option("multiLine", "true").json(pattern)
    return df.select("*", day_from_path(F.col("_metadata.file_path")).alias("snapshot_date"))


# Entry points over a folder of input tables.


def run_export_search_documents(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    catalog = read_table(spark, root, "catalog_history")
    day = day or latest_stored_day(catalog)
    outbox = f"{fresh_lake_root(spark, 'export')}/outbox"
    return export_search_documents(catalog, day, outbox)


def run_bulk_index_actions(spark: SparkSession, root: str, day: dt.date | None = None, batch_size: int = 500) -> DataFrame:
    catalog = read_table(spark, root, "catalog_history")
    day = day or latest_stored_day(catalog)
    outbox = f"{fresh_lake_root(spark, 'bulk')}/outbox"
    return bulk_index_actions(catalog, day, outbox, batch_size)


def run_search_document_ids(spark: SparkSession, root: str) -> DataFrame:
    return search.documents_with_ids(read_table(spark, root, "catalog_history"))


def run_upsert_current_titles(spark: SparkSession, root: str) -> DataFrame:
    table = f"{fresh_lake_root(spark, 'current')}/current_titles"
    merge_into_current_table(spark, table, movie_state(read_table(spark, root, "movie_pages")))
    return read_current_table(spark, table)
