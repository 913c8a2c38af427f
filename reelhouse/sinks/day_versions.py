"""Zones whose days have versions, so that an empty result can replace a full one.

A write puts its rows into a folder of its own and then adds an entry per day to the zone's
manifest, also for days without rows. Readers look up each day's latest entry and read only
the files that it names. A write that fails midway leaves no entry and is never read, and
readers that started earlier keep their version. A zone has one writer at a time.

    <zone>/files/write=<id>/snapshot_date=<day>/    the rows of one write
    <zone>/days/                                    snapshot_date, version, write, has_rows

The manifest has one row per write and day, which the calendar and the number of runs bound.
Files of earlier versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sinks.snapshots import path_exists

MANIFEST_DDL = "snapshot_date date, version long, write string, has_rows boolean"


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, f"{path}/days"):
        return spark.createDataFrame([], MANIFEST_DDL)
    return spark.read.schema(MANIFEST_DDL).parquet(f"{path}/days")


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """The latest manifest entry of every day."""
    latest = F.max(F.struct("version", "write", "has_rows")).alias("latest")
    return _manifest(spark, path).groupBy("snapshot_date").agg(latest).select("snapshot_date", "latest.*")


def stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """The days that have rows now."""
    return sorted(r.snapshot_date for r in current_versions(spark, path).where("has_rows").collect())


def store_days(rows: DataFrame, path: str, days: Iterable[dt.date], fmt: str = "parquet") -> None:
    """From now on, each of `days` holds exactly its rows in `rows`, be they none.

    Rows of other days are an error, as they would never be read. JSON keeps null fields.
    """
    spark, write = rows.sparkSession, uuid.uuid4().hex
    files = f"{path}/files/write={write}"
    days = sorted(set(days))
    writer = rows.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date")
    (writer.option("ignoreNullFields", "false").json if fmt == "json" else writer.parquet)(files)
    filled = _written_days(spark, files)
    if not filled <= set(days):
        raise ValueError(f"rows of days that are not to be stored: {sorted(filled - set(days))}")
    version = (_manifest(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    entries = spark.createDataFrame([(day, version, write, day in filled) for day in days], MANIFEST_DDL)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/days")


def _written_days(spark: SparkSession, files: str) -> set[dt.date]:
    """The days that a write made folders for."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName().partition("=") for status in listed]
    return {dt.date.fromisoformat(day) for column, _, day in names if column == "snapshot_date"}


def read_current(spark: SparkSession, path: str, ddl: str, days: Iterable[dt.date] | None = None, fmt: str = "parquet") -> DataFrame:
    """The current rows of a zone with the columns of `ddl`, of some days or all.

    `ddl` names `snapshot_date`. As text, a zone stored as JSON has one column, `value`.
    """
    current = current_versions(spark, path).where("has_rows")
    if days is not None:
        current = current.where(F.col("snapshot_date").isin(list(days)))
    folders = [f"{path}/files/write={r.write}/snapshot_date={r.snapshot_date}" for r in current.collect()]
    if not folders:
        return spark.createDataFrame([], ddl)
    schema = spark.createDataFrame([], ddl).schema
    return spark.read.format(fmt).schema(schema).option("basePath", f"{path}/files").load(folders).select(schema.names)
