"""Dated zones: write days so that a rerun replaces exactly the days it carries.

Every stored zone is partitioned by its day column. Writes use dynamic partition
overwrite as a per-write option, so only the partitions present in the written frame are
replaced and every other day stays byte for byte as it was, whatever the session's
default overwrite mode. Spark stages the new files and swaps each partition in at commit,
so readers never see a half-written day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_days_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ("snapshot_date",)) -> None:
    """Store `df` as Parquet, replacing only the partitions it contains.

    Rows are first brought together by partition, so that a day gets a few files of good size
    and not one from every task; Spark splits days that are too large for one.
    """
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days_json(df: DataFrame, path: str, partition_by: Sequence[str] = ("snapshot_date",)) -> None:
    """Store `df` as JSON Lines keeping null fields, replacing only the partitions it contains."""
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(*partition_by)
        .json(path)
    )


def replace_days_without_records(spark: SparkSession, path: str, days: Sequence) -> None:
    """Leave days of a JSON Lines zone without records.

    The other writes replace only days that they have rows of. Here a blank line, which
    readers skip, takes the place of a day's old records.
    """
    if days:
        (
            spark.createDataFrame([("", day) for day in days], "value string, snapshot_date date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .text(path)
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_days(spark: SparkSession, path: str, ddl: str, days: Sequence | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a dated zone with its declared schema, optionally only some days.

    The day filter prunes partitions at planning time, so other days are never listed.
    """
    reader = spark.read.schema(ddl)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    if days is not None:
        df = df.where(F.col("snapshot_date").isin(list(days)))
    return df


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when `df` is empty; used to refuse a day that a feed lacks."""
    if df.isEmpty():
        raise ValueError(f"no rows for {what}")
