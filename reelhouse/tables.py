"""Access to the input tables and to the shared work area of a run.

Input tables are Parquet datasets named `<root>/<name>.parquet`. Jobs that store zones
write below a lake root they are given; the plan-level entry points derive a fresh lake
root from the cluster's shared checkpoint folder (`spark.checkpoint.dir`, or else the
warehouse folder), which every executor can reach and which survives the loss of any one
machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "feed_responses",
    "movie_pages",
    "episode_entries",
    "formatted_lines",
    "catalog_history",
    "capture_log",
    "genre_list",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; filters and projections are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows that are costly to parse out to as many tasks as the session asks for.

    The setting `spark.reelhouse.parseTasks` names their number; it helps where a table is
    stored in fewer splits than the cluster has cores. Unset, rows stay where they were read.
    """
    tasks = df.sparkSession.conf.get("spark.reelhouse.parseTasks", None)
    return df.repartition(int(tasks)) if tasks else df


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of raw JSON text (captured bodies, formatted lines), see `spread`."""
    return spread(read_table(spark, root, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by the session.

    It is the checkpoint folder (`spark.checkpoint.dir`, or the context's checkpoint
    directory). When the session names none, the warehouse folder
    (`spark.sql.warehouse.dir`), where the session keeps its managed tables, is used.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
        folder = f"{warehouse.rstrip('/')}/reelhouse-work"
    return folder.rstrip("/")


def fresh_lake_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty lake root below the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/reelhouse-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable: point the context at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
    return shared_folder(spark)
