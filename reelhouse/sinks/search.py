"""Search documents: catalog rows as JSON, stable document ids and bulk request bodies.

Documents are built by `to_json` on the executors, keeping nulls as JSON null and
integers as integers. Bulk bodies are cut per partition by `mapInPandas` without a
shuffle: each task holds at most one batch per day in memory. Delivery goes through a
caller-supplied sender on the executors; a retried task sends its batches again, so
delivery is at least once, and a document id (when requested) makes redelivery
overwrite instead of adding copies.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import CATALOG_COLUMNS, SEARCH_INDEX

DOUBLE_COLUMNS = ("popularity", "vote_average", "vote_average_tv")

BULK_SCHEMA = "snapshot_date date, batch_no bigint, n_docs int, body string"


def document_column(columns=CATALOG_COLUMNS) -> F.Column:
    """One JSON object per row with exactly the catalog columns as keys, nulls kept.

    Negative zero is written as 0.0 so that equal values always give equal text.
    """
    fields = [(F.col(c) + F.lit(0.0)).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def search_documents(catalog: DataFrame, index: str = SEARCH_INDEX) -> DataFrame:
    """One search document per catalog row, repeated rows included."""
    return catalog.select("snapshot_date", F.lit(index).alias("index"), document_column().alias("document"))


def document_id(day: F.Column, document: F.Column) -> F.Column:
    """A 64-character id from the day and the document text: SHA-256, the same on any cluster."""
    return F.sha2(F.concat_ws("\n", F.date_format(day, "yyyy-MM-dd"), document), 256)


def documents_with_ids(catalog: DataFrame) -> DataFrame:
    """Distinct (day, document) pairs with their id and the number of catalog rows giving them.

    Identical rows of one day share one id; the aggregation merges copies map-side first.
    """
    docs = catalog.select("snapshot_date", document_column().alias("document"))
    grouped = docs.groupBy("snapshot_date", "document").agg(F.count("*").alias("copies"))
    return grouped.select("snapshot_date", document_id(F.col("snapshot_date"), F.col("document")).alias("doc_id"), "document", "copies")


def action_line(index: str, doc_id: F.Column | None = None) -> F.Column:
    """The bulk action line for one document: index name, and the id when given."""
    if doc_id is None:
        return F.lit(json.dumps({"index": {"_index": index}}, separators=(",", ":")))
    return F.concat(F.lit('{"index":{"_index":' + json.dumps(index) + ',"_id":"'), doc_id, F.lit('"}}'))


def _cut_batches(batch_size: int, max_bytes: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 32
        counter = 0
        open_batches: dict = {}

        def close(day, lines):
            nonlocal counter
            counter += 1
            return (day, base + counter, len(lines), "".join(lines))

        for frame in frames:
            done = []
            for day, lines in zip(frame["snapshot_date"], frame["lines"]):
                current = open_batches.setdefault(day, [[], 0])
                size = len(lines.encode("utf-8")) if max_bytes else 0
                if current[0] and (
                    len(current[0]) >= batch_size or (max_bytes and current[1] + size > max_bytes)
                ):
                    done.append(close(day, current[0]))
                    current[0], current[1] = [], 0
                current[0].append(lines)
                current[1] += size
            if done:
                yield pd.DataFrame(done, columns=["snapshot_date", "batch_no", "n_docs", "body"])
        rest = [close(day, batch[0]) for day, batch in open_batches.items() if batch[0]]
        if rest:
            yield pd.DataFrame(rest, columns=["snapshot_date", "batch_no", "n_docs", "body"])

    return cut


def bulk_bodies(
    documents: DataFrame,
    batch_size: int = 500,
    max_bytes: int | None = None,
    index: str = SEARCH_INDEX,
    with_ids: bool = False,
) -> DataFrame:
    """Bulk request bodies of at most `batch_size` documents (and `max_bytes`, if given).

    Each body is newline-terminated lines alternating an action line and a document. A
    batch holds documents of one day from one partition; no shuffle is needed.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    action = action_line(index, F.col("doc_id") if with_ids else None)
    lines = documents.select("snapshot_date", F.concat(action, F.lit("\n"), F.col("document"), F.lit("\n")).alias("lines"))
    return lines.mapInPandas(_cut_batches(batch_size, max_bytes), BULK_SCHEMA)


def deliver(bodies: DataFrame, sender: Callable[[int, object, str], None]) -> None:
    """Send every bulk body through `sender(batch_no, snapshot_date, body)` on the executors.

    The sender must be picklable; a retried task calls it again for its batches.
    """

    def send_partition(rows):
        for row in rows:
            sender(row.batch_no, row.snapshot_date, row.body)

    bodies.foreachPartition(send_partition)


class FolderSender:
    """A sender that stores each bulk body as a file in a folder every executor can write.

    It stands in for a search service client: a batch sent twice overwrites its file.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch_no: int, snapshot_date, body: str) -> None:
        os.makedirs(self.folder, exist_ok=True)
        name = f"{snapshot_date}-{batch_no:020d}.ndjson"
        with open(os.path.join(self.folder, name), "w", encoding="utf-8") as out:
            out.write(body)
