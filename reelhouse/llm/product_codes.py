"""Compress vectors to short codes: cut them into parts and name each part's nearest codebook entry.

The codebooks are learned by Lloyd's rounds over cover trees. Every task cuts its vectors
into blocks of bounded size and builds one tree per block and part. A node of a tree covers
its points within a radius, and its children do so within half of it. In each round, a node
whose centre is nearer to one entry than to any other by more than twice its radius goes to
that entry whole, with a sum that two cumulative sums give; only the other nodes descend,
down to exact comparisons of single points. The trees are stored once and serve all rounds.
Only sums per entry leave a task, so no vector is shuffled.

Components become integers, floor(scale * x), and all distances and means are exact. Ties go
to the entry with the lower index.

Vectors that are null or empty, or hold null or non-finite components, take no part, nor do
those of another length than the most frequent one. Where the length is no multiple of the
number of parts, zeros fill up the last ones. Scaled components beyond 2**24 count as that,
which keeps all sums within 64 bits. Rows that repeat an id each get their own code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.tables import ensure_checkpoint_dir

BLOCK_ROWS, LEAF_POINTS, LARGEST = 8_192, 32, 1 << 24
TREE_DDL = "array<struct<order: array<int>, start: array<int>, end: array<int>, radius: array<double>, children: array<int>>>"


@dataclass
class CoverTree:
    """A tree over points, whose order keeps each node's points side by side, its centre first.

    Node i holds the points start[i] to end[i] of that order. Its children are the nodes
    children[i] to children[i + 1], none for a leaf.
    """

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    children: np.ndarray


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every entry, in integers."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def build_tree(points: np.ndarray) -> CoverTree:
    """Nodes come level by level. A node stays a leaf if it has few points or all are equal."""
    order = np.arange(len(points))
    start, end, children = [0], [len(points)], []
    radius = [float(np.sqrt(_squares(points, points[:1]).max()))]
    node = 0
    while node < len(start):
        children.append(len(start))
        first, last = start[node], end[node]
        if last - first > LEAF_POINTS and radius[node] > 0:
            members = order[first:last]
            spots = points[members]
            child, away = np.full(len(members), -1), np.zeros(len(members))
            centres = [0]
            while True:
                distance = np.sqrt(((spots - spots[centres[-1]]) ** 2).sum(axis=1))
                near = (child < 0) & (distance <= radius[node] / 2)
                child[near], away[near] = len(centres) - 1, distance[near]
                uncovered = child < 0
                if not uncovered.any():
                    break
                centres.append(int(uncovered.argmax()))
            # The first uncovered point becomes a centre, so a stable sort keeps centres first.
            order[first:last] = members[np.argsort(child, kind="stable")]
            bounds = first + np.concatenate([[0], np.bincount(child).cumsum()])
            reach = np.zeros(len(centres))
            np.maximum.at(reach, child, away)
            start += bounds[:-1].tolist()
            end += bounds[1:].tolist()
            radius += reach.tolist()
        node += 1
    return CoverTree(order, np.array(start), np.array(end), np.array(radius), np.array([*children, len(start)]))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def assign_subtrees(tree: CoverTree, ordered: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, entry) of ranges that cover all points, which are given in the tree's order."""
    distinct, index = np.unique(entries, axis=0, return_index=True)
    distinct, index = distinct[np.argsort(index)], np.sort(index)  # of equal entries, the first serves
    found, nodes = [], np.array([0])
    while len(nodes):
        squares = _squares(ordered[tree.start[nodes]], distinct)
        best = squares.argmin(axis=1)
        near = np.sqrt(squares[np.arange(len(nodes)), best])
        squares[np.arange(len(nodes)), best] = np.iinfo(np.int64).max
        second, radius = np.sqrt(squares.min(axis=1)), tree.radius[nodes]
        # The margin covers the rounding of square roots.
        whole = (radius == 0) | (near + 2 * radius < second * (1 - 1e-9))
        found.append((tree.start[nodes[whole]], tree.end[nodes[whole]], index[best[whole]]))
        nodes = nodes[~whole]
        is_leaf = tree.children[nodes] == tree.children[nodes + 1]
        single = _ranges(tree.start[nodes[is_leaf]], tree.end[nodes[is_leaf]])
        found.append((single, single + 1, index[_squares(ordered[single], distinct).argmin(axis=1)]))
        nodes = _ranges(tree.children[nodes[~is_leaf]], tree.children[nodes[~is_leaf] + 1])
    return tuple(np.concatenate(column) for column in zip(*found))


def _scaled(vectors: pa.Array, scale: int, n_parts: int) -> np.ndarray:
    """The vectors' integer components, by row, part and position."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % n_parts))).reshape(len(vectors), n_parts, -1)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _grow_trees(scale: int, n_parts: int):
    """Turns rows (id, kept, vector) into blocks: one row each, with its trees."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, kept, vectors = (rows[name].chunk(0) for name in ("id", "kept", "vector"))
        points = _scaled(vectors, scale, n_parts)
        trees = [vars(build_tree(points[:, part])) for part in range(n_parts)]
        columns = [_one_list(ids), _one_list(kept), _one_list(pa.array(points.ravel(), pa.int32()))]
        fields = {name: [tree[name] for tree in trees] for name in trees[0]}
        types = {name: pa.list_(pa.float64() if name == "radius" else pa.int32()) for name in fields}
        packed = pa.StructArray.from_arrays([pa.array(v, types[name]) for name, v in fields.items()], list(fields))
        return pa.RecordBatch.from_arrays([*columns, _one_list(packed)], ["ids", "kept", "points", "trees"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(first, BLOCK_ROWS)
                if n_waiting + piece.num_rows > BLOCK_ROWS:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, n_waiting = [], 0
                waiting.append(piece)
                n_waiting += piece.num_rows
        if n_waiting:
            yield block(pa.Table.from_batches(waiting))

    return blocks


def _stored(batches: Iterator[pa.RecordBatch], n_parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[CoverTree]]]:
    """Every block by itself, with its points and trees."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            points = row["points"].flatten().to_numpy().astype(np.int64).reshape(len(row["ids"].flatten()), n_parts, -1)
            trees = row["trees"].flatten()
            yield row, points, [CoverTree(**{k: trees.field(k)[part].values.to_numpy() for k in CoverTree.__annotations__}) for part in range(n_parts)]


def _entry_sums(codebooks: np.ndarray):
    """Turns blocks into (place, total): the task's sums and counts, laid out like the codebooks."""
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for _, points, trees in _stored(batches, n_parts):
            for part, tree in enumerate(trees):
                ordered = points[tree.order, part]
                start, end, entry = assign_subtrees(tree, ordered, codebooks[part])
                running = np.concatenate([np.zeros((1, width), np.int64), ordered.cumsum(axis=0)])
                np.add.at(totals[part], entry, np.column_stack([running[end] - running[start], end - start]))
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

    return sums


def _codes(codebooks: np.ndarray):
    """Turns blocks back into rows, each with its code and error."""
    n_parts = len(codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, trees in _stored(batches, n_parts):
            codes, errors = np.zeros((len(points), n_parts), np.uint8), np.zeros(len(points), np.int64)
            for part, tree in enumerate(trees):
                start, end, entry = assign_subtrees(tree, points[tree.order, part], codebooks[part])
                codes[tree.order[_ranges(start, end)], part] = np.repeat(entry, end - start)
                errors += ((points[:, part] - codebooks[part][codes[:, part]]) ** 2).sum(axis=1)
            digits = pa.array([code.tobytes().hex() for code in codes], pa.string())
            yield pa.RecordBatch.from_arrays([row["ids"].flatten(), row["kept"].flatten(), digits, pa.array(errors)], ["id", "kept", "code", "error"])

    return coded


def compress(
    vectors: DataFrame, id_column: str, vector_column: str, kept_column: str, n_parts: int = 16, n_entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, (id, kept, code, error), and the codebooks, by part, entry and position.

    Every part's codebook starts as that part of the vectors with the smallest ids. `code` has
    two hex digits per part. `error` is the squared distance between the scaled vector and
    what its code stands for. `kept_column` comes along unchanged.
    """
    if n_entries > 256:
        raise ValueError("a code has room for 256 entries per part")
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(kept_column).alias("kept"), F.col(vector_column).alias("vector"))
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(~unusable & (F.size("vector") > 0))
    sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("vector") == (sizes["n"] if sizes else 0))

    kept_type = rows.schema["kept"].dataType.simpleString()
    blocks = valid.mapInArrow(_grow_trees(scale, n_parts), f"ids array<long>, kept array<{kept_type}>, points array<int>, trees {TREE_DDL}").checkpoint()
    first = valid.orderBy(F.asc_nulls_last("id"), "vector").limit(n_entries).select("vector").collect()
    start = pa.array([list(r["vector"]) for r in first] or [[0.0]], pa.list_(pa.float64()))
    codebooks = _scaled(start, scale, n_parts).transpose(1, 0, 2).copy()
    n_parts, n_found, width = codebooks.shape
    for _ in range(rounds):
        totals = np.zeros((n_parts, n_found, width + 1), np.int64)
        for r in blocks.mapInArrow(_entry_sums(codebooks), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            totals.flat[r["place"]] = r["total"]
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return blocks.mapInArrow(_codes(codebooks), f"id long, kept {kept_type}, code string, error long"), codebooks
