"""Nearest neighbours by inner product, through a robust-pruned graph per shard of vectors.

Vectors are dealt out to shards of bounded size. In each shard, every vector gets directed
edges to a few others: a greedy search from the shard's middle proposes neighbours, and
robust pruning drops a proposal that is much closer to a kept neighbour than to the vector
itself. The edges that stay lead in different directions, so a beam search finds its way
from the middle to the surroundings of any query. Queries visit every shard in blocks of
bounded size; the best of all shards are kept.

For the graph, vectors get one more component that makes all lengths equal. The closest
vector is then the one with the largest inner product. Results are scored with the original
vectors in double precision.

Equal vectors share one node, which keeps as many of their smallest ids as one result can
hold. Vectors that are null, empty, zero, or have null or non-finite components take no
part, nor do those of another length than the most frequent one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_QUERIES = 8_192, 8_192


@dataclass
class Graph:
    """`neighbours[i]` are the nodes that i has edges to, filled up with i itself."""

    vectors: np.ndarray
    neighbours: np.ndarray
    entry: int


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of each query (n, d) with its own vectors (n, m, d)."""
    return np.matmul(vectors, queries[:, :, None])[:, :, 0]


def beam_search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, products) of the `width` nearest nodes found for every query, nearest first.

    All queries move together: each step expands the nearest node of every beam that has not
    been expanded, until no beam has any left. Free places have the product minus infinity.
    """
    n, rows = len(queries), np.arange(len(queries))
    nodes = np.full((n, width), -1)
    products = np.full((n, width), -np.inf, np.float32)
    nodes[:, 0], products[:, 0] = graph.entry, queries @ graph.vectors[graph.entry]
    expanded = np.zeros((n, width), bool)
    while True:
        waiting = np.where(expanded, -np.inf, products)
        nearest = waiting.argmax(axis=1)
        active = rows[np.isfinite(waiting[rows, nearest])]
        if not len(active):
            order = np.argsort(-products, axis=1, kind="stable")
            return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(products, order, axis=1)
        expanded[active, nearest[active]] = True
        proposed = graph.neighbours[nodes[active, nearest[active]]]
        known = (proposed[:, :, None] == nodes[active][:, None, :]).any(axis=2)
        near = np.where(known, -np.inf, _products(queries[active], graph.vectors[proposed]))
        all_nodes = np.concatenate([nodes[active], proposed], axis=1)
        all_products = np.concatenate([products[active], near], axis=1, dtype=np.float32)
        all_expanded = np.concatenate([expanded[active], np.zeros_like(known)], axis=1)
        kept = np.argpartition(-all_products, width - 1, axis=1)[:, :width]
        nodes[active] = np.take_along_axis(all_nodes, kept, axis=1)
        products[active] = np.take_along_axis(all_products, kept, axis=1)
        expanded[active] = np.take_along_axis(all_expanded, kept, axis=1)


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """At most `degree` diverse neighbours for each point, from its row of candidates.

    From the nearest on, a candidate stays unless a neighbour that stays is closer to it,
    by the factor `slack`, than the point is. Free places hold the point itself. Candidates
    below zero are free places, too.
    """
    square = float(vectors[0] @ vectors[0])  # the same for all
    candidates = np.sort(np.where(candidates < 0, points[:, None], candidates), axis=1)
    useless = candidates == points[:, None]
    useless[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    away = np.where(useless, np.inf, square - _products(vectors[points], vectors[candidates]))
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    spots = vectors[candidates]
    between = square - np.matmul(spots, spots.transpose(0, 2, 1))
    open_ = np.isfinite(away)
    found = np.repeat(points[:, None], degree, axis=1)
    n_found = np.zeros(len(points), int)
    for i in range(candidates.shape[1]):
        taken = np.flatnonzero(open_[:, i] & (n_found < degree))
        found[taken, n_found[taken]] = candidates[taken, i]
        n_found[taken] += 1
        open_[taken] &= slack**2 * between[taken, i] > away[taken]
    return found


def _incoming(neighbours: np.ndarray, limit: int) -> np.ndarray:
    """For every node, up to `limit` nodes with an edge to it; free places are -1."""
    n, degree = neighbours.shape
    order = np.argsort(neighbours, axis=None, kind="stable")
    ends, starts = neighbours.ravel()[order], order // degree
    place = np.arange(len(ends)) - np.searchsorted(ends, ends)
    found = np.full((n, limit), -1)
    found[ends[place < limit], place[place < limit]] = starts[place < limit]
    return found


def build_graph(vectors: np.ndarray, degree: int = 32, width: int = 64, slack: float = 1.2, seed: int = 5) -> Graph:
    """Start from random edges and renew every node's edges twice, the second time with slack.

    After each round, every edge is offered to its other end as well. All vectors have the
    same length.
    """
    n, random = len(vectors), np.random.default_rng(seed)
    entry = int((vectors @ vectors.mean(axis=0)).argmax())
    graph = Graph(vectors, random.integers(0, n, (n, degree)), entry)
    for factor in (1.0, slack):
        for points in np.array_split(random.permutation(n), math.ceil(n / 512)):
            near, _ = beam_search(graph, vectors[points], width)
            proposed = np.concatenate([near, graph.neighbours[points]], axis=1)
            graph.neighbours[points] = robust_prune(vectors, points, proposed, degree, factor)
        incoming = _incoming(graph.neighbours, 2 * degree)
        for points in np.array_split(np.arange(n), math.ceil(n / 512)):
            proposed = np.concatenate([graph.neighbours[points], incoming[points]], axis=1)
            graph.neighbours[points] = robust_prune(vectors, points, proposed, degree, factor)
    return graph


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if n else pa.array([], pa.float32())
    return flat.to_numpy(zero_copy_only=False).reshape(n, -1)


def _equalized(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


def _built(shard: pa.Table) -> pa.Table:
    graph = build_graph(_equalized(_matrix(shard["vector"], shard.num_rows)))
    edges = pa.array(list(graph.neighbours.astype(np.int32)), pa.list_(pa.int32()))
    positions = pa.array(np.arange(shard.num_rows, dtype=np.int32))
    entry = pa.array(np.full(shard.num_rows, graph.entry, np.int32))
    # Lists come in as holding no nulls; the declared result doesn't say so.
    ids = shard["ids"].cast(pa.list_(pa.int64()))
    vectors = shard["vector"].cast(pa.list_(pa.float32()))
    return pa.table({"vector": vectors, "ids": ids, "shard": shard["shard"], "node": positions, "edges": edges, "entry": entry})


def _searcher(k: int, width: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not nodes.num_rows or not queries.num_rows:
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        vectors, wanted = _matrix(nodes["vector"], nodes.num_rows), _matrix(queries["vector"], queries.num_rows)
        graph = Graph(_equalized(vectors), _matrix(nodes["edges"], nodes.num_rows), nodes["entry"][0].as_py())
        ids, query_ids = nodes["ids"].to_pylist(), queries["query_id"].to_pylist()
        rows = []
        for start in range(0, len(wanted), 512):
            part = wanted[start : start + 512]
            found, products = beam_search(graph, np.column_stack([part, np.zeros(len(part), np.float32)]), width)
            scores = np.einsum("qd,qnd->qn", part.astype(float), vectors[found].astype(float))
            for i, query_id in enumerate(query_ids[start : start + 512]):
                results = sorted(
                    (-scores[i, j], vec_id)
                    for j in np.flatnonzero(np.isfinite(products[i]))
                    for vec_id in ids[found[i, j]]
                    if vec_id != query_id
                )
                rows += [(query_id, vec_id, -score) for score, vec_id in results[:k]]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else schema.empty_table()

    return search


def nearest(vectors: DataFrame, id_column: str, vector_column: str, is_query: str, k: int = 20, width: int = 128) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for every row that fits `is_query`.

    `is_query` is a SQL condition on the id column. A row is no neighbour of its own. Ties go
    to the smaller id. With fewer than k candidates, a query gets all of them.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"), F.expr(is_query).alias("is_query"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where("id is not null").where(finite & F.exists("vector", lambda x: x != 0))
    sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.size("vector") == (sizes["n"] if sizes else 0))
    n_shards = max(1, math.ceil((sizes["count"] if sizes else 0) / SHARD_ROWS))

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (
        valid.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(n_shards)).cast("int"))
    )
    built = nodes.groupBy("shard").applyInArrow(_built, "vector array<float>, ids array<long>, shard int, node int, edges array<int>, entry int")

    queries = valid.where("is_query").select(F.col("id").alias("query_id"), "vector").distinct()
    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    blocked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int"))
    visits = blocked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    visited = built.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    found = visited.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInArrow(
        _searcher(k, width), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
