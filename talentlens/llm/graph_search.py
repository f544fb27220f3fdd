"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Rows are dealt into shards of bounded size. In a shard every different vector is
a node with edges to some near ones. Nodes are added in batches: a greedy search
through the graph so far proposes neighbours, and pruning keeps one only if no
kept neighbour is nearer to it, by the factor ``RELAX``, than the node itself.
This leaves short edges in all directions and some long ones. A query walks
every shard's graph from its centre towards ever nearer nodes, with a beam of the
best ones so far, and the best of all shards are its neighbours.

Pruning needs distances and the search wants large inner products. Each vector
therefore gets one more component that brings all of a shard to the same length.
Then the nearest node is the one with the largest inner product, for queries
whose extra component is zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlens.llm.vectors import DIMENSIONS, is_complete, lists, matrix, read_embeddings
from talentlens.session import checkpointed

SHARD_ROWS = 8192
QUERY_ROWS = 16_384
EDGES = 32
BUILD_BEAM = 64
SEARCH_BEAM = 128
RELAX = 1.2

_BATCH = 512  # nodes or queries that walk the graph together


def beam_search(nodes: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the best nodes found and their inner products, best first.

    ``edges`` lists each node's neighbours, filled up with -1, as are the results
    where fewer than ``beam`` nodes were reached.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(nodes) + 1), bool)  # the last place is that of -1
    seen[:, [start, -1]] = True
    found = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf, nodes.dtype)
    visited = np.ones((len(queries), beam), bool)
    found[:, 0], score[:, 0], visited[:, 0] = start, queries @ nodes[start], False
    while len(rows := rows[~visited[rows].all(axis=1)]):
        best = visited[rows].argmin(axis=1)
        visited[rows, best] = True
        near = edges[found[rows, best]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        own = np.einsum("qed,qd->qe", nodes[near], queries[rows])
        own[~new] = -np.inf
        all_scores = np.concatenate([score[rows], own], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        score[rows] = np.take_along_axis(all_scores, order, axis=1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], np.where(new, near, -1)], axis=1), order, axis=1)
        visited[rows] = np.take_along_axis(np.concatenate([visited[rows], ~new], axis=1), order, axis=1)
    return found, score


def pruned(nodes: np.ndarray, owners: np.ndarray, proposed: np.ndarray, edges: int, relax: float) -> np.ndarray:
    """At most ``edges`` neighbours for each owner out of those ``proposed`` (-1 for none).

    Places that pruning leaves free go to the nearest of the others, so that no
    node loses all edges that lead to it.
    """
    length = float(nodes[0] @ nodes[0])
    near = nodes[proposed]
    away = 2 * (length - np.einsum("ncd,nd->nc", near, nodes[owners]))  # squared distances
    open_ = (proposed >= 0) & (proposed != owners[:, None])
    order = np.argsort(np.where(open_, away, np.inf), axis=1, kind="stable")
    proposed, away, open_ = (np.take_along_axis(a, order, axis=1) for a in (proposed, away, open_))
    near = nodes[proposed]
    between = 2 * (length - near @ near.transpose(0, 2, 1))
    turn = np.where(open_, 1 + np.arange(open_.shape[1]), np.inf) * edges  # the nearest of the rest come after those kept
    rows = np.arange(len(owners))
    for i in range(edges):
        rows = rows[open_[rows].any(axis=1)]
        if not len(rows):
            break
        first = open_[rows].argmax(axis=1)
        turn[rows, first] = i
        open_[rows] &= relax ** 2 * between[rows, first] > away[rows]
        open_[rows, first] = False
    order = np.argsort(turn, axis=1, kind="stable")[:, :edges]
    kept = np.where(np.isfinite(np.take_along_axis(turn, order, axis=1)), np.take_along_axis(proposed, order, axis=1), -1)
    return np.pad(kept, ((0, 0), (0, edges - kept.shape[1])), constant_values=-1)


def with_back_edges(nodes: np.ndarray, edges: np.ndarray, added: np.ndarray, relax: float) -> None:
    """Lead an edge back from each neighbour of the nodes ``added``, pruning where a node then has too many."""
    limit = edges.shape[1]
    source, place = np.nonzero(edges[added] >= 0)
    target, source = edges[added[source], place], added[source]
    order = np.argsort(target, kind="stable")
    owners, first, count = np.unique(target[order], return_index=True, return_counts=True)
    more = np.full((len(owners), count.max(initial=0)), -1)
    more[np.repeat(np.arange(len(owners)), count), np.arange(len(order)) - np.repeat(first, count)] = source[order]
    proposed = np.sort(np.concatenate([edges[owners], more], axis=1), axis=1)[:, ::-1]
    fits = (proposed >= 0).sum(axis=1) <= limit
    edges[owners[fits]] = proposed[fits, :limit]
    owners, proposed = owners[~fits], proposed[~fits]
    for at in range(0, len(owners), _BATCH):
        part = slice(at, at + _BATCH)
        edges[owners[part]] = pruned(nodes, owners[part], proposed[part], limit, relax)


def one_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled to at most length 1, with a component that brings all to length 1."""
    scaled = vectors.astype(np.float64)
    squares = (scaled ** 2).sum(axis=1)
    longest = squares.max()
    rest = np.sqrt(np.maximum(longest - squares, 0))
    return (np.column_stack([scaled, rest]) / np.sqrt(longest)).astype(np.float32)


def centre_of(nodes: np.ndarray) -> int:
    return int((nodes @ nodes.mean(axis=0)).argmax())


def build_graph(nodes: np.ndarray, edges: int = EDGES, beam: int = BUILD_BEAM, relax: float = RELAX) -> np.ndarray:
    """Each node's neighbours, filled up with -1; ``nodes`` differ and have one length."""
    start = centre_of(nodes)
    order = np.random.default_rng(0).permutation(len(nodes))
    order = order[order != start]
    graph, at = np.full((len(nodes), edges), -1), 0
    while at < len(order):
        own = order[at:at + min(_BATCH, at + 1)]  # no more than are in the graph already
        at += len(own)
        proposed, _ = beam_search(nodes, graph, start, nodes[own], beam)
        graph[own] = pruned(nodes, own, proposed, edges, relax)
        with_back_edges(nodes, graph, own, relax)
    return graph


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``shard, node, vec_ids, embedding, edges``: a graph for every shard, one row per node.

    ``vectors`` has ``vec_id`` and ``embedding``. Equal vectors of a shard are one
    node with all their ids. Vectors that are null, zero, of another length or
    hold a null or non-finite component are left out. The shards have about
    ``shard_rows`` rows each, however many there are in all.
    """
    embedding = F.col("embedding")
    kept = vectors.select("vec_id", "embedding").where(
        is_complete(embedding, dimensions) & F.exists(embedding, lambda x: x != 0))
    shards = max(1, -(-kept.count() // shard_rows))
    kept = kept.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        found = matrix(rows["embedding"], dimensions) + 0.0  # no negative zeros
        _, first, node = np.unique(found.view(f"V{found.itemsize * dimensions}").ravel(), return_index=True,
                                   return_inverse=True)
        ids = rows["vec_id"].to_numpy()[np.argsort(node, kind="stable")]
        ends = np.concatenate([[0], np.bincount(node).cumsum()]).astype(np.int32)
        graph = build_graph(one_length(found[first]))
        return pa.table({"shard": rows["shard"][:len(first)], "node": pa.array(np.arange(len(first), dtype=np.int32)),
                         "vec_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                         "embedding": lists(found[first]), "edges": lists(graph.astype(np.int32))})

    kinds = {name: kept.schema[name].dataType.simpleString() for name in ("vec_id", "embedding")}
    return checkpointed(kept.groupBy("shard").applyInArrow(
        build, f"shard int, node int, vec_ids array<{kinds['vec_id']}>, embedding {kinds['embedding']}, edges array<int>"))


def exact_products(queries: np.ndarray, vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Inner products in double precision, added up from the first component to the last."""
    total = np.zeros(found.shape)
    for q, v in zip(queries.astype(np.float64).T, vectors.astype(np.float64).T):
        total += q[:, None] * v[found]
    return np.where(found >= 0, total, -np.inf)


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM,
                 query_rows: int = QUERY_ROWS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors found for each query, other than its own id.

    ``queries`` has ``vec_id`` and ``embedding``; those that :func:`build_index`
    would leave out have no rows. Equal scores are ranked by ``vec_id``. Each
    task holds one shard and one block of about ``query_rows`` queries.
    """
    embedding = F.col("embedding")
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").where(
        is_complete(embedding, dimensions) & F.exists(embedding, lambda x: x != 0))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        graph = graph.sort_by("node")
        query_ids, rows = asked["query_id"].to_numpy(), [[], [], []]
        if len(graph) and len(query_ids):
            vectors, wanted = matrix(graph["embedding"], dimensions), matrix(asked["embedding"], dimensions)
            nodes, edges = one_length(vectors), matrix(graph["edges"], EDGES)
            ids = graph["vec_ids"].combine_chunks()
            starts, ids = ids.offsets.to_numpy(), ids.values.to_numpy()
            sizes = np.minimum(np.diff(starts), k + 1)  # more copies of a vector can't be among the best
            start = centre_of(nodes)
            for at in range(0, len(wanted), _BATCH):
                part = wanted[at:at + _BATCH]
                length = np.linalg.norm(part.astype(np.float64), axis=1, keepdims=True)
                walkers = np.column_stack([part / length, np.zeros(len(part))]).astype(np.float32)
                found, _ = beam_search(nodes, edges, start, walkers, max(beam, k + 1))
                score = exact_products(part, vectors, found).ravel()
                count = np.where(found >= 0, sizes[found], 0).ravel()
                member = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
                vec_id = ids[np.repeat(starts[found.ravel()], count) + member]
                query = np.repeat(np.repeat(np.arange(at, at + len(part)), found.shape[1]), count)
                score = np.repeat(score, count)
                other = vec_id != query_ids[query]
                query, vec_id, score = query[other], vec_id[other], score[other]
                order = np.lexsort([vec_id, -score, query])
                query, vec_id, score = query[order], vec_id[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                for column, values in zip(rows, (query_ids[query], vec_id, score)):
                    column.append(values[best])
        query, vec_id, score = (np.concatenate(column) if column else [] for column in rows)
        return pa.table({"query_id": pa.array(query, asked["query_id"].type),
                         "vec_id": pa.array(vec_id, asked["query_id"].type), "score": pa.array(score, pa.float64())})

    kind = queries.schema["vec_id"].dataType.simpleString()
    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each one whose id is a multiple of ``every``."""
    vectors = read_embeddings(spark, tables_dir)
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % every == 0), k)
