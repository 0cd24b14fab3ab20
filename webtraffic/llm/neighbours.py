"""Approximate nearest neighbours on robust-pruned graphs.

Distinct vectors are dealt into shards, and each shard gets a directed graph.
A vector joins its graph by a greedy search for its neighbourhood; relaxed
distance pruning then keeps near but diverse edges, so that a later search can
both cross the graph and settle.  Queries run a beam search over every shard,
and the best of all shards are ranked by exact cosine.  A query skips no shard,
since vectors without clusters have their neighbours in any of them; larger
shards mean fewer searches, and need more memory and time in a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtraffic.session import staged

DEGREE = 24
MAX_DEGREE = 36
RELAX = 1.2
BUILD_BEAM = 48
SEARCH_BEAM = 256
ENTRIES = 32
STEP_ROWS = 4
INSERT_ROWS = 1024
SHARD_ROWS = 32_768
QUERY_ROWS = 8_192
_FAR = np.float32(np.inf)


def beam_search(units: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple:
    """Rows and distances of the ``beam`` nearest rows that each query reaches, nearest first (-1: none).

    Each step follows the edges of the ``STEP_ROWS`` nearest rows not followed
    yet, for all queries at once.
    """
    each = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(units)), bool)
    seen[:, entries] = True
    rows = np.full((len(queries), max(beam, len(entries))), -1, np.int32)
    far = np.full(rows.shape, _FAR, np.float32)
    rows[:, : len(entries)] = entries
    far[:, : len(entries)] = 1 - queries @ units[entries].T
    waiting = far.copy()
    while True:
        follow = np.argpartition(waiting, STEP_ROWS - 1, axis=1)[:, :STEP_ROWS]
        some = waiting[each, follow] < _FAR
        if not some.any():
            break
        waiting[each, follow] = _FAR
        found = np.where(some[:, :, None], edges[rows[each, follow]], -1).reshape(len(queries), -1)
        found.sort(axis=1)
        new = (found >= 0) & ~seen[each, found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        query, place = np.nonzero(new)
        reached = found[query, place]
        seen[query, reached] = True
        distance = np.full(found.shape, _FAR, np.float32)
        distance[query, place] = 1 - np.einsum("ij,ij->i", units[reached], queries[query])
        all_far = np.concatenate([far, distance], axis=1)
        kept = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far = all_far[each, kept]
        rows = np.concatenate([rows, found], axis=1)[each, kept]
        waiting = np.concatenate([waiting, distance], axis=1)[each, kept]
    order = far.argsort(axis=1, kind="stable")[:, :beam]
    return np.where(far < _FAR, rows, -1)[each, order], far[each, order]


def robust_prune(units: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each point (-1 pads).

    The nearest candidate is kept, and those that it is clearly nearer to than
    the point is are dropped, until none is left.
    """
    own = units[candidates]
    far = 1 - np.matmul(own, units[points][:, :, None])[:, :, 0]
    far[(candidates < 0) | (candidates == points[:, None])] = _FAR
    between = 1 - np.matmul(own, own.transpose(0, 2, 1))
    kept = np.full((len(points), DEGREE), -1, np.int64)
    alive, each = far.copy(), np.arange(len(points))
    for k in range(DEGREE):
        best = alive.argmin(axis=1)
        some = alive[each, best] < _FAR
        if not some.any():
            break
        kept[some, k] = candidates[some, best[some]]
        alive[(RELAX * between[each, best] <= far) & some[:, None]] = _FAR
        alive[each, best] = _FAR
    return kept


def build_graph(units: np.ndarray, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Edges (-1 pads) and entry rows of a graph over unit vectors, inserted in growing batches."""
    n = len(units)
    order = np.random.default_rng(seed).permutation(n)
    edges = np.full((n, MAX_DEGREE), -1, np.int32)
    entries, done = order[:ENTRIES], min(n, 2 * ENTRIES)
    first = order[:done]
    edges[first, :DEGREE] = robust_prune(units, first, np.tile(first, (done, 1)))
    while done < n:
        batch = order[done : done + min(done, INSERT_ROWS)]
        near, _ = beam_search(units, edges, entries, units[batch], BUILD_BEAM)
        # Rows of one batch can't find each other in the graph, so they are compared directly.
        peers = np.argpartition(-(units[batch] @ units[batch].T), min(9, len(batch) - 1), axis=1)[:, :10]
        edges[batch, :DEGREE] = robust_prune(units, batch, np.concatenate([near, batch[peers]], axis=1))
        _link_back(units, edges, batch)
        done += len(batch)
    return edges, entries


def _link_back(units: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Add the reverse of the batch's edges; rows with too many edges are pruned again."""
    source, target = np.repeat(batch, MAX_DEGREE), edges[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    by_target = np.argsort(target, kind="stable")
    source, target = source[by_target], target[by_target]
    start = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    place = np.arange(len(target)) - np.repeat(start, np.diff(np.r_[start, len(target)]))
    for low in range(0, int(place.max(initial=-1)) + 1, MAX_DEGREE):
        some = (place >= low) & (place < low + MAX_DEGREE)
        rows, at = np.unique(target[some], return_inverse=True)
        new = np.full((len(rows), MAX_DEGREE), -1, np.int64)
        new[at, place[some] - low] = source[some]
        new[(new[:, :, None] == edges[rows][:, None, :]).any(axis=2)] = -1
        merged = np.concatenate([edges[rows], new], axis=1)
        merged = np.take_along_axis(merged, np.argsort(merged < 0, axis=1, kind="stable"), 1)
        full = merged[:, MAX_DEGREE] >= 0
        for part in np.array_split(np.flatnonzero(full), full.sum() // 512 + 1):
            pruned = robust_prune(units, rows[part], merged[part])
            merged[part] = -1
            merged[part, :DEGREE] = pruned
        edges[rows] = merged[:, :MAX_DEGREE]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that the squares of tiny or huge values stay within doubles."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = _scaled(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id and a finite, non-zero vector without nulls."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & value.isNotNull() & finite)
        .where(F.exists("embedding", lambda x: x != 0))
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by cosine, other than the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id.  Null and zero vectors, and
    those with null or non-finite values, take no part; vectors of different
    lengths are never compared.  Equal vectors share a node of the graph, which
    needs only their ``k + 1`` smallest ids.

    Shards hold about ``shard_rows`` distinct vectors, and queries meet them in
    blocks of about ``query_rows``, so no task outgrows these sizes.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = staged(
        usable(vectors, vec_id, embedding)
        .distinct()
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    shards = -(-distinct.count() // shard_rows) or 1
    asked = usable(queries, vec_id, embedding).withColumnRenamed("vec_id", "query_id").distinct()
    asked = staged(asked, "query-vectors")
    blocks = -(-asked.count() // query_rows) or 1

    def link(group: pd.DataFrame) -> pd.DataFrame:
        edges, entries = build_graph(_units(np.stack(group["embedding"].to_numpy())))
        entry = np.zeros(len(group), bool)
        entry[entries] = True
        return group.assign(at=np.arange(len(group)), edges=list(edges), entry=entry)

    sharded = distinct.select(
        F.size("embedding").alias("size"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), "embedding", "ids"
    )
    # A stated number of partitions, so that small shards don't share a task.
    sharded = sharded.repartition(2 * shards, "size", "shard")
    graph = staged(
        sharded.groupBy("size", "shard").applyInPandas(
            link, "size int, shard long, embedding array<double>, ids array<long>, at long, edges array<long>, entry boolean"
        ),
        "vector-graph",
    )

    def search(nodes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(nodes) and len(wanted):
            nodes = nodes.sort_values("at")
            own, asked = (_scaled(np.stack(rows["embedding"].to_numpy())) for rows in (nodes, wanted))
            units, edges, ids = _units(own), np.stack(nodes["edges"].to_numpy()), nodes["ids"].tolist()
            norms, entries = np.linalg.norm(own, axis=1), np.flatnonzero(nodes["entry"].to_numpy())
            for start in range(0, len(asked), INSERT_ROWS):
                part = asked[start : start + INSERT_ROWS]
                rows, _ = beam_search(units, edges, entries, _units(part), max(SEARCH_BEAM, 4 * k))
                for query_id, query, found in zip(wanted["query_id"].iloc[start:], part, rows):
                    found = found[found >= 0]
                    scores = own[found] @ query / (norms[found] * np.linalg.norm(query))
                    best = np.argsort(-scores, kind="stable")[: 4 * k]
                    hits = [(-scores[i], v) for i in best for v in ids[found[i]] if v != query_id]
                    out += [(query_id, v, -score) for score, v in sorted(hits)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    wanted = asked.select(
        "query_id", "embedding", F.size("embedding").alias("size"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    ).withColumn("shard", every(shards))
    found = (
        graph.withColumn("block", every(blocks))
        .groupBy("size", "shard", "block")
        .cogroup(wanted.groupBy("size", "shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
