"""Approximate nearest neighbours by inner product.

Vectors are dealt into shards of equal size.  Each shard is indexed as a
hierarchical navigable small-world graph: every level links its vectors to
varied near ones, the upper levels hold fewer and fewer of them, and a search
walks down from the top.  Nodes are ordered by level, so a level is the first
rows of the vectors, and its graph is one flat array of neighbour numbers.
Every query visits every shard, and the shards' best results are merged.

Many searches advance together, one step of each in one array operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one shard at most, and shards at least.
SHARD_VECTORS, SHARDS = 100_000, 8
#: Each shard searches as hard as it takes to find this share of the nearest
#: vectors of some trial queries.
TRIAL_RECALL, _TRIALS = 0.95, 64
_TOGETHER = 256


class GraphIndex:
    """The graph over one shard's vectors (n x d)."""

    def __init__(self, vectors: np.ndarray, links: int = 16, effort: int = 64, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        n = len(vectors)
        level = np.floor(-np.log(1 - draw.random(n)) / np.log(links)).astype(int)
        self.order = np.lexsort((draw.random(n), -level))
        x = np.asarray(vectors, np.float64)[self.order]
        # One more coordinate gives all vectors the same norm, so that the
        # largest inner product is the shortest distance.
        squares = (x * x).sum(1)
        longest = squares.max(initial=0) or 1.0
        x = np.hstack([x, np.sqrt(np.maximum(0, longest - squares))[:, None]]) / np.sqrt(longest)
        self.x = x.astype(np.float32)
        self.effort, self.levels = effort, []
        for least in range(int(level.max(initial=0)), -1, -1):
            count = int((level >= least).sum())
            if count > 2 * links or least == 0:
                self._add_level(count, links if least else 2 * links)

    def _add_level(self, count: int, width: int) -> None:
        graph = np.full((count, width), -1, np.int32)
        done = min(count, 4 * width)
        near = np.argsort(-(self.x[:done] @ self.x[:done].T), axis=1, kind="stable").astype(np.int32)
        near = near[near != np.arange(done)[:, None]].reshape(done, max(0, done - 1))
        graph[:done] = self._varied(np.arange(done), near, width)
        while done < count:
            new = np.arange(done, min(count, done + min(_TOGETHER, done)))
            found, _ = self._walk(self.x[new], self._enter(self.x[new]), graph, self.effort)
            # Vectors that are added together may be each other's neighbours.
            among = self.x[new] @ self.x[new].T
            np.fill_diagonal(among, -np.inf)
            fellows = new[np.argsort(-among, axis=1)[:, : width // 2]]
            fellows = np.where(fellows == new[:, None], -1, fellows)
            graph[new, : width // 2] = self._varied(new, np.hstack([found, fellows]).astype(np.int32), width // 2)
            self._link_back(graph, new)
            done = int(new[-1]) + 1
        self.levels.append(graph)

    def _varied(self, nodes: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
        """For each node the nearest candidates that are nearer to it than to
        one already chosen; places left over go to the nearest others."""
        out = np.full((len(nodes), width), -1, np.int32)
        for at in range(0, len(nodes), 512):
            some, c = nodes[at : at + 512], candidates[at : at + 512]
            near = np.einsum("bd,bcd->bc", self.x[some], self.x[c])
            near[c < 0] = -np.inf
            order = np.argsort(-near, axis=1, kind="stable")[:, : max(64, width)]
            c, near = np.take_along_axis(c, order, 1), np.take_along_axis(near, order, 1)
            points = self.x[c]
            between = points @ points.transpose(0, 2, 1)
            chosen = np.zeros(c.shape, bool)
            for j in range(c.shape[1]):
                closer = (between[:, j] >= near[:, j, None]) & chosen
                chosen[:, j] = ~closer.any(1) & (c[:, j] >= 0) & (chosen.sum(1) < width)
            first = np.argsort(~chosen * 2 + (c < 0), axis=1, kind="stable")[:, :width]
            out[at : at + 512, : first.shape[1]] = np.take_along_axis(c, first, 1)
        return out

    def _link_back(self, graph: np.ndarray, new: np.ndarray) -> None:
        width = graph.shape[1]
        source = np.repeat(new, width)
        target = graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.x[source], self.x[target]), target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        incoming = np.full((len(nodes), width // 2), -1, np.int32)
        fits = place < width // 2
        incoming[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        incoming[(incoming[:, :, None] == graph[nodes][:, None, :]).any(2)] = -1
        both = np.hstack([graph[nodes], incoming])
        full = (both >= 0).sum(1) > width
        loose = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)[:, :width]
        graph[nodes[~full]] = loose[~full]
        if full.any():
            graph[nodes[full]] = self._varied(nodes[full], both[full], width)

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """Walk down the finished levels to a starting point for each query."""
        at = np.zeros((len(queries), 1), np.int32)
        for graph in self.levels:
            at = self._walk(queries, at, graph, 8)[0][:, :4]
        return at

    def _walk(self, queries: np.ndarray, start: np.ndarray, graph: np.ndarray, effort: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``effort`` nearest nodes found for each query, nearest first.

        A step opens the nearest node that is still closed, or several in a
        search that keeps many.
        """
        b, each = len(queries), max(1, effort // 96)
        rows = np.arange(b)[:, None]
        seen = np.zeros((b, len(graph) + 1), bool)  # the last column is for -1
        seen[:, -1] = True
        seen[rows, start] = True
        nodes = np.full((b, effort), -1, np.int32)
        near = np.full((b, effort), -np.inf, np.float32)
        first = np.einsum("bd,bcd->bc", queries, self.x[start])
        first[start < 0] = -np.inf
        nodes[:, : start.shape[1]], near[:, : start.shape[1]] = start, first
        open_ = nodes >= 0
        while True:
            waiting = np.where(open_, near, -np.inf)
            best = np.argpartition(-waiting, each - 1, axis=1)[:, :each] if each > 1 else waiting.argmax(1)[:, None]
            active = np.flatnonzero(open_[rows, best].any(1))
            if not len(active):
                order = np.argsort(-near, axis=1, kind="stable")
                return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
            row, best = active[:, None], best[active]
            following = np.where(open_[row, best][:, :, None], graph[nodes[row, best]], -1).reshape(len(active), -1)
            open_[row, best] = False
            if each > 1:  # nodes opened together may have common neighbours
                following.sort(axis=1)
            fresh = ~seen[row, following]
            if each > 1:
                fresh[:, 1:] &= following[:, 1:] != following[:, :-1]
            seen[active[:, None], following] = True
            value = np.einsum("bd,bcd->bc", queries[active], self.x[following])
            value[~fresh] = -np.inf
            all_near = np.hstack([near[active], value])
            keep = np.argpartition(-all_near, effort - 1, axis=1)[:, :effort]
            near[active] = np.take_along_axis(all_near, keep, 1)
            nodes[active] = np.take_along_axis(np.hstack([nodes[active], np.where(fresh, following, -1)]), keep, 1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], fresh]), keep, 1)

    def search(self, queries: np.ndarray, count: int, effort: int = 96) -> np.ndarray:
        """Numbers of the ``count`` nearest vectors of each query; -1 fills up."""
        found = np.full((len(queries), count), -1, np.int64)
        if len(self.x):
            padded = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
            nodes, _ = self._walk(padded, self._enter(padded), self.levels[-1], max(effort, count))
            nodes = nodes[:, :count]
            found[:, : nodes.shape[1]] = np.where(nodes >= 0, self.order[nodes], -1)
        return found

    def effort_for(self, trials: np.ndarray, count: int, effort: int, recall: float = TRIAL_RECALL) -> int:
        """``effort``, doubled until searches find ``recall`` of what a full
        comparison of the ``trials`` finds."""
        x = self.x[:, :-1]
        padded = np.hstack([trials, np.zeros((len(trials), 1))]).astype(np.float32)
        count = min(count, len(x))
        bar = np.partition(trials.astype(np.float32) @ x.T, -count, axis=1)[:, -count, None]
        start = self._enter(padded)
        while effort < len(x):
            near = self._walk(padded, start, self.levels[-1], max(effort, count))[1][:, :count]
            if (near >= bar - 1e-5 * np.abs(bar)).mean() >= recall:
                break
            effort *= 2
        return effort


class Copies:
    """The distinct vectors of a shard and the ids that share each of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        vectors = np.ascontiguousarray(vectors + 0.0)  # no negative zeros
        rows = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        order = np.lexsort((ids, group))
        ids, group = ids[order], group[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (group[1:] != group[:-1]))
        self.ids = ids[new]
        self.sizes = np.bincount(group[new], minlength=len(first))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def expand(self, found: np.ndarray, near: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of the ``count`` smallest ids of each
        vector found, without vectors that nearer ones leave no place for."""
        near = np.where(found >= 0, near, -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        sizes = np.where(found >= 0, np.minimum(self.sizes[found], count), 0)
        last = np.minimum((np.cumsum(sizes, axis=1) < count).sum(1), found.shape[1] - 1)
        query, place = np.nonzero((found >= 0) & (near >= near[np.arange(len(near)), last][:, None]))
        times = sizes[query, place]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        ids = self.ids[np.repeat(self.starts[found[query, place]], times) + within]
        return np.repeat(query, times), ids, np.repeat(near[query, place], times)


def _search_shards(count: int, effort: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A shard's vectors arrive first and are indexed; queries follow.

        Each distinct vector is indexed once, as copies would link only to
        each other.
        """
        ids, vectors, index = [], [], None
        for batch in batches:
            stored = batch[~batch["is_query"]]
            if len(stored):
                ids.append(stored["id"].to_numpy())
                vectors.append(np.stack(stored["vector"].to_numpy()))
            queries = batch[batch["is_query"]]
            if len(queries) and ids and index is None:
                copies = Copies(np.concatenate(ids), np.concatenate(vectors))
                index = GraphIndex(copies.vectors)
                trials = np.vstack([np.stack(queries["vector"].iloc[:_TRIALS].to_numpy()), copies.vectors[:_TRIALS]])
                tried = index.effort_for(trials.astype(np.float64), count + 1, effort)
            for at in range(0, len(queries) if index else 0, _TOGETHER):
                part = queries.iloc[at : at + _TOGETHER]
                q = np.stack(part["vector"].to_numpy()).astype(np.float64)
                own = part["id"].to_numpy()
                found = index.search(q, count + 1, tried)
                near = np.einsum("bd,bcd->bc", q, copies.vectors[found].astype(np.float64))
                query, id_, score = copies.expand(found, near, count + 1)
                other = id_ != own[query]
                yield pd.DataFrame({"query_id": own[query[other]], "vec_id": id_[other], "score": score[other]})

    return search


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite in all components, and not all zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    effort: int = 96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    Returns query_id, rank (from 1), vec_id and score, ties by smaller id.  A
    query doesn't find the vector with its own id.  Searches keep ``effort``
    vectors in view, and more in shards where trial queries miss too many of
    their nearest.  Vectors that are null,
    zero or not finite take no part; all others must have one length.  Rows
    with equal ids are found once.
    """

    def prepared(frame: DataFrame, is_query: bool) -> DataFrame:
        rows = frame.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("is_query", F.lit(is_query))

    shards = max(SHARDS, -(-vectors.count() // SHARD_VECTORS))
    stored = prepared(vectors, False).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = prepared(queries, True).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (
        stored.unionByName(asked)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("is_query", "id")
        .mapInPandas(_search_shards(count, effort), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
