"""Approximate nearest neighbours from one small-world graph per shard.

Each shard is a hierarchical navigable small-world graph over its distinct
vectors. Every vector is on the lowest level, and an ever smaller share on the
levels above it. A search walks greedily down from the top and widens on the
lowest level. The neighbours of a level are one flat array.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from carelake.llm.vectors import same_width, search

LINKS = 12
BUILD_WIDTH = 48
SEARCH_WIDTH = 64
#: Nodes from which a walk enters the next level, and rows or queries that are worked on at once.
ENTRIES = 16
BLOCK = 256


class Graph:
    """``links[level]`` holds each node's neighbours, filled up with -1."""

    def __init__(self, points: np.ndarray, levels: np.ndarray, links: list[np.ndarray]):
        self.points, self.levels, self.links = points, levels, links
        self.squares = np.einsum("nd,nd->n", points, points)

    @classmethod
    def build(cls, points: np.ndarray) -> Graph:
        """Link the points of every level to diverse near ones there, in both directions."""
        # Levels follow a fixed seed, so a repeated task builds the same graph.
        draws = np.random.default_rng(len(points)).random(len(points))
        levels = np.minimum((-np.log(1 - draws) / np.log(LINKS)).astype(np.int64), 12)
        graph = cls(points, levels, [])
        for level in range(levels.max() + 1):
            graph.links.append(graph._linked(np.flatnonzero(levels >= level), 2 * LINKS if level == 0 else LINKS))
        return graph

    def _linked(self, nodes: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` links for each of the nodes: half of them its own choice, the rest from nodes that chose it."""
        links = np.full((len(self.points), most), -1, dtype=np.int32)
        wide = min(BUILD_WIDTH, len(nodes) - 1)
        if wide < 1:
            return links
        points, squares = self.points[nodes], self.squares[nodes]
        sources, targets, lengths = [], [], []
        for start in range(0, len(nodes), BLOCK):
            rows = np.arange(start, min(start + BLOCK, len(nodes)))
            distances = squares[rows][:, None] + squares - 2 * points[rows] @ points.T
            distances[np.arange(len(rows)), rows] = np.inf
            near = np.argpartition(distances, wide - 1, axis=1)[:, :wide]
            near = np.take_along_axis(near, np.argsort(np.take_along_axis(distances, near, 1), axis=1, kind="stable"), 1)
            length = np.take_along_axis(distances, near, 1)
            chosen = self._diverse(points[near], squares[near], length, most // 2)
            sources.append(np.broadcast_to(rows[:, None], near.shape)[chosen])
            targets.append(near[chosen])
            lengths.append(length[chosen])
        source, target, length = map(np.concatenate, (sources, targets, lengths))
        # Own choices come first, then links from the nodes that chose this one, nearest first.
        ends = np.concatenate([source * len(nodes) + target, target * len(nodes) + source])
        pairs, first = np.unique(ends, return_index=True)
        own, at = first < len(source), pairs // len(nodes)
        order = np.lexsort((np.concatenate([length, length])[first], ~own, at))
        at, to = at[order], (pairs % len(nodes))[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        kept = place < most
        links[nodes[at[kept]], place[kept]] = nodes[to[kept]]
        return links

    @staticmethod
    def _diverse(points: np.ndarray, squares: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
        """Marks up to ``most`` of each row's points, nearest first, none closer to a chosen one than to the row's own.

        Places that stay free go to the nearest points left out.
        """
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        chosen, open_ = np.zeros(distances.shape, dtype=bool), np.ones(distances.shape, dtype=bool)
        for i in range(distances.shape[1]):
            chosen[:, i] = open_[:, i] & (chosen.sum(axis=1) < most)
            open_ &= ~chosen[:, i, None] | (between[:, i] >= distances)
        left = ~chosen
        return chosen | (left & (np.cumsum(left, axis=1) <= most - chosen.sum(axis=1)[:, None]))

    def nearest(self, queries: np.ndarray, width: int) -> np.ndarray:
        """About ``width`` nodes near each query, nearest first, filled up with -1. The queries walk side by side."""
        top = next((level for level in range(len(self.links)) if (self.levels >= level).sum() <= width), len(self.links) - 1)
        entries = np.flatnonzero(self.levels >= top)[:width]
        found = np.broadcast_to(entries, (len(queries), len(entries)))
        for level in range(top, -1, -1):
            found = self._walk(queries, found, width if level == 0 else min(width, ENTRIES), level)
        return found

    def _walk(self, queries: np.ndarray, starts: np.ndarray, width: int, level: int) -> np.ndarray:
        """The nearest ``width`` nodes that a best-first walk finds from each query's starts."""
        count, links = len(queries), self.links[level]
        seen = np.zeros((count, len(self.points) + 1), dtype=bool)
        seen[:, -1] = True  # free places of the links
        nodes = np.full((count, width), -1, dtype=np.int64)
        distances, done = np.full((count, width), np.inf), np.ones((count, width), dtype=bool)
        active, near = np.arange(count), starts
        while len(active):
            row, column = np.nonzero(~seen[active[:, None], near])
            node, query = near[row, column], active[row]
            seen[query, node] = True
            new = np.full(near.shape, np.inf)
            # Less the query's own square, which changes no order.
            new[row, column] = self.squares[node] - 2 * np.einsum("nd,nd->n", self.points[node], queries[query])
            both = np.concatenate([distances[active], new], axis=1)
            best = np.argsort(both, axis=1, kind="stable")[:, :width]
            distances[active] = np.take_along_axis(both, best, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), best, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], np.isinf(new)], axis=1), best, 1)
            active = active[~done[active].all(axis=1)]
            ahead = np.argmin(done[active], axis=1)
            done[active, ahead] = True
            near = links[nodes[active, ahead]]
        return np.where(np.isinf(distances), -1, nodes)


def build(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A shard's graph. Equal vectors share a node, which lists their ids in order."""
    points, node = np.unique(vectors, axis=0, return_inverse=True)
    shuffle = np.random.default_rng(0).permutation(len(points))  # sorted points would make a poor graph
    graph = Graph.build(points[shuffle])
    node = np.argsort(shuffle)[node.ravel()]
    order = np.lexsort((ids, node))
    ends = np.cumsum(np.bincount(node, minlength=len(points)))
    levels = {f"links{i}": links for i, links in enumerate(graph.links)}
    return {"points": graph.points, "levels": graph.levels, "ids": ids[order], "ends": ends} | levels


def probe(index: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, k: int, width: int):
    """Near rows of a shard for each query, with exact distances."""
    points, queries = same_width(index["points"], queries)
    links = [index[f"links{i}"] for i in range(int(index["levels"].max()) + 1)]
    graph = Graph(points, index["levels"], links)
    starts = np.concatenate([[0], index["ends"][:-1]])
    asked, found, scores = [], [], []
    for first in range(0, len(queries), BLOCK):
        some, some_ids = queries[first : first + BLOCK], query_ids[first : first + BLOCK]
        nodes = graph.nearest(some, width)
        query, place = np.nonzero(nodes >= 0)
        node = nodes[query, place]
        distance = np.sqrt(((points[node] - some[query]) ** 2).sum(axis=1))
        # Of equal vectors, the k first ids other than the query's own are enough.
        copies = np.minimum(index["ends"][node] - starts[node], k + 1)
        each = np.repeat(np.arange(len(node)), copies)
        ids = index["ids"][starts[node][each] + np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)]
        own = some_ids[query[each]]
        others = ids != own
        asked.append(own[others])
        found.append(ids[others])
        scores.append(distance[each][others])
    return tuple(map(np.concatenate, (asked, found, scores)))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH, shard_rows: int = 16384, block_rows: int = 4096
) -> DataFrame:
    """Each query's ``k`` nearest rows by Euclidean distance, other than its own.

    Both tables are (id, vector) from ``vectors.vectors``. Returns (query_id,
    rank, vec_id, score), where the score is the distance; equal distances
    are ranked by the smaller id. Rows may be missed; a greater ``width``
    misses fewer.
    """
    width = max(width, k + 1)
    return search(
        vectors, queries, k, "double", build, lambda *given: probe(*given, k, width), shard_rows, block_rows
    )
