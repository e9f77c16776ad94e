"""Exact top-k search by inner product with M-trees.

Vectors are dealt into blocks of bounded size. A task turns one block into an
M-tree: every page has a routing vector, a covering radius, and the distance to
its parent's routing vector, and leaf pages keep each member's distance to
theirs. A query takes the most promising page first and stops when no page left
can hold a better score. Stored distances and the triangle inequality rule out
pages and members before anything is computed for them.

The tree needs a metric, so each vector gets one more component that lifts it to
the length of the block's longest vector. Then a larger inner product with a
query is the same as a smaller distance to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a tree, and queries that search it at a time.
BLOCK, QUERIES = 20_000, 20_000
#: Most children of an inner page, and members of a leaf page.
CHILDREN, MEMBERS = 32, 512
#: Whole numbers up to here, and their sums, are exact in floating point.
EXACT = float(1 << 53)


@dataclass
class Page:
    """A ball of vectors around ``router``; a leaf holds rows ``first`` to ``last`` of the tree, nearest first."""

    router: np.ndarray
    to_parent: float
    radius: float = 0.0
    first: int = 0
    last: int = 0
    children: list[Page] = field(default_factory=list)


class MetricTree:
    """An M-tree over the rows of a matrix of whole numbers; equal scores rank by ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = (vectors.astype(float) ** 2).sum(axis=1)
        self.longest = float(lengths.max(initial=0.0))
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - lengths, 0))])
        self.order, self.distances, placed = np.zeros(len(ids), np.int64), np.zeros(len(ids)), 0
        self.root = Page(points.mean(axis=0) if len(ids) else np.zeros(points.shape[1]), 0.0)
        todo = [(self.root, np.arange(len(ids)))]
        while todo:
            page, rows = todo.pop()
            away = np.linalg.norm(points[rows] - page.router, axis=1)
            page.radius = float(away.max(initial=0.0))
            if len(rows) <= MEMBERS:
                nearest = np.argsort(away, kind="stable")
                page.first, page.last = placed, placed + len(rows)
                self.order[placed:page.last], self.distances[placed:page.last] = rows[nearest], away[nearest]
                placed = page.last
                continue
            count = min(CHILDREN, 1 + 2 * len(rows) // MEMBERS)
            routers = points[rows[np.linspace(0, len(rows) - 1, count).astype(int)]]
            squares = (routers**2).sum(axis=1)
            part = np.argmin(squares - 2 * points[rows] @ routers.T, axis=1)
            if np.bincount(part).max() > 0.9 * len(rows):  # many equal vectors: any split will do
                part = np.arange(len(rows)) * count // len(rows)
            for i in np.unique(part):
                page.children.append(Page(routers[i], float(np.linalg.norm(routers[i] - page.router))))
                todo.append((page.children[-1], rows[part == i]))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.floats = self.vectors.astype(float)

    def _scores(self, query: np.ndarray, first: int, last: int, exact: bool) -> np.ndarray:
        return (self.floats[first:last] @ query.astype(float)).astype(np.int64) if exact else self.vectors[first:last] @ query

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(-score, id) of the ``k`` best rows whose id isn't ``own``, best first."""
        size = float((query.astype(float) ** 2).sum())
        total, exact = size + self.longest, size * self.longest < EXACT**2
        point = np.append(query.astype(float), 0.0)
        best: list[tuple[int, int]] = []
        reach = np.inf  # nothing farther than this can be among the best
        start = float(np.linalg.norm(point - self.root.router))
        heap = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        count = 0
        while heap:
            nearest, _, away, page = heappop(heap)
            if nearest > reach:
                break
            if page.children:
                near = [c for c in page.children if abs(away - c.to_parent) - c.radius <= reach]
                if near:
                    for c, d in zip(near, np.linalg.norm(np.array([c.router for c in near]) - point, axis=1)):
                        if d - c.radius <= reach:
                            count += 1
                            heappush(heap, (max(0.0, float(d) - c.radius), count, float(d), c))
                continue
            ring = self.distances[page.first:page.last]
            first = page.first + int(np.searchsorted(ring, away - reach, "left"))
            last = page.first + int(np.searchsorted(ring, away + reach, "right"))
            scores = self._scores(query, first, last, exact)
            if len(best) == k:
                at = np.flatnonzero(scores >= -best[-1][0])
            elif len(scores) > 2 * k:
                at = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
            else:
                at = np.arange(len(scores))
            found = [(-int(scores[i]), int(self.ids[first + i])) for i in at if self.ids[first + i] != own]
            if found:
                best = sorted(best + found)[:k]
                if len(best) == k:  # a little farther, since distances are rounded
                    reach = np.sqrt(max(0.0, total + 2.0 * best[-1][0])) * (1 + 1e-9) + 1e-6 * np.sqrt(total)
        return best


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` rows of ``vectors`` with the largest inner product.

    Both tables have ``id`` (long) and ``vector`` (array of long). Ties go to the
    smaller id. A query never finds rows with its own id, and only vectors of
    its own length. Null vectors and null ids are left out; a repeated query
    counts once, a repeated row each time.
    """
    rows = vectors.where("id is not null and vector is not null").select("id", "vector", F.size("vector").alias("size"))
    asked = (queries.where("id is not null and vector is not null").select("id", "vector", F.size("vector").alias("size"))
             .withColumn("digest", F.xxhash64("vector")).distinct())
    n_blocks, n_parts = max(1, -(-rows.count() // BLOCK)), max(1, -(-asked.count() // QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")  # by id too, as many vectors may be equal
    key = ["size", "block", "part"]
    trees = rows.withColumn("block", dealt(n_blocks)).withColumn("part", every(n_parts)).groupBy(*key)
    searches = asked.withColumn("part", dealt(n_parts)).withColumn("block", every(n_blocks)).groupBy(*key)
    found = trees.cogroup(searches).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id long, digest long, id long, score long")
    best = Window.partitionBy("query_id", "digest").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    out: list[tuple] = []
    if rows.num_rows and queries.num_rows:
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        tree = MetricTree(rows["id"].to_numpy(), matrix(rows))
        for own, digest, query in zip(queries["id"].to_pylist(), queries["digest"].to_pylist(), matrix(queries)):
            out += [(own, digest, i, -s) for s, i in tree.search(own, query, k)]
    columns = zip(*out) if out else [()] * 4
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "digest", "id", "score"), columns)})
