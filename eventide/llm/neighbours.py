"""Approximate nearest neighbours through low-dimensional stable projections and a kd-tree.

Vectors are scaled to unit length and projected onto a few Gaussian directions, so a squared
projected distance, divided by the squared true one, follows a chi-square distribution. A
kd-tree over the projections returns them nearest first. Each one is verified with its true
distance, until the test holds: a vector nearer than the k-th found so far would have shown up
by now with probability ``confidence``. Queries near each other reach the same leaves of the tree,
so a leaf is compared with all of them at once, and most leaves turn out to hold nothing better
than what a query has. Vectors and queries meet block by block, so a task's memory is bounded, and
every vector is indexed.
"""

from __future__ import annotations

import heapq
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Vectors in one kd-tree, and queries that meet it in one task.
BLOCK, QUERIES = 16_384, 4_096
#: Projected dimensions (even), and vectors in a leaf of the kd-tree.
DIMENSIONS, LEAF = 8, 64


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value a chi-square variable with an even number of ``degrees`` stays below with ``probability``."""
    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class KDTree:
    """Points in a few dimensions, split at the median of the widest one; equal points may part."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.rows: list[np.ndarray] = []  # of each leaf
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            self.rows.append(rows)
            return (len(self.rows) - 1,)
        own = self.points[rows]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        half = len(rows) // 2
        order = np.argpartition(own[:, axis], half)
        return axis, float(own[order[half], axis]), self._split(rows[order[:half]]), self._split(rows[order[half:]])

    def leaves(self, point: np.ndarray):
        """(squared distance at least, number) of every leaf, nearest first."""
        target, tie = point.tolist(), 0
        waiting = [(0.0, tie, self.root, [0.0] * len(target))]
        while waiting:
            distance, _, node, gaps = heapq.heappop(waiting)
            while len(node) > 1:
                axis, value, low, high = node
                gap = target[axis] - value
                node, other = (low, high) if gap < 0 else (high, low)
                if (farther := distance - gaps[axis] ** 2 + gap ** 2) > distance:
                    beyond = gaps.copy()
                    beyond[axis] = gap
                else:
                    farther, beyond = distance, gaps
                tie += 1
                heapq.heappush(waiting, (farther, tie, other, beyond))
            yield distance, node[0]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 confidence: float, seed: int) -> list[tuple[int, int, float]]:
    """(query id, vector id, cosine) of up to ``k`` nearest vectors of the block for every query."""
    norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIMENSIONS))
    points = (vectors / norms[:, None]) @ directions
    tree, limit = KDTree(points), chi_square_quantile(confidence, DIMENSIONS)
    targets = (queries / query_norms[:, None]) @ directions
    found = []
    for near in KDTree(targets).rows:
        directed = (queries[near] / query_norms[near, None]).T
        highest: dict[int, list[float]] = {}  # the best cosine in a leaf for each of these queries
        for i, at in enumerate(near.tolist()):
            query_id, query, norm, target = query_ids[at], queries[at], query_norms[at], targets[at]
            best_scores, best_ids = np.empty(0), np.empty(0, np.int64)
            reach, least = np.inf, -np.inf
            for distance, leaf in tree.leaves(target):
                if distance > reach:
                    break
                rows = tree.rows[leaf]
                if leaf not in highest:
                    highest[leaf] = (vectors[rows] @ directed / norms[rows, None]).max(axis=0).tolist()
                if highest[leaf][i] < least:
                    continue
                offsets = points[rows] - target
                rows = rows[((offsets * offsets).sum(axis=1) <= reach) & (ids[rows] != query_id)]
                scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
                if len(best_ids) == k:
                    better = scores >= best_scores[-1]
                    rows, scores = rows[better], scores[better]
                if len(rows):
                    scores, near_ids = np.concatenate([best_scores, scores]), np.concatenate([best_ids, ids[rows]])
                    order = np.lexsort((near_ids, -scores))[:k]
                    best_scores, best_ids = scores[order], near_ids[order]
                    if len(best_ids) == k:
                        # Rounding must not part equal vectors, so both limits are a little wider than the test asks.
                        reach = limit * max(0.0, 2 - 2 * best_scores[-1]) + 1e-9
                        least = best_scores[-1] - 1e-9
            found += zip([int(query_id)] * len(best_ids), best_ids.tolist(), best_scores.tolist())
    return found


def one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    """Of rows that repeat a vec_id, the one with the smallest vector, component by component."""
    if not rows["vec_id"].duplicated().any():
        return rows
    vectors = rows["embedding"].map(tuple).tolist()
    return rows.iloc[sorted(range(len(rows)), key=vectors.__getitem__)].drop_duplicates("vec_id")


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, confidence: float = 0.95,
                       seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors by cosine of every row where ``is_query``.

    ``vectors`` has vec_id and embedding. A query is no candidate of its own; ties go to the
    smaller vec_id. Vectors without a direction or an id take no part, and only vectors with
    equally many components are compared. Rows that repeat a vec_id count once.
    """
    rows = vectors.withColumn("asked", F.coalesce(is_query, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        "asked").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, rounds = max(1, -(-size // BLOCK)), max(1, -(-asked // QUERIES))

    def dealt(part: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        return part.select("vec_id", "embedding", F.size("embedding").alias("components"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    keys = ["components", "block", "round"]
    candidates = dealt(rows, "block", blocks, "round", rounds).groupBy(*keys)
    queries = dealt(rows.filter("asked"), "round", rounds, "block", blocks).groupBy(*keys)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = one_per_id(left), one_per_id(right)  # all rows of a vec_id are in one block
        found = [] if left.empty or right.empty else search_block(
            left["vec_id"].to_numpy(), np.stack(left["embedding"]), right["vec_id"].to_numpy(),
            np.stack(right["embedding"]), k, confidence, seed)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = candidates.cogroup(queries).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
