"""Nearest neighbours against an exhaustive search, and the laws of balanced shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import neighbours, sharding


def exhaustive(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    q = vectors[query]
    scores = {i: float((v * q).sum() / np.sqrt((v * v).sum()) / np.sqrt((q * q).sum())) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:k]


def test_neighbours_find_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 700)
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(32) + 2 * (i % 5 == np.arange(32) % 5) for i in range(2000)}
    vectors |= {i: vectors[0] for i in range(3000, 3040)}  # one vector many times: ties go to the smaller id
    odd = [(5001, None), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (5004, [None] * 32), (5005, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r.query_id][r.rank] = r.vec_id
    queries = [i for i in vectors if i % 50 == 0]
    assert set(found) == set(queries) and all(sorted(x) == [1, 2, 3, 4, 5] for x in found.values())
    hits = sum(len(set(found[q].values()) & set(exhaustive(vectors, q, 5))) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)
    assert list(dict(sorted(found[0].items())).values()) == [3000, 3001, 3002, 3003, 3004]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once_and_scores_are_cosines(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.standard_normal(8) for i in range(60)}
    rows = [(i, v.tolist()) for i, v in vectors.items() for _ in range(1 + i % 3)] + [(7, [9.0] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=59)
    rows = found.collect()
    assert len(rows) == len({(r.query_id, r.vec_id) for r in rows}) == 6 * 59
    for r in rows:
        a, b = vectors[r.query_id], vectors[r.vec_id]
        if r.vec_id != 7:
            assert abs(r.score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-12


class Counted(np.ndarray):
    """Vectors of 24 components that count how many of them are taken."""
    taken = 0

    def __getitem__(self, rows):
        if isinstance(rows, np.ndarray) and self.shape[1:] == (24,):
            Counted.taken += len(rows)
        return np.asarray(super().__getitem__(rows))


def leaf_by_leaf(ids, vectors, query_ids, queries, k, confidence, seed):
    """The same search, with every vector within reach compared with every query."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], neighbours.DIMENSIONS))
    points, limit = vectors / norms[:, None] @ directions, neighbours.chi_square_quantile(confidence, neighbours.DIMENSIONS)
    tree, found, compared = neighbours.KDTree(points), [], 0
    for query_id, query in zip(query_ids.tolist(), queries):
        norm, best, reach = np.sqrt((query * query).sum()), [], np.inf
        target = query / norm @ directions
        for distance, leaf in tree.leaves(target):
            if distance > reach:
                break
            rows = [i for i in tree.rows[leaf] if ids[i] != query_id and ((points[i] - target) ** 2).sum() <= reach]
            compared += len(rows)
            best = sorted(best + [(-float((vectors[i] * query).sum() / (norms[i] * norm)), int(ids[i])) for i in rows])[:k]
            if len(best) == k:
                reach = limit * max(0.0, 2 + 2 * best[-1][0]) + 1e-9
        found += [(query_id, i, -score) for score, i in best]
    return found, compared


def test_near_queries_share_comparisons_and_find_the_same():
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((6000, 24))
    vectors[::20] = vectors[1]  # one vector fills several leaves
    ids = rng.permutation(6000)
    Counted.taken = 0
    found = neighbours.search_block(ids, vectors.view(Counted), ids[:100], vectors[:100], 5, 0.95, 7)
    expected, compared = leaf_by_leaf(ids, vectors, ids[:100], vectors[:100], 5, 0.95, 7)
    rounded = [sorted((query, i, round(score, 9)) for query, i, score in rows) for rows in (found, expected)]
    assert rounded[0] == rounded[1] and len(found) == 500
    assert Counted.taken < compared / 2


def test_shards_are_balanced_and_gapless(documents, no_documents):
    rng = np.random.default_rng(2)
    # A third of all rows has the same text.
    docs = documents([(i, "the same words again" if i % 3 == 0 else "x" * int(rng.integers(200)) or None) for i in range(6000)]
                     + [(7, "repeated"), (7, "repeated")])
    rows = sharding.shard_documents(docs, 10).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    shards, sizes = defaultdict(list), Counter()
    for r in rows:
        shards[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(shards) == list(range(10)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    mean = sum(sizes.values()) / 10
    assert max(abs(size - mean) for size in sizes.values()) <= 0.001 * mean + 2 * 216
    assert sharding.shard_documents(no_documents, 10).count() == 0


def test_one_document_longer_than_a_shard(odd_documents):
    rows = sharding.shard_documents(odd_documents, 4).collect()
    assert len(rows) == odd_documents.count() and {r.shard for r in rows} <= set(range(4))
