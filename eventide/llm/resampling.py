"""Documents drawn so that the sample resembles a target set of texts (importance resampling).

A text is reduced to how often its runs of one to three words fall into each of ``BUCKETS`` hash
buckets. A bucket's gain tells how much more common it is in the target than in the corpus, and a
document's weight is the sum of the gains over its runs. Noise of the right shape on top of the
weights turns the highest scores into a random draw by weight, without replacement.

Weights are summed bit by bit: a document's counts become planes of one bit per bucket, the gains
signed planes of the same width. The set bits that a plane of counts and one of gains have in common,
times both planes' powers of two, add up to the exact sum of products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.llm.tables import slices, stored

BUCKETS = 10_000
#: A-Z in lower case, and a blank for every ASCII character that is neither a letter nor a digit.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def bucket_counts(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and how many runs of one to three words fall into each bucket.

    A checksum of "a b" carries on from that of "a", so no run is put together.
    """
    total, counts = 0, np.zeros(BUCKETS, np.int64)
    last_one: list[int] = []
    last_two: list[int] = []
    for block in slices(text.translate(_FOLDED)):
        words = block.split()
        if words:
            after = (b" " + b"\n ".join(words)).split(b"\n")
            one = list(map(crc32, words))
            two = list(map(crc32, after[1 - len(last_one):], last_one + one))
            three = map(crc32, after[2 - len(last_one) - len(last_two):], last_two + two)
            counts += np.bincount(np.array([*one, *two, *three], np.int64) % BUCKETS, minlength=BUCKETS)
            total, last_one, last_two = total + len(words), one[-1:], two[-1:]
    return total, counts


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Row i has bit i of every (non-negative) number, packed into 64-bit words."""
    depth = int(numbers.max(initial=0)).bit_length()
    bits = np.zeros((depth, -(-len(numbers) // 64) * 64), np.uint8)
    bits[:, :len(numbers)] = numbers >> np.arange(depth)[:, None] & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def signed_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Planes of the positive numbers, then of the negative ones, and what a bit of each plane stands for."""
    sides = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
    return np.vstack(sides), np.concatenate([sign << np.arange(len(side)) for sign, side in zip((1, -1), sides)])


def plane_product(counts: np.ndarray, planes: np.ndarray, values: np.ndarray) -> int:
    """The sum of products of ``counts`` and the numbers behind :func:`signed_planes`."""
    own = bit_planes(counts)
    common = np.bitwise_count(own[:, None] & planes).sum(axis=2, dtype=np.int64)
    return int((1 << np.arange(len(own))) @ common @ values)


def _corpus_counts(texts: DataFrame) -> list[int]:
    """Runs per bucket over all texts; the driver gets one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += bucket_counts(text.as_py())[1]
        yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = [0] * BUCKETS
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, smoothed, rounded down."""
    in_corpus, in_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus, target)], np.int64)


def _binary_texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` with its place in a draw that resembles the texts of ``target``.

    Columns: doc_id, n_features (runs of words), weight, score, and rank: 1, 2, 3... for the ``percent`` of documents
    of at least ``least_words`` words that are drawn, null for all others. Equal scores go by the smaller doc_id.
    A null text is empty and repeated rows count each; a row without a doc_id is scored, but never drawn.
    """
    rows = _binary_texts(docs, F.col("doc_id").cast("long").alias("doc_id"))
    planes, values = signed_planes(bucket_gains(_corpus_counts(rows), _corpus_counts(_binary_texts(target))))

    def noise(doc_id: int | None) -> int:
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words, counts = bucket_counts(text.as_py())
                weight = plane_product(counts, planes, values)
                found.append((doc_id, int(counts.sum()), weight, weight + noise(doc_id), doc_id is not None and words >= least_words))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names=names) \
                if found else pa.record_batch([pa.array([], kind) for kind in kinds], names=names)

    names, kinds = ["doc_id", "n_features", "weight", "score", "eligible"], [*[pa.int64()] * 4, pa.bool_()]
    scored = stored(rows.mapInArrow(weigh, "doc_id long, n_features long, weight long, score long, eligible boolean"),
                    "importance_scores")
    # Rows are dealt out by score ranges and numbered within each; what lies before a range is counted afterwards.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(scored.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "importance_order").withColumn("part", F.shiftright("place", 33))
    held = placed.filter("eligible").groupBy("part").count()  # at most one row per shuffle partition
    before = held.select("part", (F.sum("count").over(W.orderBy("part")) - F.col("count")).alias("before"),
                         F.floor(F.sum("count").over(W.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(before), "part", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws."""
    drawn = importance_ranks(docs, target, percent, least_words, seed).filter("rank IS NOT NULL").select(F.col("doc_id").alias("drawn"))
    return docs.join(drawn, docs.doc_id.cast("long") == drawn.drawn, "left_semi")
