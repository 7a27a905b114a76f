"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint summarises a document's word shingles in 64 bits; documents whose fingerprints
differ in few bits are near copies. Fingerprints that may link are brought together first: of
``radius`` + 3 bands of bits, at least three are equal in any linked pair, so every choice of
three bands forms a shard key. The fingerprints of one key form a BK-tree (children keyed by
their Hamming distance to the parent), searched along the edges within the radius only. A shard
beyond ``TREE_SIZE`` is cut into parts, and every two parts meet in a task of their own, so no
link is lost and no task grows. The trees travel to their shards' tasks by shuffle: together
they grow with the corpus, which rules out a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.llm.components import component_roots
from eventide.llm.tables import rows_named, stored, texts

#: Fingerprints in one BK-tree; larger shards are cut into parts.
TREE_SIZE = 2000
#: Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 100_000
SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the text's word shingles: each bit is 1 if set in over half of their hashes.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer words
    than ``shingle`` is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))) if len(words) >= shingle \
        else iter([b" ".join(words)])
    ones, total = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(gram, SEED) for gram in islice(grams, BLOCK)]:
        bits = np.unpackbits(np.array(block, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


class BKTree:
    """Integers arranged by Hamming distance: a child's key is its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while (distance := (value ^ node).bit_count()) in children:
            node, children = children[distance]
        if distance:
            children[distance] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored integer at most ``radius`` bits away from ``value``."""
        waiting = [self.root] if self.root else []
        while waiting:
            node, children = waiting.pop()
            distance = (value ^ node).bit_count()
            if distance <= radius:
                yield node
            if children:
                waiting += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]


def _tree_links(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``fingerprints``, as pairs of (root, member)."""
    tree, root = BKTree(), {}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for value in fingerprints.tolist():
        value &= 0xFFFFFFFFFFFFFFFF
        root.setdefault(value, value)
        for near in tree.within(value, radius):
            a, b = find(near), find(value)
            if a != b:
                root[max(a, b)] = min(a, b)
        tree.add(value)
    return [(top, value) for value in root if (top := find(value)) != value]


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; the fingerprint's 64 bits as a signed long."""
    @F.pandas_udf("long")
    def simhash(column: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle) for text in column], "u8").view("i8"))

    return texts(docs).select("doc_id", simhash("text").alias("fingerprint"))


def _band_masks(radius: int) -> list[int]:
    """Masks of every three of ``radius`` + 3 bands: two linked fingerprints are equal under one of them."""
    edges = np.linspace(0, 64, radius + 4).round().astype(int).tolist()
    bands = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x | y | z for x, y, z in combinations(bands, 3)]


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (low, high) that connect the distinct fingerprints within ``radius`` bits of each other.

    Pairs are reduced to a spanning forest per tree: the links connect the same groups as all
    pairs would, with fewer links than fingerprints in each tree.
    """
    signed = np.array(_band_masks(radius), "u8").view("i8").tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(signed)])
    sharded = distinct.select("fingerprint", F.explode(keys).alias("shard")).select(
        "fingerprint", "shard.choice", "shard.bits")
    size = F.count("*").over(W.partitionBy("choice", "bits"))
    parts = F.ceil(F.col("size") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    trees = (sharded.withColumn("size", size).filter("size > 1").withColumn("parts", parts)
             .withColumn("own", own).withColumn("other", other)
             .groupBy("choice", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
             .agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1))

    @F.pandas_udf("array<struct<low:long,high:long>>")
    def links(members: pd.Series) -> pd.Series:
        def signed_pairs(values: np.ndarray) -> list[dict]:
            pairs = np.array(_tree_links(values, radius), "u8").reshape(-1, 2).view("i8")
            return [{"low": low, "high": high} for low, high in pairs.tolist()]
        return members.map(signed_pairs)

    return trees.select(F.explode(links("members")).alias("link")).select("link.low", "link.high").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Null and empty texts share
    fingerprint zero and are linked like any other. Equal rows get equal results.
    """
    prints = stored(fingerprints(docs, shingle), "simhash_fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash_distinct")
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), radius), "simhash_components")
    # Per distinct fingerprint: its group's root (itself if nothing is linked), then the group's smallest doc_id.
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near copies: of every linked group, the document with the smallest doc_id stays.

    Of fully repeated rows one stays, and likewise of rows without a doc_id that share a text.
    """
    return rows_named(docs, near_duplicates(docs, shingle, radius).filter("doc_id = component_id").select("doc_id").distinct())
