"""Exact duplicates by Patricia tries that own every distinct text.

Texts count as equal when they match byte for byte after ASCII white space is removed. A trie
stores full byte strings, compressed to one edge per branching point; a terminal node keeps the
text's owner. The tries work twice: each input partition first reduces its own copies, so a text
that fills a third of the corpus sends one row per partition; the rest is partitioned by length
and content hash, where a second trie settles the final owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import rows_named, texts

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text a trie holds before finished subtrees are handed on.
HELD_BYTES = 32 << 20

#: A text's owner so far: (minus its code points, its doc_id); the smaller one stays.
Owner = tuple[int, int]


class PatriciaTrie:
    """Byte strings with, at each terminal node, the smallest owner and the number of copies."""

    def __init__(self) -> None:
        self.root: dict[int, list] = {}
        self.held = 0

    def add(self, text: bytes, owner: Owner, copies: int = 1) -> None:
        # A node is [edge label, children by first byte, owner, copies]; the text b"" ends at a byte of -1.
        nodes, at = self.root, 0
        while at < len(text):
            node = nodes.get(text[at])
            if node is None:
                nodes[text[at]] = [text[at:], {}, owner, copies]
                self.held += len(text) - at
                return
            label = node[0]
            if not text.startswith(label, at):
                shared = _shared(label, text[at:at + len(label)])
                lower = [label[shared:], node[1], node[2], node[3]]
                node[:] = [label[:shared], {label[shared]: lower}, None, 0]
                label = node[0]
            at += len(label)
            if at == len(text):
                node[2:] = [min(node[2] or owner, owner), node[3] + copies]
                return
            nodes = node[1]
        node = nodes.setdefault(-1, [b"", {}, owner, 0])
        node[2:] = [min(node[2], owner), node[3] + copies]

    def drain(self) -> Iterator[tuple[bytes, Owner, int]]:
        """Every text with its owner and copies, subtree by subtree; each subtree is freed as it is read."""
        while self.root:
            waiting = [(b"", self.root.popitem()[1])]
            while waiting:
                prefix, (label, children, owner, copies) = waiting.pop()
                if copies:
                    yield prefix + label, owner, copies
                waiting += [(prefix + label, child) for child in children.values()]
        self.held = 0


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def squeezed(text: str) -> bytes:
    """UTF-8 bytes of the text without ASCII white space."""
    return text.encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


_OWNERS = "length long, hash long, text binary, points long, doc_id long, copies long"


def _rows(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
    columns: list[list] = [[] for _ in range(6)]
    waiting = 0
    for text, (points, doc_id), copies in trie.drain():
        key = xxhash.xxh64_intdigest(text) - (1 << 63)
        for column, value in zip(columns, (len(text), key, text, -points, doc_id, copies)):
            column.append(value)
        waiting += len(text)
        if waiting > HELD_BYTES // 4:
            yield _batch(columns)
            columns, waiting = [[] for _ in range(6)], 0
    if columns[0]:
        yield _batch(columns)


def _batch(columns: list[list]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           names=["length", "hash", "text", "points", "doc_id", "copies"])


def _local_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a partition, or of each stretch of it that fits into memory."""
    trie = PatriciaTrie()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            trie.add(squeezed(text), (-len(text), doc_id))
            if trie.held > HELD_BYTES:
                yield from _rows(trie)
    yield from _rows(trie)


def _final_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of equal texts. Rows arrive by length and hash, so equal texts are neighbours
    and every subtree before the current key is finished: it can be spilled at any time."""
    trie, key = PatriciaTrie(), None
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("length", "hash", "text", "points", "doc_id", "copies"))
        for length, hashed, text, points, doc_id, copies in zip(*columns):
            if (length, hashed) != key and trie.held > HELD_BYTES:
                yield from _digests(trie)
            key = length, hashed
            trie.add(text, (-points, doc_id), copies)
    yield from _digests(trie)


def _digests(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
    rows = [(hashlib.sha256(text).hexdigest(), owner[1], copies) for text, owner, copies in trie.drain()]
    if rows:
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["text_sha256", "keep_id", "group_size"])


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (its owner's doc_id) and group_size.

    The owner has the most code points before white space is removed, then the smallest doc_id.
    """
    local = texts(docs).filter("doc_id IS NOT NULL").mapInArrow(_local_owners, _OWNERS)
    by_key = local.repartition("length", "hash").sortWithinPartitions("length", "hash")
    return by_key.mapInArrow(_final_owners, "text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` with a doc_id.

    A null text counts as empty. Rows that repeat a doc_id and its text share that document's fate.
    """
    @F.pandas_udf("string")
    def digest(column: pd.Series) -> pd.Series:
        return column.map(lambda text: hashlib.sha256(squeezed(text)).hexdigest())

    rows = texts(docs).filter("doc_id IS NOT NULL").select("doc_id", digest("text").alias("text_sha256"))
    return rows.join(text_owners(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def keep_owners(docs: DataFrame) -> DataFrame:
    """``docs`` without exact duplicates: of equal texts, the owner's row stays.

    Of fully repeated rows one stays, and likewise of rows without a doc_id that share a text.
    """
    return rows_named(docs, text_owners(docs).select(F.col("keep_id").alias("doc_id")))
