"""Token ids in files with constant-time access by document.

A dataset folder holds two tables. ``shards`` has the ids of consecutive documents as raw binary
payloads, in ascending doc_id order, each with the index of its own documents. ``directory`` has
each shard's key range and the number of ids in all shards before it.

The index is a minimal perfect hash: a cascade of bit arrays, where every key sits at the first
level on which no other key claims its position. The rank of its bit numbers the keys from 0
without gaps, and leads to the document's place among the shard's offsets. The keys themselves
are not needed for access; a stored 32-bit fingerprint per key turns away unknown ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.llm.tables import texts
from eventide.llm.word_ids import column_ids, spaceless_words

#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_IDS = 1 << 20
#: Bits per key that is left at a level: more take space, fewer take more levels.
BITS_PER_KEY = 2

_SHARD = ("first_id long, last_id long, number int, n_ids long, payload binary, doc_ids binary, offsets binary, "
          "levels binary, bits binary, places binary, fingerprints binary")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits per key and seed (multiply and shift, as in splitmix)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1: ``levels`` has the bit arrays' sizes, ``bits`` their bits."""

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.starts = np.concatenate([[0], np.cumsum(levels)]).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(bits)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, parts = [], []
        while len(keys):
            size = BITS_PER_KEY * len(keys) + 1
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            parts.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(levels, np.int64), np.concatenate([*parts, np.zeros(0, bool)]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that aren't stored, any number for the others."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.levels.tolist()):
            at = self.starts[level] + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self.bits[at]
            out[left[here]] = self.ranks[at[here]]
            left = left[~here]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def _shard(number: int, doc_ids: list[int], payloads: list[bytes]) -> dict:
    keys, places = np.unique(np.array(doc_ids, "<i8"), return_index=True)
    index = PerfectHash.build(keys)
    order = index(keys)
    placed, prints = np.empty(len(keys), "<u4"), np.empty(len(keys), "<u4")
    placed[order], prints[order] = places, _fingerprints(keys)
    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in payloads])]).astype("<i8")
    return {"first_id": doc_ids[0], "last_id": doc_ids[-1], "number": number, "n_ids": int(offsets[-1]),
            "payload": b"".join(payloads), "doc_ids": np.array(doc_ids, "<i8").tobytes(),
            "offsets": offsets.tobytes(), "levels": index.levels.astype("<i8").tobytes(),
            "bits": np.packbits(index.bits).tobytes(), "places": placed.tobytes(), "fingerprints": prints.tobytes()}


class ShardReader:
    """Keyed access to one row of the ``shards`` table."""

    def __init__(self, row: dict):
        levels = np.frombuffer(row["levels"], "<i8")
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(levels.sum())).astype(bool)
        self.index = PerfectHash(levels, bits)
        self.places, self.prints = np.frombuffer(row["places"], "<u4"), np.frombuffer(row["fingerprints"], "<u4")
        self.offsets, self.payload = np.frombuffer(row["offsets"], "<i8"), memoryview(row["payload"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place in the shard of each key's first document, or -1 if the key isn't stored here."""
        numbers = self.index(keys)
        known = (numbers >= 0) & (self.prints[numbers] == _fingerprints(keys))
        return np.where(known, self.places[numbers].astype(np.int64), -1)

    def ids(self, place: int) -> memoryview:
        """The document's ids as little-endian unsigned 32-bit integers."""
        return self.payload[4 * int(self.offsets[place]):4 * int(self.offsets[place + 1])]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Tokenise ``docs`` and write them under ``path`` in ascending doc_id order.

    A null text is empty; every document ends with ``end_id``. Rows without a doc_id have no key
    and are left out; rows that repeat one lie next to each other, and access leads to the first.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = spaceless_words(tokenizer_file), end_id.to_bytes(4, "little")
        number, held, doc_ids, payloads = 0, 0, [], []
        for batch in batches:
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), column_ids(batch["text"], encode)):
                ids = text_ids + end
                if doc_ids and held + len(ids) > 4 * SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([_shard(number, doc_ids, payloads)], schema)
                    number, held, doc_ids, payloads = number + 1, 0, [], []
                doc_ids.append(doc_id)
                payloads.append(ids)
                held += len(ids)
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_shard(number, doc_ids, payloads)], schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _SHARD.split(", "))])
    # All rows of a doc_id land in one partition, so the first key and the number in it order the shards.
    ordered = texts(docs).filter("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _SHARD).write.parquet(f"{path}/shards")
    written = docs.sparkSession.read.schema(_SHARD).parquet(f"{path}/shards")
    before = W.orderBy("first_id", "number").rowsBetween(W.unboundedPreceding, -1)  # one short row per shard
    written.select("first_id", "last_id", "number", "n_ids",
                   F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before")
                   ).write.parquet(f"{path}/directory")


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """Every document of a dataset, fetched by its key: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before it. ``keep_ids`` includes the ids themselves.
    """
    fields = "first_id long, number int, doc_id long, within long, n_tokens long, ids_crc32 long" + \
        (", ids binary" if keep_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard, keys = ShardReader(row), np.frombuffer(row["doc_ids"], "<i8")
                # Rows that repeat a key follow its first one.
                places = shard.find(keys) + np.arange(len(keys)) - np.searchsorted(keys, keys)
                ids = [shard.ids(place) for place in places.tolist()]
                columns = {"first_id": [row["first_id"]] * len(keys), "number": pa.array([row["number"]] * len(keys),
                           pa.int32()), "doc_id": keys, "within": shard.offsets[places],
                           "n_tokens": [len(x) // 4 for x in ids], "ids_crc32": [zlib.crc32(x) for x in ids]}
                yield pa.record_batch(columns | ({"ids": pa.array([bytes(x) for x in ids], pa.binary())}
                                                 if keep_ids else {}))

    shards = spark.read.schema(_SHARD).parquet(f"{path}/shards")
    directory = spark.read.parquet(f"{path}/directory").select("first_id", "number", "ids_before")
    rows = shards.mapInArrow(documents, fields).join(directory, ["first_id", "number"])
    return rows.select("doc_id", (F.col("ids_before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32",
                       *(["ids"] if keep_ids else []))


def fetch_documents(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """(doc_id, ids) of the documents that ``keys`` (doc_id) asks for; unknown keys give no row.

    The directory names the one shard that can hold a key, so only that shard's index is asked.
    """
    directory = spark.read.parquet(f"{path}/directory").select("first_id", "last_id", "number")
    asked = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    routed = asked.join(directory, F.col("doc_id").between(F.col("first_id"), F.col("last_id"))).groupBy(
        "first_id", "number").agg(F.sort_array(F.collect_list("doc_id")).alias("wanted"))

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard, wanted = ShardReader(row), np.array(row["wanted"], "<i8")
                places = shard.find(wanted)
                yield pa.record_batch({"doc_id": wanted[places >= 0], "ids": pa.array(
                    [bytes(shard.ids(place)) for place in places.tolist() if place >= 0], pa.binary())})

    shards = spark.read.schema(_SHARD).parquet(f"{path}/shards")
    return shards.join(routed, ["first_id", "number"]).mapInArrow(fetched, "doc_id long, ids binary")
