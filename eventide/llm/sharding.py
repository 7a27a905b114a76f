"""Shards of nearly equal size by histogram sort.

Documents are ordered by a 64-bit key: 36 bits of the text's hash, then 28 bits of the doc_id's,
so equal texts are neighbours and even a text that fills a third of the corpus can be cut. The
shard boundaries are found without sorting: every pass counts the exact bytes below a set of
candidate keys across all partitions, and the next pass probes more finely around the wanted
sizes, until each boundary is within the tolerance. Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.llm.tables import stored, texts

#: Bytes counted for every document besides its text.
OVERHEAD = 16
#: Candidate keys a pass puts between two neighbouring known ones.
PROBES = 64
#: Rows that one task numbers within its stretch of a shard.
STRETCH_ROWS = 250_000
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _histogram(keyed: DataFrame, probes: np.ndarray) -> pd.DataFrame:
    """Exact bytes, and the least and greatest key, in every gap between neighbouring ``probes``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            gap = np.searchsorted(probes, rows["sort_key"].to_numpy(), side="right")
            yield rows.assign(gap=gap).groupby("gap", as_index=False).agg(
                size=("size", "sum"), low=("sort_key", "min"), high=("sort_key", "max"))

    parts = keyed.select("sort_key", "size").mapInPandas(count, "gap long, size long, low long, high long")
    # At most one row per probe reaches the driver.
    return parts.groupBy("gap").agg(F.sum("size").alias("size"), F.min("low").alias("low"),
                                    F.max("high").alias("high")).orderBy("gap").toPandas()


def splitters(keyed: DataFrame, parts: int, tolerance: float = 0.001) -> list[int]:
    """``parts`` - 1 ascending keys that cut (sort_key, size) into parts of nearly equal total size.

    A part holds the keys above the splitter before it, up to its own. Every cut is within
    ``tolerance`` of a part's mean size, or as near as a single key allows.
    """
    total = int(keyed.agg(F.sum("size")).first()[0] or 0)
    wanted = np.arange(1, parts) * total / parts
    # What is known so far: exact bytes at or below a key, from the keys that were probed.
    known_keys, known_bytes = [LOWEST], [0]
    probes = np.linspace(LOWEST, HIGHEST, parts * PROBES + 1)[1:-1].astype(np.int64)
    while total:
        counted = _histogram(keyed, probes)
        below = dict(zip(known_keys, known_bytes))
        at = 0
        for size, low, high in zip(counted["size"], counted["low"], counted["high"]):
            # Nothing lies between a gap's greatest key and the next gap's least, so both ends are exact.
            below[int(low) - 1 if low > LOWEST else LOWEST] = at
            below[int(high)] = at = at + int(size)
        known_keys, known_bytes = map(list, zip(*sorted(below.items())))
        ends = np.searchsorted(known_bytes, wanted)
        near = [min((abs(known_bytes[e] - w), known_keys[e]), (abs(known_bytes[e - 1] - w), known_keys[e - 1]))
                for e, w in zip(ends.tolist(), wanted)]
        open_gaps = {(known_keys[e - 1], known_keys[e]) for (miss, _), e in zip(near, ends.tolist())
                     if miss > tolerance * total / parts and known_keys[e] - known_keys[e - 1] > 1}
        if not open_gaps:
            return sorted(key for _, key in near)
        probes = np.unique([low + (high - low) * i // PROBES for low, high in open_gaps for i in range(PROBES + 1)]
                           ).astype(np.int64)
    return [LOWEST] * (parts - 1)


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every row of ``docs`` in one of ``shards`` shards of nearly equal bytes.

    Columns: doc_id, size (UTF-8 bytes of the text plus ``OVERHEAD``; null: none), text_crc32,
    shard, and slot (the row's number in its shard, from 0 without gaps). Equal texts share a
    shard unless a boundary has to cut through them. Repeated rows keep a slot each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low_bits = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 28))
    keyed = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64(text), 28), 28).bitwiseOR(low_bits).alias("sort_key")), "sharding_keys")
    # Each shard is cut into stretches by the same counts, so no task numbers a whole shard.
    per_shard = max(4, -(-keyed.count() // (shards * STRETCH_ROWS)))
    cuts = np.array(splitters(keyed, shards * per_shard), np.int64)

    @F.pandas_udf("long")
    def stretch(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="left"))

    placed = keyed.withColumn("stretch", stretch("sort_key"))
    counts = placed.groupBy("stretch").count()  # at most shards * per_shard rows
    before = W.partitionBy(F.floor(F.col("stretch") / per_shard)).orderBy("stretch")
    offsets = counts.select("stretch", (F.sum("count").over(before) - F.col("count")).alias("before"))
    number = F.row_number().over(W.partitionBy("stretch").orderBy("sort_key", "doc_id", "size", "text_crc32"))
    return (placed.withColumn("number", number).join(F.broadcast(offsets), "stretch")
            .select("doc_id", "size", "text_crc32", F.floor(F.col("stretch") / per_shard).cast("int").alias("shard"),
                    (F.col("before") + F.col("number") - 1).cast("long").alias("slot")))
