"""Packing documents into fixed-length training sequences by first-fit decreasing.

Documents are tokenised where they lie and cut into full sequences and a remainder. The pieces
then meet in randomised groups of about ``GROUP`` documents; each group is packed by itself,
longest piece first, into the first sequence with room. A tournament tree over the sequences'
free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import texts
from eventide.llm.word_ids import byte_level_ids

#: Documents per group on average: enough for little padding, small enough for one task's memory.
GROUP = 2048


class FreeRoom:
    """A tournament tree over bins: every inner node holds the most free room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin that has room; returns the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        had = room[node]
        room[node] = had - size
        placed = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return placed, had


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset in it) for every size; equal sizes are placed in the order given."""
    free, out = FreeRoom(len(sizes), capacity), [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        placed, had = free.place(sizes[i])
        out[i] = placed, capacity - had
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
                 keep_ids: bool = True) -> DataFrame:
    """Documents as pieces of at most ``length`` token ids, each document ended by ``end_id``.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens,
    and ids (little-endian unsigned 32-bit integers) if ``keep_ids``. A null or empty text is
    its end id alone.
    """
    def pieces(text: str) -> list[dict]:
        ids = byte_level_ids(tokenizer_file)(text) + end_id.to_bytes(4, "little")
        cuts = [ids[i:i + 4 * length] for i in range(0, len(ids), 4 * length)]
        return [{"start": i * length, "length": len(cut) // 4, "ids_crc32": zlib.crc32(cut),
                 "doc_tokens": len(ids) // 4} | ({"ids": cut} if keep_ids else {}) for i, cut in enumerate(cuts)]

    fields = "start:long,length:long,ids_crc32:long,doc_tokens:long" + (",ids:binary" if keep_ids else "")

    @F.pandas_udf(f"array<struct<{fields}>>")
    def cut(column: pd.Series) -> pd.Series:
        return column.map(pieces)

    return texts(docs).select("doc_id", F.explode(cut("text")).alias("piece")).select("doc_id", "piece.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
                   keep_ids: bool = True, seed: int = 11) -> DataFrame:
    """``token_pieces`` of ``docs``, with the sequence each piece lies in and its offset there.

    Every id lies in exactly one piece; sequences hold at most ``length`` ids, without gaps from
    offset 0. An empty table gives no pieces; repeated rows are packed as often as they occur.
    """
    groups = max(1, -(-docs.count() // GROUP))
    pieces = token_pieces(docs, tokenizer_file, length, end_id, keep_ids).withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "doc_tokens", F.lit(seed)), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], kind="stable")
        placed = first_fit_decreasing(rows["length"].tolist(), length)
        base = int(rows["pack_group"].iloc[0]) << 32
        return rows.drop(columns="pack_group").assign(
            sequence_id=[base + number for number, _ in placed], offset=[offset for _, offset in placed])

    kept = [f"`{name}` {kind}" for name, kind in pieces.dtypes if name != "pack_group"]
    return pieces.groupBy("pack_group").applyInPandas(pack, ", ".join([*kept, "sequence_id long", "offset long"]))
