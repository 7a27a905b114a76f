"""A keyed table on shared storage: per-batch deltas plus latest-row-per-key reads.

Each write lands in its own folder ``<table>/batch_id=<n>``, overwritten as a whole, so
replaying a micro-batch (after a task or driver failure) rewrites the same files and never
duplicates rows. Readers take the last row per key across all batches, ordered by the
caller's order columns and then by batch id.

Loaders merge batches as they pile up (:class:`Compaction`): ``<table>/merged/<first>_<last>_<id>``
holds the last rows of a range of batches, and readers leave out what it replaces. To read a replaced
batch as well would change nothing, since its rows lose against the merged ones or are the same; so a
replay, a restart or a crash at any point is harmless.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.topic import latest_per_key

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows as the table's delta for ``batch_id`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def table_exists(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    return bool(fs.exists(path))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All deltas of the table, with their ``batch_id``."""
    return spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}=*")


class Part(NamedTuple):
    """A folder of a keyed table, with the batches it covers and when it was written (ms)."""
    low: int
    high: int
    path: str
    written: int
    merged: bool


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def folder_names(spark: SparkSession, table: str) -> list[str]:
    """Names of what lies directly in a table's folder; none if there is no such folder."""
    fs, path = _file_system(spark, table)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def drop_batch(spark: SparkSession, table: str, batch_id: int) -> None:
    """Delete a batch that the caller has written and nobody reads any more."""
    fs, path = _file_system(spark, batch_path(table, batch_id))
    fs.delete(path, True)


def _all_parts(spark: SparkSession, table: str) -> list[Part]:
    table = table.rstrip("/")
    parts = []
    for folder, form in ((table, rf"{BATCH_COLUMN}=(-?\d+)()"), (f"{table}/merged", r"(-?\d+)_(-?\d+)_\w+")):
        fs, path = _file_system(spark, folder)
        for status in fs.listStatus(path) if fs.exists(path) else ():
            name = status.getPath().getName()
            if match := re.fullmatch(form, name):
                written = status.getModificationTime()
                if match[2]:  # Only a finished merge counts.
                    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")
                    if not fs.exists(marker):
                        continue
                    written = fs.getFileStatus(marker).getModificationTime()
                parts.append(Part(int(match[1]), int(match[2] or match[1]), f"{folder}/{name}", written, bool(match[2])))
    return sorted(parts)


def live_parts(spark: SparkSession, table: str) -> list[Part]:
    """The table's folders in the order of their batches, without those that a later merge replaces."""
    parts = _all_parts(spark, table)
    merges = [part for part in parts if part.merged]
    return [part for part in parts if not any(m.low <= part.low and part.high <= m.high and part.written < m.written
                                              for m in merges)]


def replaced_parts(spark: SparkSession, table: str) -> list[str]:
    """Folders that readers leave out: those of earlier runs can be deleted once no reader uses them any more."""
    live = set(live_parts(spark, table))
    return [part.path for part in _all_parts(spark, table) if part not in live]


def _read_parts(spark: SparkSession, table: str, parts: Sequence[Part]) -> DataFrame:
    batches, merges = [p.path for p in parts if not p.merged], [p.path for p in parts if p.merged]
    frames = [spark.read.option("basePath", table).parquet(*batches)] if batches else []
    frames += [spark.read.parquet(*merges)] if merges else []
    return reduce(DataFrame.unionByName, [f.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")) for f in frames])


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all live parts with their ``batch_id``: the last one of every key, and some earlier ones."""
    parts = live_parts(spark, table)
    return _read_parts(spark, table, parts) if parts else read_batches(spark, table)


def read_keyed(spark: SparkSession, table: str, keys: Sequence[str], order_by: Sequence[str] = (),
               deleted: str | None = None) -> DataFrame:
    """The table's current rows: the last row per key by (``order_by``, batch_id).

    When ``deleted`` names a boolean column, keys whose last row has it set are removed.
    """
    rows = read_rows(spark, table)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    last = latest_per_key(rows, keys, [*order_by, BATCH_COLUMN], values)
    if deleted:
        last = last.filter(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted)
    return last


class Compaction:
    """Merges the folders of one keyed table while a loader writes it, so their number stays small.

    Once ``fan_in`` batches have piled up, they are merged, together with older parts that are no larger than all that
    is merged after them. Every part that is left alone is thus larger than its successors together: a table has at
    most about 2 * ``fan_in`` + log2(size) live and just replaced folders, and a row is rewritten about log2(size) times.

    What a merge replaces is deleted at the next merge, so readers have that long to finish. Only folders that this
    object wrote are deleted; :func:`replaced_parts` names those that an earlier run has left.
    """

    def __init__(self, table: str, keys: Sequence[str], order_by: Sequence[str] = (), fan_in: int = 16):
        self.table, self.keys, self.order_by, self.fan_in = table.rstrip("/"), keys, order_by, fan_in
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def after_batch(self, spark: SparkSession, batch_id: int) -> None:
        """To be called when a batch has been written."""
        self._written.add(batch_path(self.table, batch_id))
        parts = live_parts(spark, self.table)
        if sum(not part.merged for part in parts) < self.fan_in:
            return
        taken: list[Part] = []
        total = 0
        for part in reversed(parts):
            fs, path = _file_system(spark, part.path)
            size = fs.getContentSummary(path).getLength()
            if len(taken) >= self.fan_in and size > total:
                break
            taken.append(part)
            total += size
        rows = _read_parts(spark, self.table, taken)
        values = [c for c in rows.columns if c not in self.keys]
        target = f"{self.table}/merged/{min(p.low for p in taken)}_{max(p.high for p in taken)}_{uuid.uuid4().hex}"
        latest_per_key(rows, self.keys, [*self.order_by, BATCH_COLUMN], values).write.parquet(target)
        for path in self._replaced:
            fs, found = _file_system(spark, path)
            fs.delete(found, True)
        live = {part.path for part in live_parts(spark, self.table)}
        self._replaced = [part.path for part in taken if part.path in self._written and part.path not in live]
        self._written = self._written - set(self._replaced) | {target}


def upsert_batch(df: DataFrame, table: str, batch_id: int, keys: Sequence[str], order_by: Sequence[str]) -> None:
    """Collapse a batch to its last row per key, then write it as the batch's delta."""
    values = [c for c in df.columns if c not in keys]
    write_batch(latest_per_key(df, keys, order_by, values), table, batch_id)


def compact(spark: SparkSession, table: str, keys: Sequence[str], order_by: Sequence[str], target: str,
            batch_id: int = 0) -> None:
    """Write the table's merged state to ``target`` as a single batch."""
    write_batch(read_keyed(spark, table, keys, order_by), target, batch_id)


def upsert_writer(table: str, keys: Sequence[str], order_by: Sequence[str],
                  prepare: Callable[[DataFrame], DataFrame] | None = None, fan_in: int = 16) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into ``table`` and merges batches as they pile up."""
    compaction = Compaction(table, keys, order_by, fan_in)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        upsert_batch(rows, table, batch_id, keys, order_by)
        compaction.after_batch(batch.sparkSession, batch_id)
    return write


def stream_table_sink(stream: DataFrame, table: str, keys: Sequence[str], order_by: Sequence[str],
                      checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                      available_now: bool = True, processing_time: str | None = None):
    """Save every micro-batch of ``stream`` into the keyed ``table``; returns the started query.

    Offsets live in ``checkpoint``, so a restart continues after the last committed batch,
    and a replayed batch id overwrites its own delta.
    """
    writer = stream.writeStream.foreachBatch(upsert_writer(table, keys, order_by, prepare)) \
        .option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
