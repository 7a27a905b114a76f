"""Daily app usage, kept up to date from the live ping topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.topic import app_usage_daily, decode_messages
from eventide.sinks import keyed
from eventide.sources.tables import new_run_dir, table_path
from eventide.sources.topic import KafkaLog, ParquetLog, topic_scan_earliest
from eventide.streaming.runs import micro_batch_run, run_to_end

PINGS_TOPIC = "app.pings"
#: What names a message: a copy that is read twice counts once.
MESSAGE = ["partition", "offset"]


def start_app_usage(spark: SparkSession, log: ParquetLog | KafkaLog, root: str, interval_s: float | None = None,
                    out: Callable[[str], None] = print) -> StreamingQuery:
    """Collect the ping topic of ``log`` under ``root``, from where the last call with that root stopped.

    Every batch reports its number of messages through ``out``; a malformed message fails the query. ``interval_s``
    keeps it running until it is stopped; without it, it ends when the topic is drained.
    """
    table = f"{root}/pings"
    if not keyed.table_exists(spark, table):
        keyed.write_batch(spark.createDataFrame([], "partition int, offset long, timestamp timestamp, user string, app_name string"),
                          table, -1)
    compaction = keyed.Compaction(table, MESSAGE)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(decode_messages(batch, ["user", "app_name"], keep=[*MESSAGE, "timestamp"]), table, batch_id)
        if n := spark.read.parquet(keyed.batch_path(table, batch_id)).count():
            out(f"Messages in this batch: {n}")
        compaction.after_batch(spark, batch_id)

    stream = topic_scan_earliest(spark, [PINGS_TOPIC], log)
    return micro_batch_run(stream.writeStream.foreachBatch(write), f"{root}/checkpoint", interval_s, available_now=interval_s is None)


def write_app_usage(spark: SparkSession, root: str) -> DataFrame:
    """Bring the usage table under ``root`` up to date with the collected pings; returns its rows."""
    app_usage_daily(keyed.read_keyed(spark, f"{root}/pings", MESSAGE)).write.mode("overwrite").parquet(f"{root}/usage")
    return spark.read.parquet(f"{root}/usage")


def run_app_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and app: pings, users, new users, and users of the last seven days."""
    root = new_run_dir(spark, "app_usage_daily")
    run_to_end(start_app_usage(spark, ParquetLog((table_path(tables_dir, "ping_log"),)), root))
    return write_app_usage(spark, root)
