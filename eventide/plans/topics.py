"""Message-log jobs: payload decoding, the archive's audit rows, the employee loader's checks,
log compaction and per-partition offset statistics. Each ``run_*`` takes (spark, tables_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import random_token, record_repr
from eventide.operators import feed as feed_ops
from eventide.operators import topic as ops
from eventide.operators.rows import filter_computed
from eventide.plans.defaults import RUN_START, TOKEN_LENGTH, TOKEN_SEED
from eventide.sinks import keyed
from eventide.sources.tables import new_run_dir, read_for_parsing, read_table, table_path
from eventide.sources.topic import ParquetLog, topic_scan_earliest
from eventide.streaming.runs import micro_batch_run, run_to_end

# Topics of the message log.
RELAY_TOPIC = "wiki.relay"
STAFF_TOPIC = "staff.updates"
PINGS_TOPIC = "app.pings"
RAW_TOPIC = "misc.raw"


def _log(spark: SparkSession, tables_dir: str, *topics: str) -> DataFrame:
    log = read_for_parsing(spark, tables_dir, "topic_log")
    return ops.of_topic(log, *topics) if topics else log


def run_message_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload as UTF-8 text."""
    return ops.message_value(_log(spark, tables_dir))


def run_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App pings decoded with the schema (user, app_name); any malformed message fails the job."""
    return ops.decode_messages(_log(spark, tables_dir, PINGS_TOPIC), ["user", "app_name"], on_error="fail")


def run_json_double_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay messages unwrapped to event data and the change record's key fields."""
    return ops.json_double_decode(_log(spark, tables_dir, RELAY_TOPIC))


def run_record_repr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (key, value) tuple text of every relay message, the archive's row id."""
    return _log(spark, tables_dir, RELAY_TOPIC).select(
        "partition", "offset", record_repr(F.col("key"), F.col("value")).alias("testid"))


def run_random_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten seeded random letters per relay message."""
    ids = [F.col("topic"), F.col("partition"), F.col("offset")]
    return _log(spark, tables_dir, RELAY_TOPIC).select(
        "partition", "offset", random_token(ids, TOKEN_LENGTH, TOKEN_SEED).alias("token"))


def run_audit_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's audit row for every relay message."""
    return ops.audit_row(_log(spark, tables_dir, RELAY_TOPIC), RUN_START, TOKEN_SEED, TOKEN_LENGTH)


def run_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor lines of the raw topic split at commas."""
    return ops.split_payload(_log(spark, tables_dir, RAW_TOPIC), ",")


def run_flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff messages with the nested employee record lifted to columns."""
    return ops.flatten_nested(_log(spark, tables_dir, STAFF_TOPIC))


def run_format_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader's report line for every well-formed staff message."""
    return ops.employee_lines(_log(spark, tables_dir, STAFF_TOPIC))


def run_employee_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff messages the loader rejects, with the first reason."""
    return ops.employee_rejects(_log(spark, tables_dir, STAFF_TOPIC))


def run_employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's salary and marital history from the staff topic, written as a table."""
    out = f"{new_run_dir(spark, 'employee_history')}/history"
    ops.employee_history(_log(spark, tables_dir, STAFF_TOPIC)).write.parquet(out)
    return spark.read.parquet(out)


def run_topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range, gaps, repeats and time range."""
    return ops.topic_partition_offsets(_log(spark, tables_dir))


def run_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee row as Python-default JSON text."""
    emp = read_table(spark, tables_dir, "employee")
    return emp.select("name", ops.employee_json(emp).alias("json"))


def run_relay_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard rebuilt from the relay topic, windowed by message time.

    The topic is read as a stream and kept as a table of its own, so a restart reads only what is new.
    """
    run = new_run_dir(spark, "relay_dashboard")
    stream = topic_scan_earliest(spark, [RELAY_TOPIC], ParquetLog((table_path(tables_dir, "topic_log"),)))
    received = stream.writeStream.format("parquet").option("path", f"{run}/messages")
    run_to_end(micro_batch_run(received, f"{run}/checkpoint", available_now=True))
    return relay_dashboard(read_for_parsing(spark, run, "messages", suffix=""))


def relay_dashboard(relay: DataFrame, duration: str = "5 seconds") -> DataFrame:
    """Dashboard rows from relay messages: unwrap, treat every message as a change event, window.

    Messages that do not hold one JSON string are dropped; titles follow log order.
    """
    unwrapped = relay.select("timestamp", "partition", "offset", ops.relay_data().alias("data"))
    events = filter_computed(unwrapped, F.col("data").isNotNull()).withColumn("event", F.lit("message"))
    changes = feed_ops.with_changes(events)
    return feed_ops.windowed_dashboard(changes, duration, ts="timestamp", order=["timestamp", "partition", "offset"])


def run_keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed staff messages compacted to the last value per key, written as a keyed table."""
    table = f"{new_run_dir(spark, 'keyed_upsert')}/compacted"
    rows = _log(spark, tables_dir, STAFF_TOPIC).filter(F.col("key").isNotNull()) \
        .select("key", "value", *ops.LOG_ORDER, F.col("value").isNull().alias("deleted"))
    keyed.upsert_batch(rows, table, 0, ["key"], list(ops.LOG_ORDER))
    merged = keyed.read_keyed(spark, table, ["key"], list(ops.LOG_ORDER), deleted="deleted")
    return merged.select(F.col("key").cast("string").alias("key"), "value", *ops.LOG_ORDER)


# DuckDB reference SQL (tables registered as views under their names).
TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated, min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM topic_log GROUP BY topic, "partition"
"""

KEYED_UPSERT_SQL = """
SELECT decode(key) AS key, last.v AS value, last.ts AS "timestamp", last.p AS "partition", last.o AS "offset"
FROM (SELECT key, arg_max({'v': value, 'ts': "timestamp", 'p': "partition", 'o': "offset"},
                          ("timestamp", "partition", "offset")) AS last
      FROM topic_log WHERE topic = 'staff.updates' AND key IS NOT NULL GROUP BY key)
WHERE last.v IS NOT NULL
"""

MESSAGE_VALUE_SQL = """
SELECT topic, "partition", "offset", try(decode(value)) AS value FROM topic_log
"""

SPLIT_FIELDS_SQL = """
SELECT topic, "partition", "offset", string_split(try(decode(value)), ',') AS fields
FROM topic_log WHERE topic = 'misc.raw'
"""
