"""Streaming jobs over the message log and the change feed.

Each ``run_*`` takes (spark, tables_dir), runs its stream over the tables until the available
input is drained (``availableNow``), and returns the resulting table read back from shared
storage. Every run gets a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.json import is_json_value, json_object_strings, json_string_literal, utf8_text
from eventide.functions.text import utc_text
from eventide.operators import feed as feed_ops
from eventide.operators import topic as topic_ops
from eventide.operators.rows import filter_computed
from eventide.plans.dashboard import post_dashboard
from eventide.plans.defaults import RUN_START, TOKEN_LENGTH, TOKEN_SEED
from eventide.sinks import keyed
from eventide.sinks.console import print_lines
from eventide.sinks.http import dashboard_sender
from eventide.sinks.topic import publish_stream
from eventide.sources.tables import new_run_dir, read_for_parsing, read_table, read_table_stream, table_path
from eventide.sources.topic import KafkaLog, ParquetLog, topic_scan_earliest
from eventide.streaming import elapsed
from eventide.streaming.dashboard import DashboardStream
from eventide.streaming.elapsed_dashboard import ElapsedDashboard
from eventide.streaming.runs import micro_batch_run, run_to_end, stream_fan_out

PINGS_TOPIC = "app.pings"
RELAY_TOPIC = "wiki.relay"
STAFF_TOPIC = "staff.updates"
SNAPSHOT_TOPIC = "staff.snapshot"


def _log(tables_dir: str, name: str = "topic_log") -> ParquetLog:
    return ParquetLog((table_path(tables_dir, name),))


def _drain(writer, checkpoint: str):
    return run_to_end(micro_batch_run(writer, checkpoint, available_now=True))


def run_topic_scan_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay and ping topics read as a stream from the oldest message, written out as received."""
    run = new_run_dir(spark, "topic_scan_earliest")
    stream = topic_scan_earliest(spark, [RELAY_TOPIC, PINGS_TOPIC], _log(tables_dir))
    _drain(stream.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select(*topic_ops.ENVELOPE)


def batch_counter(table: str):
    """``foreachBatch`` body recording (batch_id, n) for every non-empty micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        keyed.write_batch(counted.filter(F.col("n") > 0).drop("batch_id"), table, batch_id)
    return write


def run_batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per micro-batch of the ping topic, not cumulative."""
    run = new_run_dir(spark, "batch_count")
    stream = topic_scan_earliest(spark, [PINGS_TOPIC], _log(tables_dir))
    _drain(stream.writeStream.foreachBatch(batch_counter(f"{run}/counts")), f"{run}/checkpoint")
    return keyed.read_batches(spark, f"{run}/counts").select(F.col("batch_id").cast("bigint"), "n")


def run_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All change-feed events counted since start, every type and repeat included."""
    run = new_run_dir(spark, "running_count")
    totals = read_table_stream(spark, tables_dir, "feed_events").groupBy().agg(F.count(F.lit(1)).alias("n"))
    table = f"{run}/totals"
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda b, i: keyed.write_batch(b, table, i))
    _drain(writer, f"{run}/checkpoint")
    # Complete mode rewrites the total every batch; the latest batch holds the final count.
    return keyed.read_batches(spark, table).orderBy(F.col("batch_id").desc()).limit(1).select("n")


def observer_writer(table: str, out=print):
    """``foreachBatch`` body: parse every message (failing on bad JSON), count, print and record."""
    def write(batch: DataFrame, batch_id: int) -> None:
        text = utf8_text("value")
        checked = F.when(is_json_value(text), F.lit(1)).otherwise(F.raise_error(F.concat(
            F.lit("message is not JSON at "), F.concat_ws("/", "topic", F.col("partition").cast("string"),
                                                           F.col("offset").cast("string")))))
        n = batch.agg(F.sum(checked).alias("n")).first()["n"] or 0
        if n == 0:
            return
        line = f"Messages in this batch: {n}"
        out(line)
        spark = batch.sparkSession
        keyed.write_batch(spark.createDataFrame([(int(n), line)], "n bigint, line string"), table, batch_id)
    return write


def observe_topic(spark: SparkSession, log: ParquetLog | KafkaLog, topic: str = PINGS_TOPIC, out=print) -> DataFrame:
    """Per micro-batch of a topic: the message count and its report line; fails when any message is not JSON."""
    run = new_run_dir(spark, "topic_observer")
    stream = topic_scan_earliest(spark, [topic], log)
    _drain(stream.writeStream.foreachBatch(observer_writer(f"{run}/batches", out)), f"{run}/checkpoint")
    return keyed.read_batches(spark, f"{run}/batches").select(F.col("batch_id").cast("bigint"), "n", "line")


def run_topic_observer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the ping topic: the message count and its report line."""
    return observe_topic(spark, _log(tables_dir))


def archive_rows(batch: DataFrame, started: dt.datetime = RUN_START) -> DataFrame:
    """Audit rows of relay messages, keyed by testid."""
    return topic_ops.audit_row(batch, started, TOKEN_SEED, TOKEN_LENGTH) \
        .select("testid", "date", "time1", "time2", "partition", "offset")


#: A later run's rows replace an earlier one's; within a run the last message wins.
ARCHIVE_ORDER = ("time1", "partition", "offset")


def start_archive(spark: SparkSession, log: ParquetLog | KafkaLog, root: str, started: dt.datetime = RUN_START,
                  interval: str | None = None) -> StreamingQuery:
    """Archive the relay topic of ``log`` under ``root``, from where the last call with that root stopped.

    ``interval`` (such as "5 seconds") keeps the query running until it is stopped; without it,
    the query ends when the topic is drained. :func:`read_archive` reads the result.
    """
    return keyed.stream_table_sink(
        topic_scan_earliest(spark, [RELAY_TOPIC], log), f"{root}/archive", ["testid"], list(ARCHIVE_ORDER),
        f"{root}/checkpoint", prepare=lambda batch: archive_rows(batch, started), processing_time=interval)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive under ``root``: one row per distinct message text."""
    return keyed.read_keyed(spark, f"{root}/archive", ["testid"], list(ARCHIVE_ORDER)).select(
        "testid", "date", "time1", "time2")


def run_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relay message stored as an audit row keyed by its (key, value) text."""
    root = new_run_dir(spark, "raw_archive")
    run_to_end(start_archive(spark, _log(tables_dir), root))
    return read_archive(spark, root)


def seed_employee_table(spark: SparkSession, employee: DataFrame, table: str) -> None:
    """Write the current employee table as the keyed table's initial state (before any message)."""
    seed = employee.select("name", "salary", "married", F.lit(None).cast("timestamp").alias("timestamp"),
                           F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))
    keyed.write_batch(seed, table, -1)


def employee_writer(table: str, quarantine: str | None):
    """``foreachBatch`` body of the employee loader: validate, quarantine or fail, upsert."""
    compaction = keyed.Compaction(table, ["name"], list(topic_ops.LOG_ORDER))

    def write(batch: DataFrame, batch_id: int) -> None:
        if quarantine is None:
            good = topic_ops.employee_updates(batch, on_error="fail")
        else:
            checked = topic_ops.with_employee_checks(batch).cache()
            try:
                bad = checked.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
                keyed.write_batch(bad, quarantine, batch_id)
                good = checked.filter(F.col("reason").isNull()).select("name", "salary", "married",
                                                                       *topic_ops.LOG_ORDER)
                keyed.upsert_batch(good, table, batch_id, ["name"], list(topic_ops.LOG_ORDER))
            finally:
                checked.unpersist()
        if quarantine is None:
            keyed.upsert_batch(good, table, batch_id, ["name"], list(topic_ops.LOG_ORDER))
        compaction.after_batch(batch.sparkSession, batch_id)
    return write


def start_employee_ingest(spark: SparkSession, employee: DataFrame, log: ParquetLog | KafkaLog, root: str,
                          quarantine: bool = False, interval: str | None = None) -> StreamingQuery:
    """Load the staff topic of ``log`` into the employee table under ``root``, from where the last call stopped.

    The first call starts the table from ``employee``. ``interval`` keeps the query running until
    it is stopped; without it, the query ends when the topic is drained.
    """
    table = f"{root}/employee"
    if not keyed.table_exists(spark, table):
        seed_employee_table(spark, employee, table)
    writer = topic_scan_earliest(spark, [STAFF_TOPIC], log).writeStream.foreachBatch(
        employee_writer(table, f"{root}/quarantine" if quarantine else None))
    if interval:
        writer = writer.trigger(processingTime=interval)
    return micro_batch_run(writer, f"{root}/checkpoint", available_now=interval is None)


def read_employees(spark: SparkSession, root: str) -> DataFrame:
    """The employee table under ``root``."""
    return keyed.read_keyed(spark, f"{root}/employee", ["name"], list(topic_ops.LOG_ORDER)).select(
        "name", "salary", "married")


def _employees_after(spark: SparkSession, tables_dir: str, log: str, quarantine: bool) -> DataFrame:
    root = new_run_dir(spark, "employee_ingest")
    run_to_end(start_employee_ingest(spark, read_table(spark, tables_dir, "employee"), _log(tables_dir, log), root,
                                     quarantine))
    return read_employees(spark, root)


def run_employee_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee table after loading the staff topic; any malformed message fails the job."""
    return _employees_after(spark, tables_dir, "topic_log", quarantine=False)


def run_employee_ingest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee table after the same fail-fast load of a staff log without malformed messages."""
    return _employees_after(spark, tables_dir, "staff_log", quarantine=False)


def run_employee_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee table after loading the staff topic, malformed messages quarantined."""
    return _employees_after(spark, tables_dir, "topic_log", quarantine=True)


def ping_records(batch: DataFrame) -> DataFrame:
    """(user, app_name) records of ping messages that are JSON objects with a string user."""
    rec = json_object_strings(utf8_text("value"), ["user", "app_name"])
    rows = filter_computed(batch.withColumn("_r", rec), F.col("_r.ok") & F.col("_r.user").isNotNull())
    return rows.select(F.col("_r.user").alias("user"), F.col("_r.app_name").alias("app_name"),
                       *topic_ops.LOG_ORDER)


def run_stream_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping records saved per micro-batch into a table keyed by user (last record wins)."""
    run = new_run_dir(spark, "stream_table_sink")
    stream = topic_scan_earliest(spark, [PINGS_TOPIC], _log(tables_dir))
    keyed.stream_table_sink(stream, f"{run}/users", ["user"], list(topic_ops.LOG_ORDER), f"{run}/checkpoint",
                            prepare=ping_records).awaitTermination()
    return keyed.read_keyed(spark, f"{run}/users", ["user"], list(topic_ops.LOG_ORDER)) \
        .select("user", "app_name", "timestamp")


def run_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows appended to the snapshot topic as keyless JSON messages."""
    run = new_run_dir(spark, "topic_publish")
    employees = read_table_stream(spark, tables_dir, "employee")
    messages = topic_ops.to_messages(employees, topic_ops.employee_json(employees), SNAPSHOT_TOPIC)
    run_to_end(publish_stream(messages, f"{run}/checkpoint", log_path=f"{run}/log"))
    return spark.read.parquet(f"{run}/log").select("key", "value", "topic")


def run_micro_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic log drained in micro-batches of one file each: per batch, rows processed."""
    run = new_run_dir(spark, "micro_batch_run")
    log = ParquetLog((table_path(tables_dir, "topic_log"),), max_files_per_trigger=1)
    stream = topic_scan_earliest(spark, ["wiki.relay", "staff.updates", "app.pings", "misc.raw"], log)
    _drain(stream.writeStream.foreachBatch(batch_counter(f"{run}/counts")), f"{run}/checkpoint")
    return keyed.read_batches(spark, f"{run}/counts").select(F.col("batch_id").cast("bigint"), "n")


def line_printer(table: str, limit: int | None = 10, out=print):
    """``foreachBatch`` body: keep every micro-batch in ``table`` and print the first ``limit`` of its lines."""
    show = print_lines("line", out, limit)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, table, batch_id)
        # Printed from the table, so the batch is computed once.
        show(batch.sparkSession.read.parquet(keyed.batch_path(table, batch_id)), batch_id)
    return write


def run_console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch's message report lines printed to the console (and kept as a table)."""
    run = new_run_dir(spark, "console_sink")
    stream = topic_scan_earliest(spark, [STAFF_TOPIC], _log(tables_dir))
    _drain(topic_ops.employee_lines(stream).writeStream.foreachBatch(line_printer(f"{run}/printed")), f"{run}/checkpoint")
    return keyed.read_batches(spark, f"{run}/printed").select("partition", "offset", "line")


def relay_messages(events: DataFrame) -> DataFrame:
    """Every event's data as a keyless relay message, JSON-encoded a second time."""
    return events.select("seq", F.lit(None).cast("binary").alias("key"),
                         F.encode(json_string_literal(F.col("data")), "UTF-8").alias("value"),
                         F.lit(RELAY_TOPIC).alias("topic"))


def _relay_fan_out(spark: SparkSession, tables_dir: str, job: str):
    run = new_run_dir(spark, job)
    events = read_table_stream(spark, tables_dir, "feed_events")
    dash = DashboardStream(f"{run}/dashboard")

    def relay_branch(stream: DataFrame):
        return relay_messages(stream).writeStream.foreachBatch(
            lambda batch, batch_id: keyed.write_batch(batch, f"{run}/relay", batch_id))

    def dashboard_branch(stream: DataFrame):
        from eventide.streaming.dashboard import dashboard_updates
        return dashboard_updates(stream).writeStream.outputMode("update").foreachBatch(dash.write_batch)

    queries = stream_fan_out(events, {"relay": relay_branch, "dashboard": dashboard_branch}, f"{run}/checkpoints")
    for q in queries.values():
        run_to_end(q)
    dash.flush(spark)
    return run, queries, dash


def run_feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change-feed event published double-encoded to the relay topic, beside the dashboard."""
    run, _, _ = _relay_fan_out(spark, tables_dir, "feed_relay")
    return spark.read.parquet(f"{run}/relay").select("seq", "key", "value", "topic")


def run_stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed stream sent to a relay and to the dashboard: rows each branch wrote, in how many batches."""
    run, _, dash = _relay_fan_out(spark, tables_dir, "stream_fan_out")
    windows = dash.current(spark).agg(F.count(F.lit(1)).alias("rows"))

    def batches(table: str) -> DataFrame:
        return keyed.read_batches(spark, table).agg(F.count_distinct("batch_id").cast("int").alias("batches"))

    relay = keyed.read_batches(spark, f"{run}/relay").agg(F.count(F.lit(1)).alias("rows"))
    return relay.crossJoin(batches(f"{run}/relay")).withColumn("branch", F.lit("relay")).unionByName(
        windows.crossJoin(batches(dash.windows)).withColumn("branch", F.lit("dashboard"))).select(
        "branch", "rows", "batches")


def run_change_dashboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live dashboard over the feed as a stream: one snapshot per closed 5-second window."""
    run = new_run_dir(spark, "change_dashboard_stream")
    events = read_table_stream(spark, tables_dir, "feed_events")
    dash = DashboardStream(run, sender=dashboard_sender(spark))
    q = run_to_end(dash.start(events))
    dash.record_late_rows(spark, q)
    dash.flush(spark)
    return dash.current(spark)


def run_http_post_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log of posting every dashboard window once."""
    return post_dashboard(spark, tables_dir)[1].select("window_start", "idempotency_key", "body")


def run_change_dashboard_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard with the per-feed elapsed flush rule, kept up to date by every micro-batch."""
    dash = ElapsedDashboard(new_run_dir(spark, "change_dashboard_elapsed"))
    run_to_end(dash.start(read_table_stream(spark, tables_dir, "feed_events")))
    return dash.current(spark)


def run_elapsed_flush_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the elapsed flush windows and their valid-row counts."""
    return elapsed.elapsed_flush_window(read_for_parsing(spark, tables_dir, "feed_events"))


def run_window_counts_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window wikimedia and wikidata counts appended once per window to a table."""
    from eventide.sinks.table import append_once
    run = new_run_dir(spark, "window_counts_sink")
    windows = feed_ops.change_dashboard(read_for_parsing(spark, tables_dir, "feed_events"))
    rows = windows.select(utc_text("window_start").alias("date"),
                          F.col("wikimedia").alias("wiki_commons"), F.col("wikidata").alias("wiki_data"))
    append_once(rows, f"{run}/window_counts", ["date"])
    return spark.read.parquet(f"{run}/window_counts")


# DuckDB reference SQL (tables registered as views under their names).
TOPIC_SCAN_EARLIEST_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_log WHERE topic IN ('wiki.relay', 'app.pings')
"""

RUNNING_COUNT_SQL = """
SELECT count(*) AS n FROM feed_events
"""
