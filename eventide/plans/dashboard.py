"""Change-feed jobs: the windowed dashboard and the reports derived from the same feed.

Each ``run_*`` function takes ``(spark, tables_dir)``, reads the tables it needs and returns
the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import json_string_literal
from eventide.functions.snapshot import snapshot_document
from eventide.functions.text import PROJECTS, host_prefix, language_name, run_timestamp
from eventide.operators import feed as ops
from eventide.operators.rows import filter_computed
from eventide.sinks.http import dashboard_sender, http_post_sink
from eventide.sources.tables import new_run_dir, read_for_parsing, read_table
from eventide.streaming.dashboard import snapshot_requests

# The dashboard's flush period.
DASHBOARD_PERIOD = "5 seconds"


def post_dashboard(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The dashboard's windows, and the log of posting each one's snapshot once."""
    root = new_run_dir(spark, "change_dashboard")
    ops.change_dashboard(read_for_parsing(spark, tables_dir, "feed_events"), DASHBOARD_PERIOD).write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    return windows, http_post_sink(snapshot_requests(windows), dashboard_sender(spark), f"{root}/requests")


def run_change_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second window of the change feed: the snapshot the dashboard receives, posted once."""
    return post_dashboard(spark, tables_dir)[0]


def run_change_dashboard_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-second dashboard split by capture feed, so no window row holds every feed's titles."""
    changes = ops.with_changes(read_for_parsing(spark, tables_dir, "feed_events"))
    return ops.windowed_dashboard(changes, DASHBOARD_PERIOD, by=["feed"])


def run_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes per capture feed for each of the four projects."""
    return ops.project_counts(read_for_parsing(spark, tables_dir, "feed_events"), by=["feed"])


def run_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid Wikipedia changes per UTC day and language."""
    return ops.language_counts(read_for_parsing(spark, tables_dir, "feed_events"))


def run_language_counts_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, Wikipedia language counts over all fourteen names, zero-filled."""
    return ops.language_counts_dense(read_for_parsing(spark, tables_dir, "feed_events"))


def run_title_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wikipedia titles in arrival order per feed and UTC day."""
    return ops.title_concat(read_for_parsing(spark, tables_dir, "feed_events"), by=["feed"])


def run_tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per 5-second event-time window, every row and type counted."""
    return ops.tumbling_window(read_table(spark, tables_dir, "feed_events"), DASHBOARD_PERIOD)


def run_filter_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of type exactly 'message'."""
    return ops.filter_event_type(read_table(spark, tables_dir, "feed_events"), "message")


def run_filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose data mentions 'wikidata' (case-sensitive)."""
    df = read_for_parsing(spark, tables_dir, "feed_events")
    return ops.filter_contains(df, "data", "wikidata").select("seq", "ts", "data")


def run_drop_malformed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose data is exactly one strict JSON value."""
    df = read_for_parsing(spark, tables_dir, "feed_events")
    return ops.drop_malformed_json(df, "data").select("seq", "feed", "ts", "event", "data")


def run_host_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host prefix of every event whose data is a JSON object with a string server_name."""
    from eventide.functions.json import json_object_strings
    df = read_for_parsing(spark, tables_dir, "feed_events")
    rec = df.select("seq", json_object_strings(F.col("data"), ["server_name"]).alias("r"))
    rows = filter_computed(rec, F.col("r.ok") & F.col("r.server_name").isNotNull())
    return rows.select("seq", F.col("r.server_name").alias("server_name"),
                       host_prefix(F.col("r.server_name")).alias("prefix"))


def run_language_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct host prefix of the feed and its language name."""
    prefixes = run_host_prefix(spark, tables_dir).select("prefix").distinct()
    return prefixes.select("prefix", language_name(F.col("prefix")).alias("language"))


def run_json_string_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's data encoded as a JSON string literal, as the relay sends it."""
    df = read_for_parsing(spark, tables_dir, "feed_events")
    return df.select("seq", json_string_literal(F.col("data")).alias("wrapped"))


def run_snapshot_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dashboard window's snapshot as the JSON body the endpoint receives."""
    d = ops.change_dashboard(read_for_parsing(spark, tables_dir, "feed_events"), DASHBOARD_PERIOD)
    body = snapshot_document({p: F.col(p) for p in PROJECTS}, F.col("languages"), F.col("wordcloud"))
    return d.select("window_start", body.alias("body"))


def run_feed_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with frames captured twice removed: one row per seq."""
    return ops.feed_event_dedup(read_table(spark, tables_dir, "feed_events"))


def run_late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events arriving more than 10 minutes behind the feed's event-time high-water mark."""
    return ops.late_event_report(read_table(spark, tables_dir, "feed_events"))


def run_feed_quality_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly data-quality counts of the change feed."""
    return ops.feed_quality_per_window(read_for_parsing(spark, tables_dir, "feed_events"), "1 hour")


def run_run_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with the run's start time as UTC text (run start fixed for reproducibility)."""
    from eventide.plans.defaults import RUN_START
    df = read_for_parsing(spark, tables_dir, "feed_events")
    return df.select("seq", run_timestamp(RUN_START).alias("run_ts"))


def run_sse_event_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured SSE frames parsed into change-feed events."""
    from eventide.sources.sse import sse_event_scan
    return sse_event_scan(read_for_parsing(spark, tables_dir, "feed_frames"))


def run_capture_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change dashboard run on captured SSE frames."""
    from eventide.sources.sse import change_events
    return ops.change_dashboard(change_events(read_for_parsing(spark, tables_dir, "feed_frames")), DASHBOARD_PERIOD)


def run_feed_event_dedup_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated change feed, written as a table and read back."""
    from eventide.sources.tables import new_run_dir
    out = f"{new_run_dir(spark, 'feed_event_dedup')}/feed_events"
    ops.feed_event_dedup(read_table(spark, tables_dir, "feed_events")).write.parquet(out)
    return spark.read.parquet(out)


# DuckDB reference SQL for the jobs above whose result needs no JSON parsing. Tables are
# registered as views under their names; times are compared as UTC instants.
TUMBLING_WINDOW_SQL = """
SELECT to_timestamp(w // 1000000) AS window_start, to_timestamp(w // 1000000 + 5) AS window_end, count(*) AS n
FROM (SELECT epoch_us(ts) - (epoch_us(ts) % 5000000) AS w FROM feed_events)
GROUP BY w
"""

FILTER_EVENT_TYPE_SQL = """
SELECT seq, feed, ts, event, data FROM feed_events WHERE event = 'message'
"""

FILTER_CONTAINS_SQL = """
SELECT seq, ts, data FROM feed_events WHERE contains(data, 'wikidata')
"""

FEED_EVENT_DEDUP_SQL = """
SELECT DISTINCT ON (seq) seq, feed, ts, event, data FROM feed_events ORDER BY seq, ts, event, data
"""

LATE_EVENT_REPORT_SQL = """
SELECT seq, feed, ts, high, epoch_us(high) - epoch_us(ts) AS lag_us
FROM (SELECT seq, feed, ts,
             max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM feed_events)
WHERE high IS NOT NULL AND epoch_us(high) - epoch_us(ts) > 600000000
"""

RUN_TIMESTAMP_SQL = """
SELECT seq, '2024-03-18 00:00:07.100000' AS run_ts FROM feed_events
"""
