"""Feed and topic reports that no other test compares with plain Python."""

from __future__ import annotations

import collections
import json

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from eventide.operators import topic as topic_ops
from eventide.plans import dashboard, streams, topics
from eventide.sources.tables import new_run_dir


@pytest.fixture(params=["odd", "sf01"])
def tables(request):
    return request.getfixturevalue(request.param)


def _changes(path):
    for feed, day, event, data in duckdb.sql(
            f"select feed, strftime(ts at time zone 'UTC', '%Y-%m-%d'), event, data from '{path}/feed_events.parquet'").fetchall():
        if found := brute.change(event, data):
            yield feed, day, *found


def test_project_and_language_counts(spark, tables):
    projects, languages = collections.defaultdict(collections.Counter), collections.Counter()
    for feed, day, url, server_name, _ in _changes(tables):
        projects[feed].update({p: p in url for p in brute.PROJECTS})
        if "wikipedia" in url:
            languages[day, brute.language(server_name)] += 1
    got = {r.feed: tuple(r[p] for p in brute.PROJECTS) for r in dashboard.run_project_counts(spark, tables).collect()}
    assert got == {feed: tuple(n[p] for p in brute.PROJECTS) for feed, n in projects.items()}
    assert {(str(r.day), r.language): r.n for r in dashboard.run_language_counts(spark, tables).collect()} == languages


def test_language_counts_parse_every_record_once(spark, sf001):
    plans = [job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
             for job in (dashboard.run_project_counts, dashboard.run_language_counts)]
    assert plans[1].count("from_json") <= plans[0].count("from_json")


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _messages(path, topic, table="topic_log"):
    rows = duckdb.sql(f"select \"partition\", \"offset\", value from '{path}/{table}.parquet' where topic = '{topic}'").fetchall()
    for partition, offset, value in rows:
        try:
            yield partition, offset, value.decode()
        except (AttributeError, UnicodeDecodeError):
            yield partition, offset, None


def test_json_double_decode(spark, tables):
    expected = []
    for partition, offset, text in _messages(tables, "wiki.relay"):
        data = _json(text) if isinstance(_json(text), str) else None
        record = _json(data) if isinstance(_json(data), dict) else {}
        fields = [record.get(name) for name in ("server_url", "server_name", "title")]
        expected.append((partition, offset, data, *[f if isinstance(f, str) else None for f in fields]))
    assert sorted(map(tuple, topics.run_json_double_decode(spark, tables).collect()), key=repr) == sorted(expected, key=repr)


def _lines(path, table):
    for partition, offset, text in _messages(path, "staff.updates", table):
        e = _json(text)["employee"]
        yield partition, offset, f"Entry name: {e['name']} salary: {e['salary']} married: {e['married']}"


def test_report_lines_and_their_printing(spark, sf01):
    log = spark.read.parquet(f"{sf01}/staff_log.parquet")
    expected = sorted(_lines(sf01, "staff_log"))
    assert sorted(map(tuple, topic_ops.employee_lines(log).collect())) == expected
    printed, table = [], new_run_dir(spark, "line_test")
    write = streams.line_printer(table, limit=7, out=printed.append)
    write(topic_ops.employee_lines(log), 0)
    assert len(printed) == 7 and set(printed) <= {line for _, _, line in expected}
    assert sorted(map(tuple, spark.read.parquet(table).select("partition", "offset", "line").collect())) == expected
    # The job on the topic with malformed messages keeps the same lines as the plain report.
    assert streams.run_console_sink(spark, sf01).exceptAll(topics.run_format_line(spark, sf01)).count() == 0


def test_capture_dashboard(spark, sf01):
    """The dashboard over captured frames equals counts over the frames' own events."""
    expected = collections.defaultdict(collections.Counter)
    events = dashboard.run_sse_event_scan(spark, sf01).filter("seq IS NOT NULL AND ts IS NOT NULL").select(
        F.unix_micros("ts").alias("us"), "event", "data").collect()
    for us, event, data in events:
        if found := brute.change(event, data):
            expected[us // 5_000_000 * 5_000_000].update({"valid": 1} | {p: p in found[0] for p in brute.PROJECTS})
    got = dashboard.run_capture_dashboard(spark, sf01).withColumn("us", F.unix_micros("window_start")).collect()
    assert {r.us: tuple(r[p] for p in brute.PROJECTS) for r in got} == {
        us: tuple(n[p] for p in brute.PROJECTS) for us, n in expected.items()}
