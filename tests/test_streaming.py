"""Streams: elapsed windows, stream-equals-batch, resuming, idempotent sinks and delivery."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.plans import dashboard, streams
from eventide.sinks import keyed
from eventide.sinks.http import failed_sends, http_post_sink, record_only
from eventide.sources.tables import new_run_dir
from eventide.streaming.elapsed import elapsed_flush_window

UTC = dt.timezone.utc
SCHEMA = "seq long, feed string, ts timestamp, event string, data string"
# A made-up valid change record, repeated at chosen seconds.
GOOD = json.dumps({"server_url": "https://www.wikidata.org", "server_name": "www.wikidata.org", "title": "Q"})


def _feed(seconds, bad=()):
    return [(i, "f", dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=UTC), "message", "{" if s in bad else GOOD)
            for i, s in enumerate(seconds)]


@pytest.mark.parametrize("bad,expected", [((), [(0, 6, 4), (6, 20, 2)]), ((6,), [(0, 7, 4), (7, 20, 1)])])
def test_elapsed_windows(spark, bad, expected):
    df = spark.createDataFrame(_feed([0, 2, 5, 6, 7, 20, 21], bad), SCHEMA)
    got = sorted((r.s, r.e, r.n) for r in elapsed_flush_window(df).selectExpr(
        "second(window_start) s", "second(window_end) e", "n").collect())
    assert got == expected


def test_elapsed_windows_across_silences(spark):
    # Silences longer than the delay split the feed into segments scanned separately; the
    # first row after each silence closes the window the previous segment left open.
    df = spark.createDataFrame(_feed([0, 2, 4, 20, 21, 30, 31]), SCHEMA)
    got = sorted((r.s, r.e, r.n) for r in elapsed_flush_window(df).selectExpr(
        "second(window_start) s", "second(window_end) e", "n").collect())
    assert got == [(0, 20, 4), (20, 30, 2)]


def test_elapsed_non_message_closes_without_joining(spark):
    rows = _feed([0, 2]) + [(9, "f", dt.datetime(2024, 1, 1, 0, 0, 9, tzinfo=UTC), "error", "")]
    got = [(r.n,) for r in elapsed_flush_window(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(2,)]


def test_elapsed_stream_equals_batch(spark, sf01):
    batch = streams.run_elapsed_flush_window(spark, sf01)
    stream = streams.run_change_dashboard_elapsed(spark, sf01)
    assert stream.count() == batch.count()
    assert stream.select("feed", "window_start", "window_end").exceptAll(
        batch.select("feed", "window_start", "window_end")).count() == 0


@pytest.mark.parametrize("period_us", [3_600_000_000, 7_000_000])
def test_elapsed_stream_with_late_rows_and_a_restart(spark, period_us):
    # A made-up feed, dense and with equal times, whose rows arrive in five batches in any order.
    import random

    from eventide.streaming.elapsed_dashboard import ElapsedDashboard
    from eventide.streaming.runs import run_to_end
    rnd, start = random.Random(5), dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, rnd.choice("ab"), start + dt.timedelta(seconds=rnd.randrange(120)), "message", rnd.choice([GOOD, GOOD, "{"]))
            for i in range(150)]
    root = new_run_dir(spark, "test_elapsed_late")
    for part in (slice(0, 60), slice(60, 150)):
        for i in range(part.start, part.stop, 30):
            spark.createDataFrame(rows[i:i + 30], SCHEMA).coalesce(1).write.mode("append").parquet(root + "/feed")
        dash = ElapsedDashboard(root, period_us=period_us)
        events = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(root + "/feed")
        run_to_end(dash.start(events))
    got = sorted(map(tuple, dash.current(spark).select("feed", "window_start", "window_end", "wikidata").collect()))
    assert len(got) > 20 and got == sorted(map(tuple, elapsed_flush_window(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_elapsed_stream_reads_recent_periods_only(spark, monkeypatch):
    # A made-up feed in order, one row a second; every batch brings 40 seconds, a period is 10 seconds long.
    from eventide.streaming.elapsed_dashboard import ElapsedDashboard
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, "f", start + dt.timedelta(seconds=i), "message", GOOD) for i in range(160)]
    dash, read = ElapsedDashboard(new_run_dir(spark, "test_elapsed_periods"), period_us=10_000_000), []
    original = ElapsedDashboard.read_periods

    def noted(self, spark, table, *args):
        found = original(self, spark, table, *args)
        read.append({int(name.split("period=")[1].split("/")[0]) for name in found.inputFiles()})
        return found

    first = int(start.timestamp()) // 10
    monkeypatch.setattr(ElapsedDashboard, "read_periods", noted)
    for batch_id in (0, 1, 2, 3, 3):  # the last one is replayed
        read.clear()
        dash.write_batch(spark.createDataFrame(rows[40 * batch_id:40 * batch_id + 40], SCHEMA), batch_id)
        assert min(set().union(*read)) >= first + 4 * batch_id - 2
    got = sorted(map(tuple, dash.current(spark).select("feed", "window_start", "window_end", "wikidata").collect()))
    assert got == sorted(map(tuple, elapsed_flush_window(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_dashboard_stream_equals_batch(spark, sf01):
    batch = dashboard.run_change_dashboard(spark, sf01)
    stream = streams.run_change_dashboard_stream(spark, sf01)
    cols = ["window_start", "window_end", "wikidata", "wiktionary", "wikipedia", "wikimedia", "wordcloud"]
    assert stream.count() == batch.count()
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_relay_values_decode_to_data(spark, sf001):
    relay = streams.run_feed_relay(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/feed_events.parquet")
    events = {r.seq: r.data for r in feed.collect()}
    rows = relay.collect()
    assert len(rows) == feed.count()
    for r in rows:
        assert json.loads(bytes(r.value).decode()) == events[r.seq] and r.key is None and r.topic == "wiki.relay"


def test_keyed_table_replay_is_idempotent(spark):
    table = new_run_dir(spark, "test_keyed") + "/t"
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 5, 1)], "k string, v int, o int")
    keyed.upsert_batch(df, table, 0, ["k"], ["o"])
    first = keyed.read_keyed(spark, table, ["k"], ["o"]).collect()
    keyed.upsert_batch(df, table, 0, ["k"], ["o"])
    assert sorted(keyed.read_keyed(spark, table, ["k"], ["o"]).collect()) == sorted(first)
    assert sorted((r.k, r.v) for r in first) == [("a", 2), ("b", 5)]


def test_batch_counts_sum_to_topic(spark, sf01):
    counts = streams.run_batch_count(spark, sf01)
    pings = spark.read.parquet(f"{sf01}/topic_log.parquet").filter("topic = 'app.pings'").count()
    assert counts.agg(F.sum("n")).first()[0] == pings and counts.filter("n < 1").count() == 0


def test_running_count(spark, sf01):
    assert streams.run_running_count(spark, sf01).first().n == spark.read.parquet(
        f"{sf01}/feed_events.parquet").count()


def test_observer_fails_on_bad_message(spark, sf001):
    with pytest.raises(Exception):
        streams.run_topic_observer(spark, sf001).collect()


def test_http_sink_counts_failures_and_keeps_going(spark):
    df = spark.createDataFrame([("k1", "{}"), ("k2", "{}"), ("k3", "{}")], "idempotency_key string, body string")

    def flaky(key, body, timeout):
        if key == "k2":
            raise OSError("connection refused")
        return 500 if key == "k3" else 200
    log = new_run_dir(spark, "test_requests")
    sent = http_post_sink(df.coalesce(1), flaky, log)
    assert {r.idempotency_key: r.status for r in sent.collect()} == {"k1": 200, "k2": 0, "k3": 500}
    assert failed_sends(sent).count() == 2
    for _ in range(2):  # a replayed batch overwrites its own requests
        http_post_sink(df, record_only, log, batch_id=1)
    assert keyed.read_batches(spark, log).count() == 6


def test_employee_ingest_quarantine_keeps_untouched_rows(spark, sf01):
    out = streams.run_employee_ingest_quarantine(spark, sf01)
    base = spark.read.parquet(f"{sf01}/employee.parquet")
    assert out.count() == out.select("name").distinct().count()
    assert base.join(out, "name", "left_anti").count() == 0


def test_employee_ingest_fails_on_malformed(spark, sf001):
    with pytest.raises(Exception, match="malformed employee message"):
        streams.run_employee_ingest(spark, sf001).collect()


def test_tumbling_window_stream_equals_batch(spark, sf01):
    from eventide.operators.feed import tumbling_window
    from eventide.sources.tables import read_table_stream
    from eventide.streaming.runs import micro_batch_run, run_to_end
    run = new_run_dir(spark, "test_tumbling")
    counts = tumbling_window(read_table_stream(spark, sf01, "feed_events"), watermark="10 minutes")
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda b, i: keyed.write_batch(b, run + "/t", i))
    run_to_end(micro_batch_run(writer, run + "/checkpoint", available_now=True))
    streamed = keyed.read_batches(spark, run + "/t").orderBy(F.col("batch_id").desc())
    last = streamed.agg(F.max("batch_id")).first()[0]
    got = streamed.filter(F.col("batch_id") == last).drop("batch_id")
    batch = dashboard.run_tumbling_window(spark, sf01)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


@pytest.mark.parametrize("block_s,seed", [(3, 1), (7, 2), (11, 3), (60, 4)])
def test_elapsed_blocks_dense_feeds(spark, block_s, seed):
    # Made-up dense feeds (several rows per second, some malformed or non-message rows),
    # scanned with blocks both shorter and longer than the delay, against the sequential rule.
    import random

    rnd = random.Random(seed)
    rows, seq = [], 0
    for feed in ("a", "b"):
        t = 0.0
        for _ in range(300):
            t += rnd.choice([0.05, 0.3, 0.7, 1.2, 2.5, 6.0])
            kind = rnd.random()
            event, data = ("message", GOOD) if kind < 0.75 else ("message", "{") if kind < 0.9 else ("error", "")
            rows.append((seq, feed, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=round(t, 3)),
                         event, data))
            seq += 1
    expected = []
    for feed in ("a", "b"):
        start, n = None, 0
        for r in sorted((r for r in rows if r[1] == feed), key=lambda r: (r[2], r[0])):
            if r[3] == "message" and r[4] != GOOD:
                continue
            d = r[2] - dt.datetime(2024, 1, 1, tzinfo=UTC)
            us = (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
            if start is None:
                start = us
            n += r[4] == GOOD
            if us - start > 5_000_000:
                expected.append((feed, start, us, n))
                start, n = us, 0
    df = spark.createDataFrame(rows, SCHEMA)
    epoch = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp() * 1e6)
    got = sorted((r.feed, r.s - epoch, r.e - epoch, r.n) for r in elapsed_flush_window(df, block_us=block_s * 1_000_000).selectExpr(
        "feed", "unix_micros(window_start) s", "unix_micros(window_end) e", "n").collect())
    assert got == sorted(expected)


def _staged_feed(spark, sf01, parts):
    """The feed split by seq into ``parts`` files of a new folder, in a shuffled file order."""
    folder = new_run_dir(spark, "test_staged") + "/feed"
    feed = spark.read.parquet(f"{sf01}/feed_events.parquet")
    bounds = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in (2, 0, 3, 1)[:parts] if parts == 4 else range(parts):
        lo = bounds[0] + i * step
        feed.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1) \
            .write.mode("append").parquet(folder)
    return folder, feed


def test_dashboard_stream_many_batches(spark, sf01):
    from eventide.streaming.dashboard import DashboardStream
    from eventide.streaming.runs import run_to_end
    folder, feed = _staged_feed(spark, sf01, 4)
    events = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    root = new_run_dir(spark, "test_dash_stream")
    dash = DashboardStream(root, sender=record_only)
    q = run_to_end(dash.start(events))
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 4
    dash.record_late_rows(spark, q)
    dash.flush(spark)
    got = dash.current(spark)
    posted = keyed.read_batches(spark, dash.posted)
    assert posted.count() == posted.select("window_start").distinct().count() == got.count()
    assert keyed.read_batches(spark, dash.requests).count() == got.count()
    batch = dashboard.run_change_dashboard(spark, sf01)
    cols = ["window_start", "wikidata", "wiktionary", "wikipedia", "wikimedia"]
    joined = got.select(*cols).alias("s").join(batch.select(*cols).alias("b"), "window_start")
    assert joined.filter(" OR ".join(f"s.{c} > b.{c}" for c in cols[1:])).count() == 0
    late = spark.read.parquet(dash.late).agg(F.sum("n_late")).first()[0]
    differing = joined.filter(" OR ".join(f"s.{c} != b.{c}" for c in cols[1:])).count()
    missing = batch.join(got, "window_start", "left_anti").count()
    assert differing + missing <= late


def test_http_post_sink_requests(spark, sf001):
    requests = streams.run_http_post_sink(spark, sf001).collect()
    bodies = {r.window_start: r.body for r in dashboard.run_snapshot_document(spark, sf001).collect()}
    assert len(requests) == len(bodies) == len({r.idempotency_key for r in requests})
    for r in requests:
        start = r.window_start.astimezone(UTC) if r.window_start.tzinfo else r.window_start
        assert r.idempotency_key == start.strftime("%Y-%m-%d %H:%M:%S")
        assert r.body == bodies[r.window_start]


def test_window_counts_sink_matches_dashboard(spark, sf001):
    out = {r.date: (r.wiki_commons, r.wiki_data) for r in streams.run_window_counts_sink(spark, sf001).collect()}
    dash = dashboard.run_change_dashboard(spark, sf001).collect()
    assert len(out) == len(dash)
    for r in dash:
        start = r.window_start.astimezone(UTC) if r.window_start.tzinfo else r.window_start
        assert out[start.strftime("%Y-%m-%d %H:%M:%S.%f")] == (r.wikimedia, r.wikidata)


def test_topic_publish_round_trip_and_no_repeats(spark, sf001):
    from eventide.operators import topic as topic_ops
    from eventide.sinks.topic import publish_stream
    from eventide.sources.tables import read_table_stream
    from eventide.streaming.runs import run_to_end
    run = new_run_dir(spark, "test_publish")
    for _ in range(2):
        employees = read_table_stream(spark, sf001, "employee")
        messages = topic_ops.to_messages(employees, topic_ops.employee_json(employees), "staff.snapshot")
        run_to_end(publish_stream(messages, run + "/checkpoint", log_path=run + "/log"))
    published = spark.read.parquet(run + "/log").collect()
    rows = {r.name: (r.salary, r.married) for r in spark.read.parquet(f"{sf001}/employee.parquet").collect()}
    assert len(published) == len(rows)
    for r in published:
        o = json.loads(bytes(r.value).decode("utf-8"))
        assert r.key is None and r.topic == "staff.snapshot" and rows[o["name"]] == (o["salary"], o["married"])


def test_fan_out_branches_each_see_everything(spark, sf001):
    out = {r.branch: (r.rows, r.batches) for r in streams.run_stream_fan_out(spark, sf001).collect()}
    assert out["relay"][0] == spark.read.parquet(f"{sf001}/feed_events.parquet").count()
    assert out["dashboard"][0] == dashboard.run_change_dashboard(spark, sf001).count()
    assert out["relay"][1] >= 1 and out["dashboard"][1] >= 1


def test_dashboard_posts_once_over_restarts(spark, sf01):
    from eventide.streaming.dashboard import DashboardStream
    from eventide.streaming.runs import run_to_end
    feed = spark.read.parquet(f"{sf01}/feed_events.parquet")
    root = new_run_dir(spark, "test_dash_restart")
    middle = feed.approxQuantile("seq", [0.5], 0.01)[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        feed.filter(part).coalesce(1).write.mode("append").parquet(root + "/feed")
        dash = DashboardStream(root)
        q = run_to_end(dash.start(spark.readStream.schema(feed.schema).parquet(root + "/feed")))
        dash.record_late_rows(spark, q)
        dash.flush(spark)
        dash.flush(spark)
    posted = keyed.read_batches(spark, dash.posted)
    assert posted.count() == posted.select("window_start").distinct().count() > 0
    read, kept, late = spark.read.parquet(dash.late).agg(F.sum("n_read"), F.sum("n_kept"), F.sum("n_late")).first()
    in_windows = keyed.read_keyed(spark, dash.windows, ["window_start"]).agg(F.sum("_rows")).first()[0]
    assert (read, kept, late) == (feed.count(), in_windows, feed.count() - in_windows) and late >= 0


def test_every_batch_is_reported(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/topic_log.parquet")
    log.repartition(6).write.parquet(f"{tmp_path}/topic_log.parquet")
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        batches = streams.run_micro_batch_run(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert len(batches) == 6 and sum(r.n for r in batches) == log.count()
