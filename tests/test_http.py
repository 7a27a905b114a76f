"""HTTP delivery: what a dead, failing or recovering endpoint costs, and that the log says so."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from eventide.sinks.http import HELD_BACK, CircuitBreaker, failed_sends, http_post_sink, record_only, resend_failed
from eventide.sources.tables import new_run_dir


def requests(spark, n: int, parts: int = 1):
    return spark.range(0, n, 1, parts).select(
        F.timestamp_seconds("id").alias("window_start"), F.concat(F.lit("k"), "id").alias("idempotency_key"),
        F.when(F.col("id") % 7 != 3, F.concat(F.lit("body "), "id")).alias("body"))


def test_an_endpoint_that_never_answers_costs_a_few_timeouts(spark):
    def dead(key, body, timeout):
        time.sleep(timeout)
        raise TimeoutError

    begun = time.monotonic()
    log = http_post_sink(requests(spark, 10_000, parts=2), dead, new_run_dir(spark, "test_http"), timeout=1.0)
    # One request after the other would take 10,000 seconds.
    assert time.monotonic() - begun < 30
    statuses = dict(log.groupBy("status").count().collect())
    assert sum(statuses.values()) == failed_sends(log).count() == 10_000
    assert set(statuses) == {0, HELD_BACK} and 32 <= statuses[0] <= 128


def test_requests_run_at_the_same_time_and_keep_their_rows(spark):
    def slow(key, body, timeout):
        time.sleep(0.05)
        return 200 if body is None else 200 + int(body[5:]) % 50

    begun = time.monotonic()
    df = requests(spark, 400)
    log = http_post_sink(df, slow, new_run_dir(spark, "test_http"), concurrency=20).collect()
    assert time.monotonic() - begun < 15  # 20 seconds one by one
    assert sorted(r[:3] for r in log) == sorted(map(tuple, df.collect()))
    assert all(r.status == (200 if r.body is None else 200 + int(r.body[5:]) % 50) for r in log)


def test_failed_requests_are_sent_later(spark, tmp_path):
    def refuses(key, body, timeout):
        return 503 if int(key[1:]) % 3 == 0 else 204

    def writes_down(key, body, timeout):
        Path(tmp_path, key).write_text(body or "")
        return 200

    log = new_run_dir(spark, "test_http")
    http_post_sink(requests(spark, 30), refuses, log)
    again = resend_failed(spark, log, writes_down, batch_id=1)
    assert sorted(r.idempotency_key for r in again.collect()) == sorted(p.name for p in tmp_path.iterdir()) == sorted(
        f"k{i}" for i in range(0, 30, 3))
    assert resend_failed(spark, log, record_only, batch_id=2).count() == 0


def test_breaker_tries_again_after_a_pause():
    now = [0.0]
    breaker = CircuitBreaker(failures=2, pause=10, clock=lambda: now[0])
    breaker.record(False)
    breaker.record(True)
    breaker.record(False)
    assert breaker.admits()
    breaker.record(False)
    assert not breaker.admits()
    now[0] = 10.0
    assert breaker.admits() and not breaker.admits()  # a single request tries
    breaker.record(False)
    now[0] = 19.0
    assert not breaker.admits()
    now[0] = 20.0
    assert breaker.admits()
    breaker.record(True)
    assert breaker.admits() and breaker.admits()
