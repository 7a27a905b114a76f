"""Best-effort HTTP delivery of snapshots, one POST per row, from the executors.

Each request carries an idempotency key (the window start), so a retried task that sends
again is recognised by the receiver. Sends have a timeout and never stop the query. Spark
writes every request with its status to a log table, which also shows the failed ones.

Every task sends several requests at a time. A circuit breaker holds requests back once the
endpoint has stopped answering, so a dead one costs a task a few timeouts and not one per row;
what was held back is in the log, and :func:`resend_failed` sends it later.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sinks import keyed

Sender = Callable[[str, str, float], int]

# Spark setting naming the dashboard endpoint that closed windows are posted to.
DASHBOARD_URL_CONF = "spark.eventide.dashboard.url"


def urllib_sender(url: str, headers: dict[str, str] | None = None) -> Sender:
    """A sender that POSTs JSON to ``url``; returns the HTTP status (0 on connection errors)."""
    def send(key: str, body: str, timeout: float) -> int:
        req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json", "Idempotency-Key": key,
                                              **(headers or {})})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return int(resp.status)
        except Exception:
            return 0
    return send


def record_only(key: str, body: str, timeout: float) -> int:
    """Accepts every request without sending it: the log table alone receives it."""
    return 200


def dashboard_sender(spark: SparkSession) -> Sender:
    """The endpoint that ``DASHBOARD_URL_CONF`` names; without one, requests are only recorded."""
    url = spark.conf.get(DASHBOARD_URL_CONF, None)
    return urllib_sender(url) if url else record_only


#: Status of a request that was not sent, because the endpoint had stopped answering.
HELD_BACK = -1


class CircuitBreaker:
    """Holds requests back after ``failures`` in a row; then one request per ``pause`` seconds tries the endpoint again."""

    def __init__(self, failures: int, pause: float, clock: Callable[[], float] = time.monotonic):
        self.failures, self.pause, self.clock = failures, pause, clock
        self._lock, self._failed, self._closed_until = Lock(), 0, 0.0

    def admits(self) -> bool:
        with self._lock:
            if self._failed < self.failures:
                return True
            if self.clock() < self._closed_until:
                return False
            self._closed_until = self.clock() + self.pause
            return True

    def record(self, answered: bool) -> None:
        with self._lock:
            self._failed = 0 if answered else self._failed + 1
            if self._failed >= self.failures:
                self._closed_until = self.clock() + self.pause


def http_post_sink(requests: DataFrame, sender: Sender, log: str, batch_id: int = 0, timeout: float = 5.0,
                   concurrency: int = 16, failures: int = 16, pause: float = 30.0) -> DataFrame:
    """POST every row's ``body`` with its ``idempotency_key`` and write the rows, with a ``status``, to ``log``.

    Returns the log's rows of this batch. The status is 0 if the sender failed or got no answer, and ``HELD_BACK`` if the
    request was not sent. Each task has up to ``concurrency`` requests under way. An endpoint that never answers
    delays a task by no more than ``timeout`` * (``failures`` / ``concurrency`` + 2), and by one more timeout for every
    ``pause`` that its remaining work takes.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        breaker = CircuitBreaker(failures, pause)

        def attempt(key: str, body: str) -> int:
            if not breaker.admits():
                return HELD_BACK
            try:
                status = int(sender(key, body, timeout))
            except Exception:
                status = 0
            breaker.record(answered=0 < status < 500)
            return status

        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                statuses = pool.map(attempt, batch["idempotency_key"].to_pylist(), batch["body"].to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(statuses, pa.int32())], [*batch.schema.names, "status"])

    sent = requests.mapInArrow(post, T.StructType([*requests.schema.fields, T.StructField("status", T.IntegerType())]))
    keyed.write_batch(sent, log, batch_id)
    return requests.sparkSession.read.parquet(keyed.batch_path(log, batch_id))


def resend_failed(spark: SparkSession, log: str, sender: Sender, batch_id: int, **options) -> DataFrame:
    """Send every request again whose last attempt failed or was held back; ``batch_id`` is a new one of the log.

    ``options`` are those of :func:`http_post_sink`.
    """
    failed = failed_sends(keyed.read_keyed(spark, log, ["idempotency_key"])).drop("status")
    return http_post_sink(failed, sender, log, batch_id, **options)


def failed_sends(log: DataFrame) -> DataFrame:
    """The requests in a log that got no success status."""
    return log.filter(~F.col("status").between(200, 299))
