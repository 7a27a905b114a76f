"""The live change dashboard: windowed snapshots from a stream, posted once each window closes.

The aggregate runs in update mode with a watermark, and every micro-batch writes the changed
windows into a keyed table (replays are harmless, and batches are merged as they pile up). Each
window also carries the largest event time it has seen; the largest of these over all batches,
less the watermark delay, is the point below which no window can change any more, because
Spark drops rows older than that. After each batch, windows whose end falls between the
previous such point and the new one are closed: they are read back with a range filter the
Parquet statistics can prune, posted once with the window start as idempotency key, and the
new point is recorded in a small progress table. When a bounded run has read all input,
:func:`DashboardStream.flush` closes the remaining windows. Rows that arrive later than the
watermark are dropped by Spark and counted from the query's progress into a late-row table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from eventide.functions.snapshot import snapshot_document
from eventide.functions.text import PROJECTS, utc_text
from eventide.operators import feed as feed_ops
from eventide.operators.topic import latest_per_key
from eventide.sinks import keyed
from eventide.sinks.http import Sender, http_post_sink


def dashboard_updates(events: DataFrame, watermark: str = "10 minutes", duration: str = "5 seconds") -> DataFrame:
    """The streaming aggregate: per window, the snapshot columns and its latest event time."""
    changes = feed_ops.with_changes(events).select("ts", "seq", "server_url", "title", "language", "wiki", "valid")
    aggs = [*feed_ops.project_count_columns(F.col("valid")), feed_ops.dense_language_map().alias("languages"),
            feed_ops.title_string([F.col("seq")]).alias("wordcloud"), F.count_if("valid").alias("_valid"),
            F.count(F.lit(1)).alias("_rows"), F.max(F.unix_micros("ts")).alias("max_ts_us")]
    agg = changes.withWatermark("ts", watermark).groupBy(F.window("ts", duration).alias("w")).agg(*aggs)
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *PROJECTS, "languages", "wordcloud", "_valid", "_rows", "max_ts_us")


def snapshot_requests(windows: DataFrame) -> DataFrame:
    """Idempotency key and JSON body for every window row."""
    body = snapshot_document({p: F.col(p) for p in PROJECTS}, F.col("languages"), F.col("wordcloud"))
    return windows.select("window_start", utc_text("window_start", fraction_digits=0).alias("idempotency_key"),
                          body.alias("body"))


class _InputRows(StreamingQueryListener):
    """Rows read by each micro-batch of one named query, kept for the whole run.

    The query's own progress history is bounded, so a long run records every batch here.
    """

    def __init__(self, name: str):
        self.name = name
        self.rows: dict[int, int] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self.name:
            self.rows[int(progress.batchId)] = int(progress.numInputRows)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


#: Added to the last batch's id for what a flush after it wrote.
FLUSHED = 1 << 40


class DashboardStream:
    """Tables of one dashboard deployment: windows, progress, posted windows, requests and late-row counts."""

    def __init__(self, root: str, sender: Sender | None = None,
                 delay_us: int = 10 * 60 * 1_000_000, timeout: float = 5.0):
        self.root = root.rstrip("/")
        self.windows = f"{self.root}/windows"
        self.progress = f"{self.root}/progress"
        self.posted = f"{self.root}/posted"
        self.requests = f"{self.root}/requests"
        self.late = f"{self.root}/late_rows"
        self.checkpoint = f"{self.root}/checkpoint"
        self.sender = sender
        self.delay_us = delay_us
        self.timeout = timeout
        self._input_rows: _InputRows | None = None
        self._compaction = keyed.Compaction(self.windows, ["window_start"])

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest value of every window holding a valid change."""
        rows = keyed.read_keyed(spark, self.windows, ["window_start"])
        return rows.filter(F.col("_valid") > 0).select(*feed_ops.DASHBOARD_COLUMNS)

    def _closed_between(self, spark: SparkSession, low_us: int | None, high_us: int | None) -> DataFrame:
        rows = keyed.read_rows(spark, self.windows)
        if low_us is not None:
            rows = rows.filter(F.col("window_end") > F.timestamp_micros(F.lit(low_us)))
        if high_us is not None:
            rows = rows.filter(F.col("window_end") <= F.timestamp_micros(F.lit(high_us)))
        values = [c for c in rows.columns if c not in ("window_start", keyed.BATCH_COLUMN)]
        last = latest_per_key(rows, ["window_start"], [keyed.BATCH_COLUMN], values)
        return last.filter(F.col("_valid") > 0).select(*feed_ops.DASHBOARD_COLUMNS)

    def _post(self, spark: SparkSession, closed: DataFrame, batch_id: int) -> None:
        # The closed windows are written once, as this batch's entry of the posted log, and
        # posted from there, so the selection is not computed twice.
        keyed.write_batch(closed, self.posted, batch_id)
        if self.sender is not None:
            posted = spark.read.parquet(keyed.batch_path(self.posted, batch_id))
            http_post_sink(snapshot_requests(posted), self.sender, self.requests, batch_id, self.timeout)

    def _progress_before(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        # Every entry carries on from the one before, so the previous batch's and that of a flush
        # after it say it all, however many batches there were.
        previous = [keyed.batch_path(self.progress, n) for n in (batch_id - 1, FLUSHED + batch_id - 1)]
        held = [path for path in previous if keyed.table_exists(spark, path)]
        if not held:
            return None, None
        row = spark.read.parquet(*held).agg(F.max("high_us"), F.max("closed_us")).first()
        return row[0], row[1]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: store changed windows, then post the windows that are final.

        Spark drops late rows by the watermark of the batch before the current one, so a window
        is final once its end is at or below the previous batch's high-water mark less the
        delay; the current batch's mark is recorded for the next batch.
        """
        spark = batch.sparkSession
        keyed.write_batch(batch, self.windows, batch_id)
        self._compaction.after_batch(spark, batch_id)
        batch_high = spark.read.parquet(keyed.batch_path(self.windows, batch_id)) \
            .agg(F.max("max_ts_us")).first()[0]
        prev_high, prev_closed = self._progress_before(spark, batch_id)
        closed_us = prev_closed
        if prev_high is not None and (prev_closed is None or prev_high - self.delay_us > prev_closed):
            closed_us = prev_high - self.delay_us
            self._post(spark, self._closed_between(spark, prev_closed, closed_us), batch_id)
        highs = [h for h in (batch_high, prev_high) if h is not None]
        if highs:
            marks = spark.createDataFrame([(int(max(highs)), closed_us)], "high_us long, closed_us long")
            keyed.write_batch(marks, self.progress, batch_id)

    def flush(self, spark: SparkSession) -> None:
        """At the end of a bounded run: close and post every window not posted yet.

        What it closed is recorded, so neither a second flush nor a restarted stream posts a window again.
        """
        if not keyed.table_exists(spark, self.progress):
            return
        last = keyed.read_batches(spark, self.progress).agg(F.max(F.col(keyed.BATCH_COLUMN) % FLUSHED)).first()[0]
        if keyed.table_exists(spark, keyed.batch_path(self.progress, FLUSHED + last)):
            return
        end_us = keyed.read_rows(spark, self.windows).agg(F.max(F.unix_micros("window_end"))).first()[0]
        high, closed = self._progress_before(spark, last + 1)
        self._post(spark, self._closed_between(spark, closed, None), FLUSHED + last)
        marks = spark.createDataFrame([(high, max(end_us, closed or end_us))], "high_us long, closed_us long")
        keyed.write_batch(marks, self.progress, FLUSHED + last)

    def record_late_rows(self, spark: SparkSession, query) -> None:
        """Write how many of this run's rows the watermark left out: rows read less rows that reached a window.

        Every run adds its own row, so the sums over the table hold for all runs together.
        """
        per_batch = {int(p["batchId"]): int(p["numInputRows"]) for p in query.recentProgress}
        if self._input_rows is not None:
            per_batch.update(self._input_rows.rows)
            spark.streams.removeListener(self._input_rows)
            self._input_rows = None
        read, kept = sum(per_batch.values()), 0
        if keyed.table_exists(spark, self.windows):
            kept = keyed.read_keyed(spark, self.windows, ["window_start"]).agg(F.sum("_rows")).first()[0] or 0
        if keyed.table_exists(spark, self.late):
            kept -= spark.read.parquet(self.late).agg(F.sum("n_kept")).first()[0] or 0
        df = spark.createDataFrame([(int(read), int(kept), int(read - kept))], "n_read long, n_kept long, n_late long")
        df.write.mode("append").parquet(self.late)

    def start(self, events: DataFrame, watermark: str = "10 minutes", duration: str = "5 seconds",
              available_now: bool = True, processing_time: str | None = None):
        """Start the dashboard query over an event stream; returns the query."""
        name = f"dashboard_{uuid.uuid4().hex}"
        self._input_rows = _InputRows(name)
        events.sparkSession.streams.addListener(self._input_rows)
        writer = dashboard_updates(events, watermark, duration).writeStream.outputMode("update") \
            .foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint).queryName(name)
        writer = writer.trigger(processingTime=processing_time) if processing_time else \
            writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
