"""The change dashboard over elapsed-time windows, kept exact while the feed streams in.

Every micro-batch stores the rows it brings and works out again only the windows they can have
changed. A window depends on earlier ones through its start alone, so per feed the scan resumes
two windows before the batch's earliest row: from there on it reads all stored rows in (ts, seq)
order. Late rows therefore end up where the rule puts them, however late they are, and the usual
batch costs a scan of little more than itself.

Rows and windows lie in folders by the period (a day) they start in, then by batch, so a batch lists
and reads the periods from its resumption on, not the history. Where the scan resumes is known from the
last window of every feed, which each batch hands on to the next; only for rows older than that are
earlier periods searched, from the latest backwards.

All state lies under one folder, so a restart continues from it, and a replayed batch reads the state as
it was before it and overwrites its own part.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import PROJECTS
from eventide.operators import feed as feed_ops
from eventide.operators.topic import latest_per_key
from eventide.sinks import keyed
from eventide.streaming.elapsed import dashboard_from_scan, elapsed_scan, visited_rows
from eventide.streaming.runs import micro_batch_run

COLUMNS = ["feed", "window_start", "window_end", *PROJECTS, "languages", "wordcloud"]
_WINDOWS = ("feed string, window_start timestamp, window_end timestamp, " + ", ".join(f"{p} long" for p in PROJECTS) +
            ", languages map<string,long>, wordcloud string, gone boolean")
_PARTITIONS = "period long, batch_id long"
#: Per feed: the time of its first row, and start and end of its last closed window.
_HEADS = "feed string, first_us long, start_us long, end_us long"


class ElapsedDashboard:
    """Tables of one deployment: the visited rows, the closed windows, and where every feed stands."""

    def __init__(self, root: str, delay_us: int = 5_000_000, period_us: int = 86_400_000_000):
        self.rows, self.windows, self.heads = f"{root}/rows", f"{root}/windows", f"{root}/heads"
        self.incoming, self.resumed, self.checkpoint = f"{root}/incoming", f"{root}/resumed", f"{root}/checkpoint"
        self.delay_us, self.period_us = delay_us, period_us

    def current(self, spark: SparkSession) -> DataFrame:
        """Every closed window as the rows so far have it."""
        return self._standing(self.read_periods(spark, self.windows, _WINDOWS)).select(*COLUMNS)

    def read_periods(self, spark: SparkSession, table: str, schema: str, since_us: int | None = None,
                     until_us: int | None = None) -> DataFrame:
        """The part of ``table`` in the periods from ``since_us`` to ``until_us``; no other period is listed."""
        low, high = (None if us is None else us // self.period_us for us in (since_us, until_us))
        periods = [int(m[1]) for name in keyed.folder_names(spark, table) if (m := re.fullmatch(r"period=(-?\d+)", name))]
        paths = [f"{table}/period={p}" for p in periods if (low is None or p >= low) and (high is None or p <= high)]
        full = f"{schema}, {_PARTITIONS}"
        return spark.read.schema(full).option("basePath", table).parquet(*paths) if paths else spark.createDataFrame([], full)

    def _write_periods(self, df: DataFrame, start_us: Column, table: str, batch_id: int) -> None:
        """Store a batch's part of ``table``; a replay replaces it."""
        df.withColumn("period", F.floor(start_us / self.period_us)).withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
            "period", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)

    @staticmethod
    def _standing(windows: DataFrame) -> DataFrame:
        """The windows that the last batch to name them has left in place."""
        values = [c for c in windows.columns if c not in ("feed", "window_start", "period", "batch_id")]
        return latest_per_key(windows, ["feed", "window_start"], ["batch_id"], values).filter(~F.col("gone")).drop("gone")

    def _bounds(self, spark: SparkSession, since_us: int | None, until_us: int | None, batch_id: int) -> DataFrame:
        """(feed, start_us, end_us) of the windows in these periods, as earlier batches left them."""
        stored = self.read_periods(spark, self.windows, _WINDOWS, since_us, until_us).filter(F.col("batch_id") < batch_id)
        return self._standing(stored.select("feed", "window_start", "window_end", "gone", "batch_id")).select(
            "feed", F.unix_micros("window_start").alias("start_us"), F.unix_micros("window_end").alias("end_us"))

    def _resumption(self, spark: SparkSession, arrived: DataFrame, batch_id: int) -> DataFrame:
        """Per feed in the batch: its first time, and the last window that ended before the earliest new row, if any.

        That window is as it was, so the scan resumes at its start.
        """
        known = arrived.join(self._heads(spark, batch_id), "feed", "left").withColumn(
            "first_us", F.least("earliest_us", "first_us"))
        late = known.filter("end_us >= earliest_us").select("feed", "earliest_us", "first_us")
        oldest, latest = late.agg(F.min("first_us"), F.max("earliest_us")).first()
        ready = known.withColumn("late", F.coalesce(F.expr("end_us >= earliest_us"), F.lit(False)))
        if oldest is None:
            return ready.select("feed", "first_us", "start_us", "end_us")
        feeds, back = late.count(), self.period_us
        while True:  # Twice as far back every time, until every late feed has its window or has none.
            since = max(oldest, latest - back)
            sound = self._bounds(spark, since, latest, batch_id).join(late.select("feed", "earliest_us"), "feed").filter(
                "end_us < earliest_us").groupBy("feed").agg(F.max(F.struct("start_us", "end_us")).alias("sound"))
            if since == oldest or sound.count() == feeds:
                break
            back *= 2
        return ready.join(sound, "feed", "left").select("feed", "first_us", *[
            F.when(F.col("late"), F.col(f"sound.{name}")).otherwise(F.col(name)).alias(name) for name in ("start_us", "end_us")])

    def _heads(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Where every feed stood before the batch."""
        if batch_id == 0:
            return spark.createDataFrame([], _HEADS)
        return spark.read.schema(_HEADS).parquet(keyed.batch_path(self.heads, batch_id - 1))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: store the batch's rows, then replace the windows they change."""
        spark = batch.sparkSession
        staged = keyed.batch_path(self.incoming, batch_id)
        keyed.write_batch(visited_rows(feed_ops.with_changes(batch)), self.incoming, batch_id)
        incoming = spark.read.parquet(staged)
        self._write_periods(incoming, F.col("ts_us"), self.rows, batch_id)
        arrived = incoming.groupBy("feed").agg(F.min("ts_us").alias("earliest_us"))
        keyed.write_batch(self._resumption(spark, arrived, batch_id), self.resumed, batch_id)
        resumed = spark.read.parquet(keyed.batch_path(self.resumed, batch_id))  # one row per feed in the batch
        lowest = resumed.agg(F.min(F.coalesce("start_us", "first_us"))).first()[0]
        if lowest is not None:
            self._replace_windows(spark, resumed, lowest, batch_id)
        closed = self.read_periods(spark, self.windows, _WINDOWS, lowest).filter((F.col("batch_id") == batch_id) & ~F.col("gone"))
        last = closed.groupBy("feed").agg(F.max(F.struct(F.unix_micros("window_start").alias("start_us"),
                                                         F.unix_micros("window_end").alias("end_us"))).alias("last"))
        moved = resumed.join(last, "feed", "left").select("feed", "first_us", *[
            F.coalesce(f"last.{name}", name).alias(name) for name in ("start_us", "end_us")])
        others = self._heads(spark, batch_id).join(resumed.select("feed"), "feed", "left_anti")
        keyed.write_batch(others.unionByName(moved).coalesce(1), self.heads, batch_id)  # one row per feed
        for table in (self.incoming, self.resumed):
            keyed.drop_batch(spark, table, batch_id)

    def _replace_windows(self, spark: SparkSession, resumed: DataFrame, lowest: int, batch_id: int) -> None:
        """Scan every feed of the batch from its resumption on, and put the windows found in place of those there."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(
            keyed.batch_path(self.incoming, batch_id)).schema)
        stored = self.read_periods(spark, self.rows, schema, lowest).filter(F.col("batch_id") <= batch_id).drop("period", "batch_id")
        starts = resumed.select("feed", F.col("start_us").alias("resume_us"))
        after = stored.join(starts, "feed").filter("resume_us IS NULL OR ts_us > resume_us").drop("resume_us")
        # In place of the rows before it, one row that only opens the window the scan resumes at.
        opening = starts.filter("resume_us IS NOT NULL").select(
            "feed", F.lit(-1).cast("long").alias("seq"), F.col("resume_us").alias("ts_us"), F.lit(False).alias("is_message"),
            F.lit(False).alias("valid"))
        scan = elapsed_scan(after.unionByName(opening, allowMissingColumns=True), self.delay_us)
        fresh = dashboard_from_scan(scan).withColumn("gone", F.lit(False))
        before = self._bounds(spark, lowest, None, batch_id).select(
            "feed", F.timestamp_micros("start_us").alias("window_start"), F.lit(True).alias("gone"))
        changed = fresh.unionByName(before, allowMissingColumns=True).join(starts, "feed").filter(
            "resume_us IS NULL OR unix_micros(window_start) > resume_us").drop("resume_us")
        values = [c for c in changed.columns if c not in ("feed", "window_start")]
        found = latest_per_key(changed.withColumn("fresh", ~F.col("gone")), ["feed", "window_start"], ["fresh"], values)
        self._write_periods(found, F.unix_micros("window_start"), self.windows, batch_id)
    def start(self, events: DataFrame, interval_s: float | None = None) -> StreamingQuery:
        """Follow the feed in batches of ``interval_s`` seconds; without it, until it is drained."""
        return micro_batch_run(events.writeStream.foreachBatch(self.write_batch), self.checkpoint, interval_s,
                               available_now=interval_s is None)
