"""Elapsed-time flush windows: the original dashboard's own boundary rule, per feed.

Rows of a feed are visited in (ts, seq) order. Malformed messages are skipped entirely; any
other row is visited. The first visited row's time starts the first window. A valid row joins
the open window; then, if the visited row lies more than ``delay`` after the window start,
the window closes *including* that row, and the next window starts at that row's time. The
last open window is never emitted.

The rule is sequential within a feed, so the only Python step is a scan that carries one
value (the open window's start) and tags rows: each valid row gets its window start, and
each closing row emits a ``close`` marker with the window's end. Counting and title
concatenation are then one ordinary Spark aggregation on (feed, window start), which leaves out
the window that never closed.

A feed is cut into time blocks that are scanned in parallel, so no task holds more
than one block of a feed however hot the feed is. Which window is open when the scan enters a
block depends on earlier blocks, but only through the block's first closing row, and that row
lies within ``delay`` of the block start (or is the first row after that). So each block first
computes, for every such candidate, where its chain of windows ends (all candidates advance
together, one vectorised binary search per window); a per-feed pass over these small block
summaries then finds every block's true entry, and a second parallel pass tags the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import feed as feed_ops
from eventide.operators.rows import filter_computed
from eventide.sources.tables import new_run_dir

# Columns the scan passes through for the downstream aggregate.
_PAYLOAD = ("server_url", "title", "language")
SCAN_SCHEMA = ("kind string, feed string, window_start_us long, window_end_us long, seq long, ts_us long, "
               "server_url string, title string, language string")


def _scan_input(changes: DataFrame) -> DataFrame:
    return changes.select("feed", "seq", F.unix_micros("ts").alias("ts_us"), "is_message", "valid",
                          *_PAYLOAD)


def _frame(parts: list[pd.DataFrame], schema: str = SCAN_SCHEMA) -> pd.DataFrame:
    fields = [c.split() for c in schema.split(", ")]
    df = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
    out = {}
    for name, kind in fields:
        col = df[name] if name in df else pd.Series([None] * len(df), dtype=object)
        if kind == "long":
            out[name] = pd.array(col.astype(object).where(col.notna(), None).tolist(), dtype="Int64")
        else:
            out[name] = col.astype(object).where(col.notna(), None).reset_index(drop=True)
    return pd.DataFrame(out)


# Rows aimed at per block of a feed in the parallel batch scan, and the bounds on a block's length.
BLOCK_ROWS = 1_000_000
MIN_BLOCK_US = 60 * 1_000_000
MAX_BLOCK_US = 86400 * 1_000_000


def _groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[tuple, dict]]:
    """Whole (feed, block) groups of rows sorted by (feed, block, ...), as numpy arrays.

    A group may span Arrow batches; its arrays are gathered until the key changes. One block
    of one feed is the most any task holds.
    """
    key, parts = None, []
    for pdf in batches:
        if pdf.empty:
            continue
        feed = pdf["feed"].to_numpy(object)
        block = pdf["block"].to_numpy(np.int64)
        change = np.flatnonzero((feed[1:] != feed[:-1]) | (block[1:] != block[:-1])) + 1
        bounds = np.concatenate(([0], change, [len(pdf)])).tolist()
        arrays = {c: pdf[c].to_numpy() for c in columns}
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            k = (feed[lo], int(block[lo]))
            if k != key:
                if key is not None:
                    yield key, {c: np.concatenate([p[c] for p in parts]) for c in columns}
                key, parts = k, []
            parts.append({c: a[lo:hi] for c, a in arrays.items()})
    if key is not None:
        yield key, {c: np.concatenate([p[c] for p in parts]) for c in columns}


BLOCK_SUMMARY_SCHEMA = "feed string, block long, run_end array<long>, run_out array<long>"
BLOCK_INPUT = ["ts_us", "block_us"]


def block_candidates(delay_us: int):
    """``mapInPandas``: per (feed, block), the window start open at the block's end, per entry.

    A candidate is a row that can be the block's first close: a row within ``delay_us`` of
    the block start, or the first row after that. From each candidate the chain of windows is
    followed to the block's end (all candidates advance together, one vectorised binary
    search per window). Later candidates never end earlier, so the results form runs; each run
    is kept as (time of its last candidate, result).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_rows: list[tuple] = []
        for (feed, block), g in _groups(batches, BLOCK_INPUT):
            ts = g["ts_us"].astype(np.int64)
            n = len(ts)
            block_us = int(g["block_us"][0])
            last = min(int(np.searchsorted(ts, block * block_us + delay_us, side="left")), n - 1)
            pos = np.arange(last + 1)
            while True:
                nxt = np.searchsorted(ts, ts[pos] + delay_us, side="right")
                moving = nxt < n
                if not moving.any():
                    break
                pos = np.where(moving, nxt, pos)
            out = ts[pos]
            run_end = np.concatenate((out[1:] != out[:-1], [True]))
            out_rows.append((feed, block, ts[:last + 1][run_end].tolist(), out[run_end].tolist()))
            if len(out_rows) >= _FLUSH_GROUPS:
                yield _summaries(out_rows)
                out_rows = []
        if out_rows:
            yield _summaries(out_rows)
    return run


# Groups whose results are gathered into one output frame (one Arrow batch) at a time.
_FLUSH_GROUPS = 1024


def _summaries(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["feed", "block", "run_end", "run_out"])


def block_entries(delay_us: int):
    """``applyInPandas`` per feed over its block summaries: the start open when each block begins.

    ``entry_us`` is null for the feed's first block, whose first row starts the first window.
    Only one small summary row per block of the feed is held.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        entries, start = [], None
        for run_end, run_out in zip(pdf["run_end"], pdf["run_out"]):
            run_end = np.asarray(run_end, dtype=np.int64)
            entries.append(start)
            if start is None:
                start = int(run_out[0])
                continue
            # The block's first close is the first row more than delay after the open start.
            i = int(np.searchsorted(run_end, start + delay_us, side="right"))
            if i < len(run_end):
                start = int(run_out[i])
        return pd.DataFrame({"feed": pdf["feed"].to_numpy(object), "block": pdf["block"].to_numpy(np.int64),
                             "entry_us": pd.array(entries, dtype="Int64")})
    return run


def scan_blocks(delay_us: int):
    """``mapInPandas`` over rows sorted by (feed, block, ts, seq), each block with its entry start."""
    cols = ["ts_us", "seq", "valid", "server_url", "title", "language", "entry_us"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = _ScanOutput()
        for (feed, block), g in _groups(batches, cols):
            ts = g["ts_us"].astype(np.int64)
            n = len(ts)
            entry = g["entry_us"][0]
            starts = np.empty(n, dtype=np.int64)
            start = int(ts[0]) if entry is None or entry is pd.NA or entry != entry else int(entry)
            pos = 0
            while pos < n:
                j = pos + int(np.searchsorted(ts[pos:], start + delay_us, side="right"))
                if j >= n:
                    break
                starts[pos:j + 1] = start
                acc.close(feed, start, int(ts[j]))
                start, pos = int(ts[j]), j + 1
            starts[pos:] = start
            valid = g["valid"].astype(bool)
            acc.rows(feed, starts[valid], g["seq"][valid], ts[valid], g["server_url"][valid], g["title"][valid],
                     g["language"][valid])
            if acc.groups >= _FLUSH_GROUPS:
                yield acc.frame()
                acc = _ScanOutput()
        if acc.groups:
            yield acc.frame()
    return run


class _ScanOutput:
    """Scan results of many groups, gathered as column arrays and turned into one frame."""

    def __init__(self):
        self.groups = 0
        self.cols: dict[str, list] = {c: [] for c in ("feed", "start", "seq", "ts", "url", "title", "lang")}
        self.closes: list[tuple] = []

    def rows(self, feed, starts, seq, ts, url, title, lang) -> None:
        self.groups += 1
        if len(starts):
            for name, values in (("start", starts), ("seq", seq), ("ts", ts), ("url", url), ("title", title),
                                 ("lang", lang)):
                self.cols[name].append(np.asarray(values))
            self.cols["feed"].append(np.full(len(starts), feed, dtype=object))

    def close(self, feed, start: int, end: int) -> None:
        self.closes.append((feed, start, end))

    def frame(self) -> pd.DataFrame:
        parts = []
        if self.cols["start"]:
            c = {k: np.concatenate(v) for k, v in self.cols.items()}
            parts.append(pd.DataFrame({"kind": "row", "feed": c["feed"], "window_start_us": c["start"],
                                       "seq": c["seq"], "ts_us": c["ts"], "server_url": c["url"],
                                       "title": c["title"], "language": c["lang"]}))
        if self.closes:
            parts.append(pd.DataFrame({"kind": "close", "feed": [x[0] for x in self.closes],
                                       "window_start_us": [x[1] for x in self.closes],
                                       "window_end_us": [x[2] for x in self.closes]}))
        return _frame(parts or [pd.DataFrame({"kind": []})])


def block_lengths(rows: DataFrame, block_us: int | None = None) -> DataFrame:
    """``feed, block_us``: each feed's block length, about ``BLOCK_ROWS`` rows per block.

    Computed from each feed's row count and time span (one partial aggregate), bounded by
    ``MIN_BLOCK_US`` and ``MAX_BLOCK_US``; ``block_us`` forces one length for every feed.
    """
    stats = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("n"),
                                     (F.max("ts_us") - F.min("ts_us") + 1).alias("span"))
    if block_us is not None:
        length = F.lit(int(block_us))
    else:
        length = F.least(F.lit(MAX_BLOCK_US), F.greatest(
            F.lit(MIN_BLOCK_US), (F.col("span").cast("double") * F.lit(float(BLOCK_ROWS)) / F.col("n")).cast("long")))
    return stats.select("feed", length.cast("long").alias("block_us"))


def visited_rows(changes: DataFrame) -> DataFrame:
    """The rows that the scan visits: all but malformed messages."""
    return filter_computed(_scan_input(changes), ~(F.col("is_message") & ~F.col("valid")))


def elapsed_scan(rows: DataFrame, delay_us: int = 5_000_000, block_us: int | None = None) -> DataFrame:
    """Tag visited rows with their window start and emit close markers, blocks in parallel.

    ``rows`` is read several times, so it should be a written table. What the passes find out
    about the blocks is written under the session's state folder: Spark then knows how small
    it is, and broadcasts it only if it is.
    """
    spark = rows.sparkSession
    run = new_run_dir(spark, "elapsed_scan")
    block_lengths(rows, block_us).write.parquet(f"{run}/lengths")
    rows = rows.join(spark.read.parquet(f"{run}/lengths"), "feed").withColumn(
        "block", F.floor(F.col("ts_us") / F.col("block_us")))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    times = rows.select("feed", "block", "ts_us", "block_us").repartition(n, "feed", "block") \
        .sortWithinPartitions("feed", "block", "ts_us")
    summaries = times.mapInPandas(block_candidates(delay_us), BLOCK_SUMMARY_SCHEMA)
    summaries.groupBy("feed").applyInPandas(
        block_entries(delay_us), "feed string, block long, entry_us long").write.parquet(f"{run}/entries")
    entries = spark.read.parquet(f"{run}/entries")
    tagged = rows.drop("block_us").join(entries, ["feed", "block"]).repartition(n, "feed", "block") \
        .sortWithinPartitions("feed", "block", "ts_us", "seq")
    return tagged.mapInPandas(scan_blocks(delay_us), SCAN_SCHEMA)


def _closed(scan: DataFrame, *values: Column) -> DataFrame:
    """``values`` per window that has a close marker; a window's rows and its marker meet in one aggregate."""
    out = scan.groupBy("feed", "window_start_us").agg(F.max("window_end_us").alias("window_end_us"), *values)
    return out.filter(F.col("window_end_us").isNotNull()).select(
        "feed", F.timestamp_micros("window_start_us").alias("window_start"),
        F.timestamp_micros("window_end_us").alias("window_end"), *out.columns[3:])


def windows_from_scan(scan: DataFrame) -> DataFrame:
    """Closed windows with their valid-row count: ``feed, window_start, window_end, n``."""
    return _closed(scan, F.count_if(F.col("kind") == "row").alias("n"))


def dashboard_from_scan(scan: DataFrame) -> DataFrame:
    """Closed windows with the dashboard's counters, dense languages and titles in visit order."""
    wiki = F.coalesce(F.col("server_url").contains("wikipedia"), F.lit(False))
    return _closed(scan, *feed_ops.project_count_columns(), feed_ops.dense_language_map(wiki).alias("languages"),
                   feed_ops.ordered_concat(F.col("title"), [F.col("ts_us"), F.col("seq")], wiki).alias("wordcloud"))


def elapsed_flush_window(events: DataFrame, delay_us: int = 5_000_000, block_us: int | None = None) -> DataFrame:
    """Closed elapsed-time windows per feed with their number of valid rows (batch)."""
    visited = f"{new_run_dir(events.sparkSession, 'elapsed_flush_window')}/visited"
    visited_rows(feed_ops.with_changes(events)).write.parquet(visited)  # JSON is parsed once
    return windows_from_scan(elapsed_scan(events.sparkSession.read.parquet(visited), delay_us, block_us))
