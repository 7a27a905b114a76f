"""Captured server-sent-event (SSE) feeds: capture files, frames, and change-feed events.

A capture file holds SSE frames separated by blank lines. Each frame may carry a comment
``: seq=<n> ts=<yyyy-MM-dd HH:mm:ss.ffffff>`` with the capture's sequence number and arrival
time (UTC), an ``event:`` line (default type ``message``), ``data:`` lines joined by newlines,
and other fields that are ignored.

Parsing is a chain of higher-order SQL functions over the frame text. Capture files are read line
by line with Spark's text source, which splits large files by byte range under any line ending; what
a split cuts in two is put together again afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.rows import filter_computed
from eventide.sources.tables import new_run_dir

# The capture comment carrying sequence number and arrival time.
CAPTURE_COMMENT = r"^: seq=([0-9]+) ts=([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6})$"


def _field(line: Column) -> Column:
    """``struct<name, value>`` of one non-comment line: 'name: value' (one leading space dropped)."""
    colon = F.instr(line, ":")
    after = F.when(colon > 0, line.substr(colon + 1, F.length(line)))
    value = F.when(after.startswith(" "), after.substr(F.lit(2), F.length(after))).otherwise(after)
    name = F.when(colon > 0, line.substr(F.lit(1), colon - 1)).otherwise(line)
    return F.struct(name.alias("name"), F.coalesce(value, F.lit("")).alias("value"))


def parse_frames(frames: DataFrame, frame: str = "frame") -> DataFrame:
    """Add ``seq``, ``ts``, ``event`` and ``data`` to each frame; frames without data are dropped.

    CR before LF is removed first. Lines starting with ':' are comments; the capture comment
    gives seq and ts (both null without it). ``event`` is the last event field, default
    'message'; ``data`` joins all data fields with '\\n'.
    """
    lines = F.split(F.replace(F.col(frame), F.lit("\r\n"), F.lit("\n")), "\n", -1)
    staged = frames.withColumn("_lines", lines)
    comment = F.try_element_at(F.filter(F.col("_lines"), lambda ln: ln.rlike(CAPTURE_COMMENT)), F.lit(1))
    fields = F.transform(F.filter(F.col("_lines"), lambda ln: ~ln.startswith(":")), _field)
    staged = staged.withColumn("_c", comment).withColumn("_f", fields)
    data_lines = F.transform(F.filter(F.col("_f"), lambda f: f["name"] == "data"), lambda f: f["value"])
    events = F.filter(F.col("_f"), lambda f: f["name"] == "event")
    last_event = F.try_element_at(events, F.lit(-1))["value"]
    seq_text = F.regexp_extract(F.col("_c"), CAPTURE_COMMENT, 1)
    ts_text = F.regexp_extract(F.col("_c"), CAPTURE_COMMENT, 2)
    out = staged.withColumn("_d", data_lines)
    out = out.select(
        *[c for c in frames.columns],
        F.when(F.col("_c").isNotNull(), seq_text.try_cast("bigint")).alias("seq"),
        F.when(F.col("_c").isNotNull(), F.try_to_timestamp(F.concat(ts_text, F.lit("+00:00")),
                                                           F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))).alias("ts"),
        F.coalesce(F.nullif(last_event, F.lit("")), F.lit("message")).alias("event"),
        F.array_join(F.col("_d"), "\n").alias("data"),
        F.size("_d").alias("_n"),
    )
    return filter_computed(out, F.col("_n") > 0).drop("_n")


def sse_event_scan(frames: DataFrame) -> DataFrame:
    """Frames parsed into ``capture, line_no, seq, ts, event, data``."""
    return parse_frames(frames).select("capture", "line_no", "seq", "ts", "event", "data")


def change_events(frames: DataFrame) -> DataFrame:
    """Change-feed events from frames: parsed, and frames without sequence number or time dropped."""
    ev = parse_frames(frames)
    return ev.filter(F.col("seq").isNotNull() & F.col("ts").isNotNull()).select("seq", "ts", "event", "data")


_FRAGMENT = "file string, block long, first long, text string, closed boolean, edge boolean, lines long"


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of non-empty lines from (file, block, line) in file order.

    ``first`` is the run's first line in its block and ``closed`` tells whether an empty line follows. A run at either
    end of a block is an ``edge``, which can belong to a frame of the neighbouring block. The last row of a block has
    its number of ``lines``. Edges without any line have no text.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    fields = [field.split() for field in _FRAGMENT.split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])
    place, at, first, held, edge, found = None, 0, 0, [], True, []

    def add(closed: bool, edge: bool, lines: int | None) -> None:
        found.append((*place, first, "\n".join(held) if held else None, closed, edge, lines))

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[i] for row in found], field.type) for i, field in enumerate(schema)], schema=schema)

    for rows in batches:
        for file, block, line in zip(*(column.to_pylist() for column in rows.columns)):
            if (file, block) != place:
                if place:
                    add(False, True, at)
                place, at, held, edge = (file, block), 0, [], True
            at += 1
            if line:
                first = first if held else at
                held.append(line)
            else:
                if held or edge:
                    add(True, edge, None)
                held, edge = [], False
        yield batch()
        found.clear()
    if place:
        add(False, True, at)
        yield batch()


def _frames(lines: DataFrame, unclosed: bool) -> DataFrame:
    """``capture, line_no, frame`` from (file, block, line) whose rows are in file order."""
    spark = lines.sparkSession
    stored = f"{new_run_dir(spark, 'capture_fragments')}/fragments"
    lines.mapInArrow(_fragments, _FRAGMENT).write.parquet(stored)  # the files are read once
    fragments = spark.read.parquet(stored)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = fragments.filter("lines IS NOT NULL").select(
        "file", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    placed = fragments.join(blocks, ["file", "block"]).withColumn("line_no", F.col("before") + F.col("first"))
    inner = placed.filter("NOT edge").select("file", "line_no", F.col("text").alias("frame"))
    # At most two edges per block: those up to the next closed one form a frame.
    in_file = Window.partitionBy("file").orderBy("block", F.asc_nulls_first("lines")).rowsBetween(Window.unboundedPreceding, -1)
    parts = F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("line_no", "text"))))
    across = placed.filter("edge").withColumn("number", F.coalesce(F.sum(F.col("closed").cast("int")).over(in_file), F.lit(0))).groupBy(
        "file", "number").agg(parts.alias("parts"), F.max("closed").alias("closed")).filter(
        (F.size("parts") > 0) & (F.col("closed") | F.lit(unclosed))).select(
        "file", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join("parts.text", "\n").alias("frame"))
    return inner.unionByName(across).select(F.regexp_extract("file", "([^/]*)$", 1).alias("capture"), "line_no", "frame")


def read_capture_files(spark: SparkSession, path: str, unclosed: bool = True) -> DataFrame:
    """Capture files split into frames at blank lines: ``capture, line_no, frame``.

    Lines end in LF, CRLF or CR; those of a frame are joined by LF. Every task reads a byte range, so one large file is
    read by many tasks. ``line_no`` is the file's line where the frame starts, from 1. ``unclosed`` includes a last frame
    without a blank line behind it.
    """
    return _frames(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"), unclosed)


def split_capture_texts(captures: DataFrame, unclosed: bool = True) -> DataFrame:
    """:func:`read_capture_files` for a table that has a capture file's name and text per row: ``file, content``."""
    lines = F.split(F.regexp_replace("content", "^\ufeff", ""), "\r\n|\r|\n", -1)
    # Behind the last line end there is either nothing or a line that was cut off.
    whole = F.when(F.element_at("lines", -1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
    return _frames(captures.select("file", lines.alias("lines")).select(
        "file", F.lit(0).cast("long").alias("block"), F.explode(whole).alias("value")), unclosed)


#: A line end and a blank line that ends in CRLF, which part two frames.
CRLF_BLANK = "\r?\n\r\n"


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture files as a stream of frames: ``capture, frame``, split at blank lines.

    New capture files in ``path`` are picked up as they appear. Line numbers need a prefix sum
    over a whole file, so only the batch reader provides them; frames parse the same way.
    """
    reader = spark.readStream.option("lineSep", "\n\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(path).select(F.regexp_extract(F.col("_metadata.file_path"), "([^/]*)$", 1).alias("capture"),
                                   F.explode(F.split("value", CRLF_BLANK)).alias("chunk"))
    frame = F.regexp_replace(F.col("chunk"), "^(?:\r?\n)+", "")
    return raw.select("capture", frame.alias("frame")).filter(F.length("frame") > 0)
