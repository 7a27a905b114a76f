"""SSE frames: parsing rules and the capture-file reader's line numbers."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from eventide.sources.sse import parse_frames, read_capture_files, split_capture_texts, sse_event_scan

# Made-up frames exercising each parsing rule.
FRAMES = [
    ("c", 1, ': seq=1 ts=2024-01-01 00:00:00.000000\nevent: message\ndata: {"a": 1}'),
    ("c", 5, "event: error\ndata:x\ndata: y"),
    ("c", 9, ": heartbeat\n"),
    ("c", 11, "retry: 3000"),
    ("c", 13, ": seq=2 ts=2024-01-01 00:00:01.500000\r\nid: 7\r\ndata: crlf\r\nunknown: z"),
    ("c", 18, "data\nevent:\ndata:  two spaces"),
    ("c", 21, ": seq=x ts=bad\ndata: d"),
]


FRAMES_TEXT = [f for _, _, f in FRAMES if not f.endswith("\n")]


def test_parse_rules(spark):
    df = spark.createDataFrame(FRAMES, "capture string, line_no long, frame string")
    got = {r.line_no: (r.seq, r.ts, r.event, r.data) for r in parse_frames(df).collect()}
    utc = dt.timezone.utc
    t0 = dt.datetime(2024, 1, 1, tzinfo=utc)
    assert {k: (s, t.astimezone(utc) if t else None, e, d) for k, (s, t, e, d) in got.items()} == {
        1: (1, t0, "message", '{"a": 1}'),
        5: (None, None, "error", "x\ny"),
        13: (2, t0 + dt.timedelta(seconds=1.5), "message", "crlf"),
        18: (None, None, "message", "\n two spaces"),
        21: (None, None, "message", "d"),
    }


def test_capture_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="captures-")
    # Made-up capture files written for the test.
    frames = {"a.sse": ["event: message\ndata: 1", "data: 2\ndata: 3\nid: 9", ": c\ndata: 4"],
              "b.sse": ["data: x"] * 3}
    for name, items in frames.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n\n".join(items) + "\n\n")
    got = sorted((r.capture, r.line_no, r.frame) for r in read_capture_files(spark, folder).collect())
    expected = []
    for name, items in frames.items():
        line = 1
        for f in items:
            expected.append((name, line, f))
            line += f.count("\n") + 2
    assert got == sorted(expected)


def test_capture_stream_parses_like_batch(spark):
    from eventide.sinks import keyed
    from eventide.sources.sse import read_capture_stream
    from eventide.sources.tables import new_run_dir
    from eventide.streaming.runs import micro_batch_run, run_to_end
    folder = tempfile.mkdtemp(prefix="captures-stream-")
    # Made-up capture files written for the test.
    for name, items in {"a.sse": FRAMES_TEXT[:3], "b.sse": FRAMES_TEXT[3:]}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n\n".join(items) + "\n\n")
    run = new_run_dir(spark, "test_capture_stream")
    parsed = parse_frames(read_capture_stream(spark, folder, max_files_per_trigger=1))
    writer = parsed.writeStream.foreachBatch(lambda b, i: keyed.write_batch(b, run + "/out", i))
    run_to_end(micro_batch_run(writer, run + "/checkpoint", available_now=True))
    def key(r):
        return (r.capture, -1 if r.seq is None else r.seq, r.event, r.data)
    streamed = sorted(key(r) for r in keyed.read_batches(spark, run + "/out").collect())
    batch = sorted(key(r) for r in parse_frames(read_capture_files(spark, folder)).collect())
    assert streamed == batch and len(batch) == 5


def test_blank_lines_may_end_in_crlf(spark, tmp_path):
    (tmp_path / "mixed.sse").write_bytes(b"data: one\r\n\r\ndata: two\r\ndata: three\r\n\r\n\r\ndata: four\n\ndata: five\n")
    frames = read_capture_files(spark, str(tmp_path))
    assert sorted((r.line_no, r.data) for r in sse_event_scan(frames).collect()) == [
        (1, "one"), (3, "two\nthree"), (7, "four"), (9, "five")]


def plain_frames(text: str, unclosed: bool) -> list[tuple[int, str]]:
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    found, held = [], []
    for number, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1):
        if line:
            held.append((number, line))
        elif held:
            found.append(held)
            held = []
    return [(frame[0][0], "\n".join(line for _, line in frame)) for frame in found + [held] * (unclosed and bool(held))]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("unclosed", [True, False])
def test_large_files_are_read_by_many_tasks_under_any_line_ending(spark, tmp_path, end, unclosed):
    # Made-up captures with runs of blank lines, long frames, and ends within a frame.
    pick = random.Random(len(end) + 2 * unclosed)
    texts = {f"c{i}.sse": end.join(pick.choice(["", "", "data: ü", ": seq=1", "data: " + "x" * pick.randrange(400), "event: e"])
                                   for _ in range(size)) + end * (i % 2) for i, size in enumerate([1500, 900, 3, 0, 1])}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = sorted((name, *frame) for name, text in texts.items() for frame in plain_frames(text, unclosed))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2001")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        frames = read_capture_files(spark, str(tmp_path), unclosed).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, frames)) == expected
    table = spark.createDataFrame([(name, ("﻿" if "1" in name else "") + text) for name, text in texts.items()], "file string, content string")
    assert sorted(map(tuple, split_capture_texts(table, unclosed).collect())) == expected
