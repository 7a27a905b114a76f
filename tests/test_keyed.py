"""Keyed tables under many batches: merging, replays, restarts and what readers see."""

from __future__ import annotations

import random

from eventide.sinks import keyed
from eventide.sources.tables import new_run_dir


def folders(spark, table):
    return len(keyed._all_parts(spark, table))


def batches(seed, n, size=6):
    """Made-up batches of (key, order, value); a later batch may bring older rows of a key."""
    pick = random.Random(seed)
    return [[(pick.choice("abcdefgh"), pick.randrange(40), f"{i}.{j}") for j in range(pick.randrange(size))] for i in range(n)]


def last_rows(written):
    last = {}
    for i, rows in enumerate(written):
        best = {}
        for k, o, v in rows:  # of equal orders within a batch, the last value text wins here and below
            best[k] = max(best.get(k, (-1, -1, "")), (o, i, v))
        for k, row in best.items():
            last[k] = max(last.get(k, (-1, -1, "")), row)
    return sorted((k, o, v) for k, (o, _, v) in last.items())


def current(spark, table):
    return sorted(map(tuple, keyed.read_keyed(spark, table, ["k"], ["o", "v"]).select("k", "o", "v").collect()))


def test_many_batches_leave_few_folders_and_the_same_rows(spark):
    table = new_run_dir(spark, "test_keyed")
    written = [[(k, i * 40 + o, v) for k, o, v in rows] for i, rows in enumerate(batches(1, 70))]
    write = keyed.upsert_writer(table, ["k"], ["o", "v"], fan_in=4)
    most = 0
    for i, rows in enumerate(written):
        write(spark.createDataFrame(rows, "k string, o int, v string").coalesce(1), i)
        most = max(most, folders(spark, table))
        if i in (3, 20):
            assert current(spark, table) == last_rows(written[:i + 1])
    assert most <= 16
    assert current(spark, table) == last_rows(written)


def test_replays_and_restarts_change_nothing(spark):
    table = new_run_dir(spark, "test_keyed")
    written = [[(k, i * 40 + o, v) for k, o, v in rows] for i, rows in enumerate(batches(2, 14))]

    def frame(i):
        return spark.createDataFrame(written[i], "k string, o int, v string").coalesce(1)

    first = keyed.upsert_writer(table, ["k"], ["o", "v"], fan_in=3)
    for i in range(9):
        first(frame(i), i)
    second = keyed.upsert_writer(table, ["k"], ["o", "v"], fan_in=3)  # a new run of the loader
    for i in (8, 8, *range(9, 14), 2):  # it begins with the batch that was not committed; an old one comes again at the end
        second(frame(i), i)
        assert current(spark, table) == last_rows(written[:max(i, 8) + 1] if i != 2 else written)
    before = current(spark, table)
    for path in keyed.replaced_parts(spark, table):
        fs, found = keyed._file_system(spark, path)
        fs.delete(found, True)  # what an operator may do by hand
    assert current(spark, table) == before and not keyed.replaced_parts(spark, table)


def test_an_unfinished_merge_is_ignored(spark):
    table = new_run_dir(spark, "test_keyed")
    keyed.upsert_batch(spark.createDataFrame([("a", 1, "x")], "k string, o int, v string"), table, 0, ["k"], ["o", "v"])
    fs, path = keyed._file_system(spark, f"{table}/merged/0_5_abc")
    fs.mkdirs(path)
    assert current(spark, table) == [("a", 1, "x")]
