"""Brute-force checks of the relay dashboard, loaders, quality counts and elapsed windows."""

from __future__ import annotations

import collections
import datetime as dt
import json

import duckdb
import pytest

import brute
from eventide.functions.text import LANGUAGE_NAMES
from eventide.plans import dashboard, streams, topics

UTC = dt.timezone.utc


def _log(path, topic):
    return duckdb.sql(f"select key, value, partition, \"offset\", epoch_us(\"timestamp\") "
                      f"from '{path}/topic_log.parquet' where topic = '{topic}'").fetchall()


def test_relay_dashboard(spark, sf01):
    exp = {}
    for key, value, part, off, us in _log(sf01, "wiki.relay"):
        try:
            data = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        if not isinstance(data, str):
            continue
        c = brute.change("message", data)
        if c is None:
            continue
        w = exp.setdefault(us - us % 5_000_000, [collections.Counter(), collections.Counter(), []])
        for p in brute.PROJECTS:
            w[0][p] += p in c[0]
        if "wikipedia" in c[0]:
            w[1][brute.language(c[1])] += 1
            w[2].append(((us, part, off), c[2]))
    got = {r.w: r for r in topics.run_relay_dashboard(spark, sf01).selectExpr("unix_micros(window_start) w", "*")
           .collect()}
    assert set(got) == set(exp)
    for w, (counts, langs, titles) in exp.items():
        assert [got[w][p] for p in brute.PROJECTS] == [counts[p] for p in brute.PROJECTS]
        assert got[w].languages == {n: langs[n] for n in LANGUAGE_NAMES}
        assert got[w].wordcloud == "".join(" " + t for _, t in sorted(titles))


def test_stream_table_sink(spark, sf01):
    exp = {}
    for key, value, part, off, us in sorted(_log(sf01, "app.pings"), key=lambda r: (r[4], r[2], r[3])):
        try:
            o = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        if isinstance(o, dict) and isinstance(o.get("user"), str):
            app = o.get("app_name") if isinstance(o.get("app_name"), str) else None
            exp[o["user"]] = (app, us)
    got = {r.user: (r.app_name, r.us) for r in streams.run_stream_table_sink(spark, sf01)
           .selectExpr("user", "app_name", "unix_micros(timestamp) us").collect()}
    assert got == exp


def test_employee_ingest_quarantine(spark, sf01):
    table = {n: (s, m) for n, s, m in duckdb.sql(
        f"select name, salary, married from '{sf01}/employee.parquet'").fetchall()}
    for key, value, part, off, us in sorted(_log(sf01, "staff.updates"), key=lambda r: (r[4], r[2], r[3])):
        if value is None:
            continue
        try:
            o = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, TypeError):
            continue
        e = o.get("employee") if isinstance(o, dict) else None
        if not isinstance(e, dict) or any(f not in e for f in ("name", "salary", "married")):
            continue
        if not isinstance(e["name"], str):
            continue
        if not (e["salary"] is None or (type(e["salary"]) is int and -2 ** 63 <= e["salary"] < 2 ** 63)):
            continue
        if not (e["married"] is None or type(e["married"]) is bool):
            continue
        table[e["name"]] = (e["salary"], e["married"])
    got = {r.name: (r.salary, r.married) for r in streams.run_employee_ingest_quarantine(spark, sf01).collect()}
    assert got == table


def test_feed_quality(spark, odd):
    rows = duckdb.sql(f"select seq, epoch_us(ts), event, data from '{odd}/feed_events.parquet'").fetchall()
    exp = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0, set()])
    for seq, us, ev, d in rows:
        h = exp[us - us % 3_600_000_000]
        h[0] += 1
        h[1] += ev == "message"
        h[2] += ev == "error"
        h[3] += ev not in ("message", "error")
        h[4] += ev == "message" and brute.change(ev, d) is None
        h[5] += d.strip(" \t\n\r\x0b\x0c") == ""
        h[6].add(seq)
    want = {k: (*v[:6], v[0] - len(v[6])) for k, v in exp.items()}
    got = {r.w: (r.n_rows, r.n_message, r.n_error, r.n_other, r.n_malformed, r.n_empty, r.n_repeated)
           for r in dashboard.run_feed_quality_per_window(spark, odd)
           .selectExpr("unix_micros(window_start) w", "*").collect()}
    assert got == want


@pytest.mark.parametrize("which", ["odd"])
def test_elapsed_windows_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    rows = duckdb.sql(f"select feed, epoch_us(ts), seq, event, data from '{path}/feed_events.parquet' "
                      "order by feed, epoch_us(ts), seq").fetchall()
    exp = collections.Counter()
    titles = {}
    current = None
    for feed, us, seq, ev, d in rows:
        if feed != current:
            current, start, n, ts_titles = feed, None, 0, []
        c = brute.change(ev, d)
        if ev == "message" and c is None:
            continue
        if start is None:
            start = us
        if c is not None:
            n += 1
            if "wikipedia" in c[0]:
                ts_titles.append(c[2])
        if us - start > 5_000_000:
            exp[(feed, start, us, n)] += 1
            titles[(feed, start)] = "".join(" " + t for t in ts_titles)
            start, n, ts_titles = us, 0, []
    got = collections.Counter((r.feed, r.s, r.e, r.n) for r in streams.run_elapsed_flush_window(spark, path)
                              .selectExpr("feed", "unix_micros(window_start) s", "unix_micros(window_end) e", "n")
                              .collect())
    assert got == exp
    dash = {(r.feed, r.s): r.wordcloud for r in streams.run_change_dashboard_elapsed(spark, path)
            .selectExpr("feed", "unix_micros(window_start) s", "wordcloud").collect()}
    assert dash == titles


def test_snapshot_document_is_python_json(spark, sf001):
    windows = {r.window_start: r for r in dashboard.run_change_dashboard(spark, sf001).collect()}
    for r in dashboard.run_snapshot_document(spark, sf001).collect():
        w = windows[r.window_start]
        doc = {"linechart": {p: w[p] for p in brute.PROJECTS},
               "languages": {n: w.languages[n] for n in LANGUAGE_NAMES}, "wordcloud": w.wordcloud}
        assert r.body == json.dumps(doc)
