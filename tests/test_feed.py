"""Change-feed operators: validity, the dashboard, language counts, titles, windows and reports."""

from __future__ import annotations

import collections
import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from eventide.functions.text import LANGUAGE_NAMES, host_prefix, language_name
from eventide.operators import feed as ops
from eventide.plans import dashboard

UTC = dt.timezone.utc


def _event(seq, host, title, event="message", data=None, second=0):
    if data is None:
        data = json.dumps({"server_url": f"https://{host}", "server_name": host, "title": title})
    return (seq, "f1", dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=UTC), event, data)


# A made-up one-window feed covering each counting rule.
SMALL_FEED = [
    _event(1, "en.wikipedia.org", "Red fox"), _event(2, "de.wikipedia.org", "Köln"),
    _event(3, "www.wikidata.org", "Q1"), _event(4, "en.wiktionary.org", "fox"),
    _event(5, "commons.wikimedia.org", "File:A"), _event(6, "en.m.wikipedia.org", "Red fox"),
    _event(7, "wikipedia.wikimedia.org", "Both"), _event(8, "www.mediawiki.org", "Help"),
    _event(9, "EN.WIKIPEDIA.ORG", "Loud"), _event(10, "fr.wikipedia.org", "Paris", event="error"),
    _event(11, None, None, data='{"server_url": "https://x.wikipedia.org", "tit'), _event(12, None, None, data=""),
]
SCHEMA = "seq long, feed string, ts timestamp, event string, data string"


def test_small_window(spark):
    rows = ops.change_dashboard(spark.createDataFrame(SMALL_FEED, SCHEMA)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.wikidata, r.wiktionary, r.wikipedia, r.wikimedia) == (1, 1, 4, 2)
    expected = {name: 0 for name in LANGUAGE_NAMES}
    expected.update(English=1, German=1, Other=2)
    assert r.languages == expected
    assert r.wordcloud == " Red fox Köln Red fox Both"


@pytest.mark.parametrize("host,prefix", [("en.m.wikipedia.test", "en.m"), ("EN.WIKIPEDIA.TEST", "EN.WIKIPEDIA.TE"),
                                         ("wikipedia.test", "wikipedia.tes"), ("en.wikipedia.org", "en"),
                                         ("a", ""), ("", ""), ("xwikipedia", "")])
def test_host_prefix(spark, host, prefix):
    got = spark.createDataFrame([(host,)], "h string").select(host_prefix(F.col("h"))).first()[0]
    assert got == prefix == host[:host.find("wikipedia") - 1]


def test_language_name_exact(spark):
    df = spark.createDataFrame([("en",), ("EN",), ("en.m",), ("",), ("ar",), (None,)], "c string")
    assert [r[0] for r in df.select(language_name(F.col("c"))).collect()] == \
        ["English", "Other", "Other", "Other", "Arabic", "Other"]


def _feed_rows(path):
    return duckdb.sql(f"select seq, feed, epoch_us(ts), event, data from '{path}/feed_events.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dashboard_matches_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    exp = {}
    for seq, feed, us, ev, d in _feed_rows(path):
        c = brute.change(ev, d)
        if c is None:
            continue
        url, name, title = c
        w = exp.setdefault(us - us % 5_000_000, [collections.Counter(), collections.Counter(), []])
        for p in brute.PROJECTS:
            w[0][p] += p in url
        if "wikipedia" in url:
            w[1][brute.language(name)] += 1
            w[2].append((seq, title))
    got = {}
    for r in dashboard.run_change_dashboard(spark, path).selectExpr("unix_micros(window_start) w", "*").collect():
        got[r.w] = r
    assert set(got) == set(exp)
    for w, (counts, langs, titles) in exp.items():
        r = got[w]
        assert [r[p] for p in brute.PROJECTS] == [counts[p] for p in brute.PROJECTS]
        assert r.languages == {n: langs[n] for n in LANGUAGE_NAMES}
        assert r.wordcloud == "".join(" " + t for _, t in sorted(titles))


def test_per_feed_sums_to_dashboard(spark, sf01):
    whole = dashboard.run_change_dashboard(spark, sf01)
    per = dashboard.run_change_dashboard_per_feed(spark, sf01).groupBy("window_start").agg(
        *[F.sum(p).alias(p) for p in brute.PROJECTS])
    diff = whole.select("window_start", *brute.PROJECTS).exceptAll(per)
    assert diff.count() == 0 and per.count() == whole.count()


def test_language_counts_laws(spark, sf01):
    sparse = dashboard.run_language_counts(spark, sf01)
    dense = dashboard.run_language_counts_dense(spark, sf01)
    per_day = {r.day: r.n for r in sparse.groupBy("day").agg(F.sum("n").alias("n")).collect()}
    for r in dense.collect():
        assert set(r.languages) == set(LANGUAGE_NAMES)
        assert sum(r.languages.values()) == per_day.get(r.day, 0)
    assert sparse.filter("n <= 0").count() == 0


def test_title_concat_matches_brute_force(spark, sf01):
    exp = collections.defaultdict(list)
    for seq, feed, us, ev, d in _feed_rows(sf01):
        c = brute.change(ev, d)
        if c and "wikipedia" in c[0]:
            day = dt.datetime.fromtimestamp(us / 1e6, UTC).date()
            exp[(feed, day)].append((seq, c[2]))
    got = {(r.feed, r.day): (r.wordcloud, r.n) for r in dashboard.run_title_concat(spark, sf01).collect()}
    assert got == {k: ("".join(" " + t for _, t in sorted(v)), len(v)) for k, v in exp.items()}


def test_tumbling_window_law(spark, sf01):
    out = dashboard.run_tumbling_window(spark, sf01)
    assert out.agg(F.sum("n")).first()[0] == spark.read.parquet(f"{sf01}/feed_events.parquet").count()
    assert out.filter((F.unix_micros("window_end") - F.unix_micros("window_start")) != 5_000_000).count() == 0


def test_late_event_report_matches_brute_force(spark, odd):
    rows = sorted(_feed_rows(odd), key=lambda r: r[0])
    exp = collections.Counter()
    high, i = None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for seq, feed, us, _, _ in rows[i:j]:
            if high is not None and us < high - 600_000_000:
                exp[(seq, feed, us, high, high - us)] += 1
        for r in rows[i:j]:
            high = r[2] if high is None else max(high, r[2])
        i = j
    got = collections.Counter(
        (r.seq, r.feed, r.t, r.h, r.lag_us) for r in dashboard.run_late_event_report(spark, odd)
        .selectExpr("seq", "feed", "unix_micros(ts) t", "unix_micros(high) h", "lag_us").collect())
    assert got == exp


def test_dedup_is_idempotent(spark, odd):
    once = ops.feed_event_dedup(spark.read.parquet(f"{odd}/feed_events.parquet"))
    assert once.count() == once.select("seq").distinct().count()
    assert ops.feed_event_dedup(once).exceptAll(once).count() == 0


def test_quality_counts_add_up(spark, odd):
    q = dashboard.run_feed_quality_per_window(spark, odd)
    assert q.filter("n_message + n_error + n_other != n_rows OR n_malformed > n_message").count() == 0
    assert q.agg(F.sum("n_rows")).first()[0] == spark.read.parquet(f"{odd}/feed_events.parquet").count()


def test_utc_text_across_daylight_saving(spark):
    from eventide.functions.text import utc_text
    # Instants around the 2024 spring-forward change of the session zone, and before 1970.
    instants = [1710036090000000, 1710064890123456, 1710061200000000, 0, -1, 951782400000001]
    df = spark.createDataFrame([(u,) for u in instants], "us long").select(F.timestamp_micros("us").alias("ts"))
    got = [tuple(r) for r in df.select(utc_text("ts"), utc_text("ts", fraction_digits=0)).collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    want = [((epoch + dt.timedelta(microseconds=u)).strftime("%Y-%m-%d %H:%M:%S.%f"),
             (epoch + dt.timedelta(microseconds=u)).strftime("%Y-%m-%d %H:%M:%S")) for u in instants]
    assert got == want
