"""Operators over a change feed: ``seq long, feed string, ts timestamp, event string, data string``.

A *valid change* is an event of type exactly ``message`` whose data is one strict JSON object
with a string ``server_url``; when that URL contains ``wikipedia`` the object must also hold
string ``title`` and ``server_name``. Malformed events are dropped, never fatal.

Everything here is built from Spark SQL expressions, so the JSON parse, the substring tests
and the conditional counts run inside whole-stage code generation and aggregate partially on
the map side before a single shuffle on the window key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.json import is_json_value, json_object_strings
from eventide.functions.text import LANGUAGE_NAMES, PROJECTS, host_prefix, language_name, utc_date

CHANGE_FIELDS = ("server_url", "server_name", "title")


def filter_event_type(df: DataFrame, kind: str = "message", col: str = "event") -> DataFrame:
    """Keep events whose type equals ``kind`` exactly (case-sensitive, no trimming)."""
    return df.filter(F.col(col) == F.lit(kind))


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Keep rows whose ``col`` contains ``needle`` as a case-sensitive substring."""
    return df.filter(F.col(col).contains(needle))


def drop_malformed_json(df: DataFrame, col: str = "data") -> DataFrame:
    """Keep rows whose ``col`` is exactly one strict JSON value (empty and blank text dropped)."""
    return df.filter(is_json_value(F.col(col)))


def with_changes(df: DataFrame, kind: str = "message", data: str = "data", event: str = "event") -> DataFrame:
    """Add the parsed change record and its classification.

    Added columns: ``server_url``, ``server_name``, ``title`` (strings or null), ``valid``
    (a valid change), ``wiki`` (valid and the URL contains 'wikipedia'), ``language`` (the
    language name of a wiki row, else null) and ``is_message``.
    """
    rec = "_change"
    parsed = df.withColumn(rec, json_object_strings(F.col(data), CHANGE_FIELDS))
    url = F.col(f"{rec}.server_url")
    is_message = F.col(event) == F.lit(kind)
    is_wiki_url = url.contains("wikipedia")
    valid = (is_message & F.col(f"{rec}.ok") & url.isNotNull()
             & (~is_wiki_url | (F.col(f"{rec}.title").isNotNull() & F.col(f"{rec}.server_name").isNotNull())))
    out = parsed.select(
        *df.columns,
        url.alias("server_url"),
        F.col(f"{rec}.server_name").alias("server_name"),
        F.col(f"{rec}.title").alias("title"),
        is_message.alias("is_message"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
    wiki = F.col("valid") & F.col("server_url").contains("wikipedia")
    return out.withColumn("wiki", wiki).withColumn(
        "language", F.when(wiki, language_name(host_prefix(F.col("server_name")))))


def project_count_columns(valid: Column | None = None, url: str = "server_url") -> list[Column]:
    """One independent conditional count per project word; a row may count for several."""
    v = F.lit(True) if valid is None else valid
    return [F.count_if(v & F.col(url).contains(p)).alias(p) for p in PROJECTS]


def dense_language_map(valid_wiki: Column | None = None, language: str = "language") -> Column:
    """A map over all fourteen language names to their counts, zero-filled, in snapshot order."""
    w = F.col("wiki") if valid_wiki is None else valid_wiki
    return F.create_map(*[x for name in LANGUAGE_NAMES
                          for x in (F.lit(name), F.count_if(w & (F.col(language) == F.lit(name))))])


def ordered_concat(value: Column, order: Sequence[Column], keep: Column | None = None,
                   prefix: str = " ") -> Column:
    """Concatenate ``prefix + value`` over rows sorted by ``order``; '' when no row is kept."""
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    items = F.collect_list(item if keep is None else F.when(keep, item))
    return F.array_join(F.transform(F.array_sort(items), lambda x: F.concat(F.lit(prefix), x["_v"])), "")


def title_string(order: Sequence[Column] | None = None, keep: Column | None = None) -> Column:
    """The word-cloud string: ' ' + title over wiki rows in ``order`` (default seq)."""
    return ordered_concat(F.col("title"), order or [F.col("seq")], F.col("wiki") if keep is None else keep)


DASHBOARD_COLUMNS = ["window_start", "window_end", *PROJECTS, "languages", "wordcloud"]


def windowed_dashboard(changes: DataFrame, duration: str = "5 seconds", ts: str = "ts",
                       by: Sequence[str] = (), order: Sequence[str] = ("seq",)) -> DataFrame:
    """One snapshot per (``by`` keys, epoch-aligned window) holding a valid change.

    ``changes`` comes from :func:`with_changes`. Validity enters the aggregate as a condition
    rather than as a row filter: a filter on parsed columns would be pushed below the parse and
    re-evaluate it, while conditional counts aggregate partially on the map side, so the shuffle
    carries one row per group and map task whatever the row count.
    """
    needed = list(dict.fromkeys([*by, ts, *order, "server_url", "title", "language", "wiki", "valid"]))
    rows = changes.select(*needed)
    aggs = [*project_count_columns(F.col("valid")), dense_language_map().alias("languages"),
            title_string([F.col(o) for o in order]).alias("wordcloud"), F.count_if("valid").alias("_valid")]
    out = rows.groupBy(*by, F.window(F.col(ts), duration).alias("w")).agg(*aggs).filter(F.col("_valid") > 0)
    return out.select(*by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *PROJECTS, "languages", "wordcloud")


def change_dashboard(events: DataFrame, duration: str = "5 seconds", kind: str = "message") -> DataFrame:
    """Per epoch-aligned window: project counts, dense language counts and the title string.

    Only events of type ``kind`` can be valid, so the (cheap, scan-level) type filter runs first.
    """
    return windowed_dashboard(with_changes(filter_event_type(events, kind), kind), duration)


def project_counts(events: DataFrame, by: Sequence[str] = ("feed",)) -> DataFrame:
    """Per ``by`` group holding a valid change: the four independent project counters."""
    rows = with_changes(filter_event_type(events))
    out = rows.groupBy(*by).agg(*project_count_columns(F.col("valid")), F.count_if("valid").alias("_valid"))
    return out.filter(F.col("_valid") > 0).drop("_valid")


def language_counts(events: DataFrame) -> DataFrame:
    """Valid Wikipedia changes per UTC day and language, only languages seen."""
    rows = with_changes(filter_event_type(events)).select(utc_date("ts").alias("day"), "language")
    # A filter on the language would be pushed below the aggregate and parse every record again.
    return rows.groupBy("day", "language").agg(F.count("language").alias("n")).filter(F.col("n") > 0)


def language_counts_dense(events: DataFrame) -> DataFrame:
    """Per UTC day holding a valid change: counts over all fourteen language names, zero-filled."""
    rows = with_changes(filter_event_type(events)).select(utc_date("ts").alias("day"), "valid", "wiki", "language")
    out = rows.groupBy("day").agg(dense_language_map().alias("languages"), F.count_if("valid").alias("_valid"))
    return out.filter(F.col("_valid") > 0).drop("_valid")


def title_concat(events: DataFrame, by: Sequence[str] = ("feed",)) -> DataFrame:
    """Per (``by`` keys, UTC day): ' ' + title over Wikipedia changes in seq order, and their number.

    The sort runs in two levels so no task sorts a whole hot day: titles are first joined per
    seq block in parallel, then the per-block strings are joined in block order.
    """
    rows = with_changes(filter_event_type(events)).select(*by, utc_date("ts").alias("day"), "seq", "title", "wiki")
    block = F.floor(F.col("seq") / F.lit(_SEQ_BLOCK)).alias("block")
    partial = rows.groupBy(*by, "day", block).agg(
        ordered_concat(F.col("title"), [F.col("seq")], F.col("wiki")).alias("part"), F.count_if("wiki").alias("k"))
    return partial.filter(F.col("k") > 0).groupBy(*by, "day").agg(
        ordered_concat(F.col("part"), [F.col("block")], prefix="").alias("wordcloud"),
        F.sum("k").alias("n"))


# Rows per block in the first level of the two-level title sort.
_SEQ_BLOCK = 4096


def tumbling_window(events: DataFrame, duration: str = "5 seconds", ts: str = "ts",
                    watermark: str | None = None) -> DataFrame:
    """Rows per epoch-aligned, non-overlapping window.

    With ``watermark`` (for streams) a window is emitted once the watermark passes its end and
    rows later than the watermark are dropped.
    """
    rows = events.withWatermark(ts, watermark) if watermark else events
    out = rows.groupBy(F.window(F.col(ts), duration).alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")


def feed_event_dedup(events: DataFrame) -> DataFrame:
    """One row per seq; for copies that differ, the smallest (ts, event, data) is kept.

    A min over a struct is a partial aggregate, so each seq costs one shuffle row per map task.
    """
    cols = [c for c in events.columns if c != "seq"]
    best = F.min(F.struct(F.col("ts"), F.col("event"), F.col("data"),
                          *[F.col(c) for c in cols if c not in ("ts", "event", "data")])).alias("_b")
    out = events.groupBy("seq").agg(best)
    return out.select("seq", *[F.col(f"_b.{c}").alias(c) for c in cols]).select(*events.columns)


def late_event_report(events: DataFrame, delay_us: int = 10 * 60 * 1_000_000) -> DataFrame:
    """Rows whose ts lies more than ``delay_us`` behind the largest ts of all rows with smaller seq.

    The running maximum is computed without a single-partition window: each seq block gets its
    own maximum in parallel, a prefix over the (few) block maxima gives each block's incoming
    high-water mark, and a window inside each block finishes the job.
    """
    rows = events.select("seq", "feed", "ts", F.floor(F.col("seq") / F.lit(_LATE_BLOCK)).alias("block"))
    # Largest ts of each block, then the largest over all earlier blocks.
    block_max = rows.groupBy("block").agg(F.max("ts").alias("bmax"))
    before = block_max.select("block", F.max("bmax").over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("prior"))
    # Within a block: max over rows with strictly smaller seq (ties on seq excluded).
    in_block = Window.partitionBy("block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    with_high = rows.withColumn("local", F.max("ts").over(in_block)).join(before, "block", "left")
    high = F.greatest(F.col("local"), F.col("prior"))
    lag = F.unix_micros(high) - F.unix_micros(F.col("ts"))
    return (with_high.withColumn("high", high).filter(F.col("high").isNotNull() & (lag > F.lit(delay_us)))
            .select("seq", "feed", "ts", "high", lag.alias("lag_us")))


# Sequence numbers per block for the high-water mark. With dense numbers the block maxima are
# about 1e-6 of the feed; sparse ones give more, so Spark decides whether to broadcast them.
_LATE_BLOCK = 1 << 20


def feed_quality_per_window(events: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Hourly data-quality counts: rows by type, malformed and empty data, repeated frames."""
    rows = with_changes(events)
    w = F.window("ts", duration).alias("w")
    out = rows.groupBy(w).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event") == "message").alias("n_message"),
        F.count_if(F.col("event") == "error").alias("n_error"),
        F.count_if(~F.col("event").isin("message", "error")).alias("n_other"),
        F.count_if(F.col("is_message") & ~F.col("valid")).alias("n_malformed"),
        F.count_if(F.col("data").rlike("^[\\s]*\\z")).alias("n_empty"),
        F.count_distinct("seq").alias("_distinct"),
    )
    return out.select(F.col("w.start").alias("window_start"), "n_rows", "n_message", "n_error", "n_other",
                      "n_malformed", "n_empty", (F.col("n_rows") - F.col("_distinct")).alias("n_repeated"))
