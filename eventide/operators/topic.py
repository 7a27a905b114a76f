"""Operators over a message log with the standard envelope.

``key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``. The same functions serve a batch read of the log and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.json import (is_json_value, json_encode, json_object_strings, parse_single_object,
                                     json_unwrap_string, utf8_text, variant_boolean, variant_is_null,
                                     variant_kind, variant_long, variant_string)
from eventide.operators.rows import filter_computed
from eventide.functions.text import format_line, random_token, record_repr, run_timestamp, split_fields, utc_date

ENVELOPE = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
# Consumption order of a log: the last message per key in this order wins.
LOG_ORDER = ("timestamp", "partition", "offset")
# Fields of the nested employee record.
EMPLOYEE_FIELDS = ("name", "salary", "married")


def of_topic(df: DataFrame, *topics: str) -> DataFrame:
    """Rows of the listed topics (pushed down to the Parquet scan of a log)."""
    return df.filter(F.col("topic").isin(*topics)) if len(topics) != 1 else df.filter(F.col("topic") == topics[0])


def message_value(df: DataFrame) -> DataFrame:
    """The payload as text: UTF-8 decoded, null for null or undecodable bytes."""
    return df.select("topic", "partition", "offset", utf8_text("value").alias("value"))


def decode_messages(df: DataFrame, fields: Sequence[str], on_error: str = "fail",
                    keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decode each payload as one strict JSON object and keep its string ``fields``, beside the columns ``keep``.

    With ``on_error="fail"`` a null, undecodable, non-JSON or non-object payload fails the
    query, naming the message's topic, partition and offset.
    """
    text = utf8_text("value")
    parsed = json_object_strings(text, fields)
    where = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    if on_error == "fail":
        # The check sits in a filter so that no projection pruning can skip it.
        df = df.filter(F.when(parsed["ok"], F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed JSON message at "), where)).cast("boolean")))
        checked = parsed
    elif on_error == "null":
        checked = F.when(parsed["ok"], parsed)
    else:
        raise ValueError("on_error must be 'fail' or 'null'")
    out = df.withColumn("_m", checked)
    return out.select(*keep, *[F.col(f"_m.{f}").alias(f) for f in fields])


def relay_data(value: Column | str = "value") -> Column:
    """The event data a relay message carries: the string its JSON string literal holds."""
    return json_unwrap_string(utf8_text(value))


def json_double_decode(df: DataFrame) -> DataFrame:
    """Undo the relay's double encoding, then pick the change record's key string fields."""
    data = relay_data()
    out = df.select("partition", "offset", data.alias("data"))
    rec = json_object_strings(F.col("data"), ["server_url", "server_name", "title"])
    out = out.withColumn("_r", F.when(rec["ok"], rec))
    return out.select("partition", "offset", "data", F.col("_r.server_url").alias("server_url"),
                      F.col("_r.server_name").alias("server_name"), F.col("_r.title").alias("title"))


def audit_row(df: DataFrame, run_ts, seed: int = 42, length: int = 10) -> DataFrame:
    """The archive's four-column audit row per message.

    ``testid`` is the (key, value) tuple text, ``date`` random letters seeded by the message's
    identity, and ``time1`` = ``time2`` the run's start time, fixed once for the whole run.
    """
    started = run_timestamp(run_ts)
    return df.select("partition", "offset",
                     record_repr(F.col("key"), F.col("value")).alias("testid"),
                     random_token([F.col("topic"), F.col("partition"), F.col("offset")], length, seed).alias("date"),
                     started.alias("time1"), started.alias("time2"))


def split_payload(df: DataFrame, sep: str = ",") -> DataFrame:
    """Payload text split at every separator, no quoting, empty fields kept."""
    return df.select("topic", "partition", "offset", split_fields(utf8_text("value"), sep).alias("fields"))


def _employee_parse(text: Column) -> Column:
    """``struct<ok, employee struct<name, salary, married variants>>`` of a payload text."""
    inner = ",".join(f"`{f}`:variant" for f in EMPLOYEE_FIELDS)
    ok, head = parse_single_object(text, f"employee:struct<{inner}>")
    return F.struct(ok.alias("ok"), head.getField("employee").alias("employee"))


def with_employee_checks(df: DataFrame) -> DataFrame:
    """Add the employee record's fields and ``reason``, the first check a message fails.

    Checks in order: null_value, not_utf8, not_json, no_employee, missing_field, bad_name,
    bad_salary, bad_married. ``reason`` is null for a well-formed message, whose ``name``,
    ``salary`` and ``married`` are then set (JSON nulls kept as nulls).
    """
    text = utf8_text("value")
    staged = df.withColumn("_text", text).withColumn("_json", is_json_value(F.col("_text")))
    staged = staged.withColumn("_e", _employee_parse(F.col("_text")))
    emp = F.col("_e.employee")
    fields = {f: emp.getField(f) for f in EMPLOYEE_FIELDS}
    name_ok = variant_kind(fields["name"]) == "STRING"
    salary_ok = variant_is_null(fields["salary"]) | (variant_kind(fields["salary"]) == "BIGINT")
    married_ok = variant_is_null(fields["married"]) | (variant_kind(fields["married"]) == "BOOLEAN")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("_text").isNull(), F.lit("not_utf8"))
              .when(~F.col("_json"), F.lit("not_json"))
              .when(~F.col("_e.ok") | emp.isNull(), F.lit("no_employee"))
              .when(fields["name"].isNull() | fields["salary"].isNull() | fields["married"].isNull(),
                    F.lit("missing_field"))
              .when(~F.coalesce(name_ok, F.lit(False)), F.lit("bad_name"))
              .when(~F.coalesce(salary_ok, F.lit(False)), F.lit("bad_salary"))
              .when(~F.coalesce(married_ok, F.lit(False)), F.lit("bad_married")))
    out = staged.withColumn("reason", reason)
    return out.select(*df.columns, "reason",
                      variant_string(fields["name"]).alias("name"),
                      variant_long(fields["salary"]).alias("salary"),
                      variant_boolean(fields["married"]).alias("married"),
                      (F.col("_e.ok") & emp.isNotNull()).alias("has_employee"))


def flatten_nested(df: DataFrame) -> DataFrame:
    """Lift the nested employee record to columns; wrongly typed or absent fields give null.

    Only messages that are strict JSON holding an object ``employee`` are kept.
    """
    rows = with_employee_checks(df)
    return filter_computed(rows, F.col("has_employee")).select("topic", "partition", "offset", "name", "salary",
                                                                "married")


def employee_rejects(df: DataFrame) -> DataFrame:
    """Messages the employee loader cannot accept, with the first failing check."""
    return filter_computed(with_employee_checks(df), F.col("reason").isNotNull()).select("partition", "offset",
                                                                                          "reason")


def employee_updates(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Well-formed employee updates with their log position.

    ``on_error="fail"`` raises on the first malformed message (the caller's write then never
    commits); ``"drop"`` skips malformed messages.
    """
    rows = with_employee_checks(df)
    if on_error == "fail":
        where = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        # The check sits in a filter so that no projection pruning can skip it.
        rows = rows.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed employee message at "), where, F.lit(": "),
                                   F.col("reason"))).cast("boolean")))
    elif on_error == "drop":
        rows = filter_computed(rows, F.col("reason").isNull())
    else:
        raise ValueError("on_error must be 'fail' or 'drop'")
    return rows.select("name", "salary", "married", *LOG_ORDER)


def employee_lines(df: DataFrame) -> DataFrame:
    """The loader's report line for every well-formed employee message."""
    rows = filter_computed(with_employee_checks(df), F.col("reason").isNull())
    line = format_line("Entry name: {} salary: {} married: {}",
                       (F.col("name"), "string"), (F.col("salary"), "integer"), (F.col("married"), "boolean"))
    return rows.select("partition", "offset", line.alias("line"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """The last row per key in ``order_by`` order, as a keyed table or compacted topic keeps it.

    ``max_by`` over a struct aggregates partially on the map side, so a hot key costs one
    shuffle row per map task, not one per message.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    best = F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_last")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def compacted_topic(df: DataFrame, order_by: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Log compaction: the last message per non-null key; a null value (delete marker) removes the key."""
    keyed = df.filter(F.col("key").isNotNull()).select("key", "value", *order_by)
    last = latest_per_key(keyed, ["key"], order_by, ["value", *order_by])
    return last.filter(F.col("value").isNotNull()).select(
        F.col("key").cast("string").alias("key"), "value", *order_by)


def topic_partition_offsets(df: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset range, gaps, repeated reads and time range."""
    out = df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("offset").alias("n_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))
    return out.select("topic", "partition", "n_rows", "n_offsets", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
                      (F.col("n_rows") - F.col("n_offsets")).alias("n_repeated"), "min_ts", "max_ts")


def employee_json(df: DataFrame) -> Column:
    """Python-default JSON text of an employee row: {"name": .., "salary": .., "married": ..}."""
    return json_encode([("name", F.col("name"), "string"), ("salary", F.col("salary"), "integer"),
                        ("married", F.col("married"), "boolean")])


def to_messages(df: DataFrame, value_text: Column, topic: str) -> DataFrame:
    """Keyless UTF-8 messages for ``topic`` (key null, value the encoded text)."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(value_text, "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def employee_history(log: DataFrame) -> DataFrame:
    """Versions of each employee's (salary, married), with the time span in which each one held.

    Malformed messages are ignored. Of a name's messages with equal timestamps only the last counts;
    a version starts where salary or married differs from the message before.
    """
    good = filter_computed(with_employee_checks(log), F.col("reason").isNull())
    last = latest_per_key(good.select("name", "salary", "married", *LOG_ORDER), ["name", "timestamp"],
                          ["partition", "offset"], ["salary", "married"])
    by_time = Window.partitionBy("name").orderBy("timestamp")
    state = F.struct("salary", "married")
    starts = last.withColumn("_before", F.lag(state).over(by_time)).filter(
        F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    return starts.select("name", "salary", "married", F.col("timestamp").alias("valid_from"),
                         F.lead("timestamp").over(by_time).alias("valid_to"))


def app_usage_daily(pings: DataFrame) -> DataFrame:
    """Per UTC day and app: pings, users, users new to the app, and users of the last seven days.

    ``pings`` has timestamp, user and app_name, once per message; those without a user or an app don't count. A user's
    pings of a day are one row before anything else, and a user counts for the days until their next one (at most
    seven), so no step needs a distinct count and a busy user costs a row per day.
    """
    daily = pings.filter(F.col("user").isNotNull() & F.col("app_name").isNotNull()).groupBy(
        utc_date("timestamp").alias("active"), "app_name", "user").agg(F.count("*").alias("n"))
    by_day = Window.partitionBy("app_name", "user").orderBy("active")
    last = F.least(F.date_add("active", 6), F.date_sub(F.lead("active").over(by_day), 1))  # least() skips nulls
    spread = daily.select("app_name", "active", "n", F.lag("active").over(by_day).isNull().alias("is_new"), last.alias("last")).select(
        "*", F.explode(F.sequence("active", "last")).alias("day"))
    today = F.col("day") == F.col("active")
    out = spread.groupBy("day", "app_name").agg(
        F.sum(F.when(today, F.col("n"))).alias("n_pings"), F.count_if(today).alias("n_users"),
        F.count_if(today & F.col("is_new")).alias("n_new_users"), F.count("*").alias("n_users_7d"))
    return out.filter(F.col("n_users") > 0)
