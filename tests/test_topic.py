"""Message-log operators: employee checks, flattening, compaction, splitting and tokens."""

from __future__ import annotations

import collections
import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.operators import topic as ops
from eventide.plans import topics

UTC = dt.timezone.utc
LOG = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _msg(offset, value, key=None, second=0, partition=0, topic="staff.updates"):
    v = value.encode() if isinstance(value, str) else value
    k = key.encode() if isinstance(key, str) else key
    return (k, v, topic, partition, offset, dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=UTC), 0)


# Made-up staff messages, one per rejection reason, plus well-formed ones.
REASON_CASES = [
    (_msg(0, '{"employee": {"name": "a", "salary": 100, "married": false}}'), None),
    (_msg(1, '{"employee": {"name": "b", "salary": null, "married": true, "x": 1}}'), None),
    (_msg(2, None), "null_value"),
    (_msg(3, b"\xff\xfe{}"), "not_utf8"),
    (_msg(4, "not json"), "not_json"),
    (_msg(5, '{"employee": "a"}'), "no_employee"),
    (_msg(6, '{"name": "a"}'), "no_employee"),
    (_msg(7, '{"employee": {"name": "c"}}'), "missing_field"),
    (_msg(8, '{"employee": {"name": 5, "salary": 1, "married": true}}'), "bad_name"),
    (_msg(9, '{"employee": {"name": "d", "salary": 1.5, "married": true}}'), "bad_salary"),
    (_msg(10, '{"employee": {"name": "d", "salary": "10", "married": true}}'), "bad_salary"),
    (_msg(11, '{"employee": {"name": "d", "salary": 99999999999999999999, "married": true}}'), "bad_salary"),
    (_msg(12, '{"employee": {"name": "d", "salary": 1, "married": "yes"}}'), "bad_married"),
    (_msg(13, '{"employee": {"name": "e", "salary": 1, "married": 1}}'), "bad_married"),
    (_msg(14, '{"employee": null}'), "no_employee"),
]


def test_employee_reasons(spark):
    df = spark.createDataFrame([m for m, _ in REASON_CASES], LOG)
    got = {r.offset: r.reason for r in ops.with_employee_checks(df).collect()}
    assert got == {m[4]: reason for m, reason in REASON_CASES}


def test_flatten_nested_types(spark):
    df = spark.createDataFrame([m for m, _ in REASON_CASES], LOG)
    got = {r.offset: (r.name, r.salary, r.married) for r in ops.flatten_nested(df).collect()}
    assert got[0] == ("a", 100, False) and got[1] == ("b", None, True)
    assert got[9] == ("d", None, True) and got[13] == ("e", 1, None) and got[8] == (None, 1, True)
    assert 2 not in got and 4 not in got and 5 not in got and 14 not in got


def _py_reason(v):
    if v is None:
        return "null_value"
    try:
        s = bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        o = json.loads(s)
    except ValueError:
        return "not_json"
    if not isinstance(o, dict) or not isinstance(o.get("employee"), dict):
        return "no_employee"
    e = o["employee"]
    if any(f not in e for f in ("name", "salary", "married")):
        return "missing_field"
    if not isinstance(e["name"], str):
        return "bad_name"
    if not (e["salary"] is None or (type(e["salary"]) is int and -2 ** 63 <= e["salary"] < 2 ** 63)):
        return "bad_salary"
    if not (e["married"] is None or type(e["married"]) is bool):
        return "bad_married"
    return None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reject_report_matches_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    rows = duckdb.sql(f"select partition, \"offset\", value from '{path}/topic_log.parquet' "
                      "where topic = 'staff.updates'").fetchall()
    exp = collections.Counter((p, o, _py_reason(v)) for p, o, v in rows if _py_reason(v))
    got = collections.Counter((r.partition, r.offset, r.reason)
                              for r in topics.run_employee_reject_report(spark, path).collect())
    assert got == exp


def test_employee_updates_fail_or_drop(spark):
    df = spark.createDataFrame([m for m, _ in REASON_CASES], LOG)
    assert ops.employee_updates(df, on_error="drop").count() == 2
    with pytest.raises(Exception, match="malformed employee message"):
        ops.employee_updates(df, on_error="fail").count()
    clean = spark.createDataFrame([m for m, r in REASON_CASES if r is None], LOG)
    assert ops.employee_updates(clean, on_error="fail").count() == 2


def test_latest_per_key_and_deletes(spark):
    # Made-up keyed messages: updates, a delete marker, and a repeated row.
    rows = [_msg(0, "a1", key="a", second=1), _msg(1, "b1", key="b", second=1), _msg(2, "a2", key="a", second=2),
            _msg(3, None, key="b", second=3), _msg(4, "c1", key="c", second=1), _msg(4, "c1", key="c", second=1),
            _msg(5, "x", key=None, second=5)]
    out = ops.compacted_topic(spark.createDataFrame(rows, LOG))
    assert {r.key: bytes(r.value) for r in out.collect()} == {"a": b"a2", "c": b"c1"}


def test_split_fields_examples(spark):
    # Made-up sensor lines: empty, only separators, a quoted comma, a plain value, a delete marker.
    rows = [_msg(i, v, topic="misc.raw") for i, v in enumerate(["", ",,", 'a,"b,c",d', "x", None])]
    got = [r.fields for r in ops.split_payload(spark.createDataFrame(rows, LOG)).orderBy("offset").collect()]
    assert got == [[""], ["", "", ""], ["a", '"b', 'c"', "d"], ["x"], None]


def test_random_token_laws(spark, sf01):
    tok = topics.run_random_token(spark, sf01)
    assert tok.filter(~F.col("token").rlike("^[a-z]{10}$")).count() == 0
    again = topics.run_random_token(spark, sf01).repartition(3)
    assert tok.exceptAll(again).count() == 0
    letters = collections.Counter("".join(r.token for r in tok.collect()))
    total = sum(letters.values())
    assert len(letters) == 26 and all(abs(n / total - 1 / 26) < 0.01 for n in letters.values())


def test_audit_row_time_fixed(spark, sf01):
    out = topics.run_audit_row(spark, sf01)
    assert {(r.time1, r.time2) for r in out.select("time1", "time2").distinct().collect()} == \
        {("2024-03-18 00:00:07.100000", "2024-03-18 00:00:07.100000")}


def test_json_encode_round_trip(spark, sf01):
    emp = {r.name: (r.salary, r.married) for r in spark.read.parquet(f"{sf01}/employee.parquet").collect()}
    for r in topics.run_json_encode(spark, sf01).collect():
        o = json.loads(r.json)
        assert list(o) == ["name", "salary", "married"] and (o["salary"], o["married"]) == emp[o["name"]]
        assert r.json == json.dumps(o)


def test_employee_history_equals_a_plain_walk(spark, sf01):
    good = ops.with_employee_checks(spark.read.parquet(f"{sf01}/topic_log.parquet").filter("topic = 'staff.updates'"))
    rows = sorted((r.name, r.timestamp, r.partition, r.offset, r.salary, r.married) for r in
                  good.filter("reason IS NULL").dropDuplicates(["partition", "offset"]).collect())
    last = {(name, ts): (salary, married) for name, ts, _, _, salary, married in rows}
    expected = []
    for (name, ts), state in last.items():
        if expected and expected[-1][0] == name:
            if expected[-1][1:3] == state:
                continue
            expected[-1] = (*expected[-1][:4], ts)
        expected.append((name, *state, ts, None))
    got = topics.run_employee_history(spark, sf01).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == set(expected)
