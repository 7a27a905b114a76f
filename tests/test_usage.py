"""Daily app usage against plain Python, over restarts and malformed messages."""

from __future__ import annotations

import collections
import datetime as dt
import json

import duckdb
import pytest

from eventide.plans import usage


def expected(path):
    seen = collections.defaultdict(collections.Counter)
    for us, value in duckdb.sql(f"select any_value(epoch_us(\"timestamp\")), any_value(value) from '{path}/ping_log.parquet' "
                                "group by \"partition\", \"offset\"").fetchall():
        record = json.loads(value)
        user, app = record.get("user"), record.get("app_name")
        if isinstance(user, str) and isinstance(app, str):
            seen[dt.date(1970, 1, 1) + dt.timedelta(days=us // 86_400_000_000), app][user] += 1
    out = set()
    for (day, app), users in seen.items():
        before = {u for (d, a), other in seen.items() if a == app and d < day for u in other}
        week = {u for i in range(7) for u in seen.get((day - dt.timedelta(days=i), app), ())}
        out.add((day, app, sum(users.values()), len(users), len(users.keys() - before), len(week)))
    return out


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_app_usage(spark, request, which):
    path = request.getfixturevalue(which)
    rows = usage.run_app_usage_daily(spark, path).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == expected(path)
