"""Forecast history selection against plain Python on generated logs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.ledger import forecast_history
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 9)   # a Thursday
logs = st.lists(st.tuples(
    st.integers(1, 30),                                  # forecast id (repeats are copies)
    st.integers(0, 5 * 24),                              # hours after T0
    st.sampled_from(["2330.TW", " 2330", "2330", "8064.TWO", "AAPL", "23.30"]),
    st.sampled_from([0.0, 10.0, 12.5]),
    st.sampled_from([9.0, 10.0, 13.0])), max_size=25)


def python_history(rows):
    best = {}
    for fid, hours, symbol, today, pred in rows:
        s = symbol.strip()
        if re.fullmatch(r"[0-9.]+", s) and not re.search(r"\.TWO?$", s):
            s += ".TW"
        day = (T0 + dt.timedelta(hours=hours)).date()
        wd = day.weekday()   # Monday 0 ... Sunday 6
        target = day + dt.timedelta(days=3 if wd == 4 else 2 if wd == 5 else 1)
        key = (s, target)
        rank = (T0 + dt.timedelta(hours=hours), fid)
        ret = 0.0 if today == 0 else (pred - today) / today
        rec = (day, target, s, today, pred, ret, "UP" if pred >= today else "DOWN")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, rec)
    return sorted(v[1] for v in best.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs)
def test_history_matches_python(spark, raw):
    first = {}
    for r in raw:
        first.setdefault(r[0], r)
    rows = [first[r[0]] for r in raw]
    df = spark.createDataFrame([(i, T0 + dt.timedelta(hours=h), s, t, p) for i, h, s, t, p in rows],
                               SCHEMAS["forecast_log"])
    got = sorted(tuple(r) for r in forecast_history(df).collect())
    assert got == python_history(rows)
