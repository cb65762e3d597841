"""Bar merges against a plain-Python merge on generated dirty rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.bars import merge_first_seen, merge_latest
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1, 9)
codes = st.sampled_from(["1001", "1002", "0050"])
prices = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")),
                   st.sampled_from([10.0, 10.5, 11.0, 0.0]))
stored_dates = st.sampled_from(["2024-01-02", "2024-01-03", "2024-02-30", "NaT", "", "2024-1-4"])
stored_rows = st.lists(st.tuples(codes, stored_dates, prices, st.one_of(st.none(), st.just(100))),
                       max_size=8)
download_rows = st.lists(st.tuples(
    st.integers(1, 4),                                   # run id (fetch time follows from it)
    st.sampled_from(["1001.TW", " 1002.TWO", "0050.TW", "1001"]),
    st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, 2), dt.date(2024, 1, 3)])),
    prices, st.one_of(st.none(), st.just(200))), max_size=12)


def clean(x):
    return None if x is None or (isinstance(x, float) and not math.isfinite(x)) else x


def valid_stored_date(text):
    try:
        if len(text) != 10 or text[4] != "-" or text[7] != "-":
            return None
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def python_merge(stored, downloads, latest):
    cands = {}
    for code, d, close, vol in stored:
        day = valid_stored_date(d)
        if day is not None:
            cands.setdefault((code, day), []).append(((0, None, None), clean(close), vol))
    for run, ticker, day, close, vol in downloads:
        if day is None:
            continue
        t = ticker.strip()
        code = t[:-4] if t.endswith(".TWO") else t[:-3] if t.endswith(".TW") else t
        cands.setdefault((code, day), []).append(((1, T0 + dt.timedelta(hours=run), run), clean(close), vol))
    out = {}
    for key, rows in cands.items():
        if latest:
            top = max(r[0] for r in rows if r[0][0] == 1) if any(r[0][0] == 1 for r in rows) else (0, None, None)
        else:
            top = (0, None, None) if any(r[0][0] == 0 for r in rows) else min(r[0] for r in rows)
        out[key] = {(c, v) for k, c, v in rows if k == top}
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_rows, download_rows)
def test_merges_match_python(spark, stored, downloads):
    s = spark.createDataFrame([(c, d, None, None, None, p, v) for c, d, p, v in stored], SCHEMAS["stored_bars"])
    dl = spark.createDataFrame(
        [(run, T0 + dt.timedelta(hours=run), t, day, None, None, None, p, v)
         for run, t, day, p, v in downloads], SCHEMAS["bar_downloads"])
    for latest, fn in [(False, merge_first_seen), (True, merge_latest)]:
        expected = python_merge(stored, downloads, latest)
        got = {(r["code"], r["date"]): (clean(r["close"]), r["volume"]) for r in fn(s, dl).collect()}
        assert set(got) == set(expected)
        for key, value in got.items():
            # Among tied candidates any one may win; it must be one of them.
            assert value in expected[key], (key, value, expected[key])
