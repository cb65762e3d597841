"""Feature drift and watchlist performance against plain versions."""

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import watchlist
from tidemark.operators.drift import EmptySideError, feature_drift
from tidemark.plans import dashboard, market, refresh

DAY = dt.date(2026, 1, 1)


def plain_drift(month, earlier):
    values = np.unique(np.concatenate([month, earlier]))
    share = lambda x: np.searchsorted(np.sort(x), values, side="right") / len(x)
    return np.abs(share(month) - share(earlier)).max()


def test_drift_is_near_the_greatest_gap(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(6000):
        day = dt.date(2025, 11, 1) + dt.timedelta(int(rng.integers(0, 120)))
        late = (day - DAY).days / 30
        rows.append((day, float(rng.normal(max(late, 0), 1)), float(round(rng.normal(), 1)), 1.0,
                     float(rng.normal() if late < 0 else 0.0001 * rng.normal()), 5.0 if late < 0 else 6.0))
    names = ["moving", "coarse", "constant", "narrow", "apart"]
    df = spark.createDataFrame(rows, "date date, " + ", ".join(f"{n} double" for n in names)).checkpoint()
    found = {(r["month"], r["feature"]): r for r in feature_drift(df, names, "2026-01-01").collect()}
    assert len(found) == 2 * len(names)
    for (month, name), row in found.items():
        values = np.array([r[1 + names.index(name)] for r in rows])
        dates = np.array([r[0] for r in rows])
        own = values[[d.replace(day=1) == month for d in dates]]
        assert row["rows"] == len(own)
        assert row["drift"] == pytest.approx(plain_drift(own, values[dates < DAY]), abs=0.01)
    assert found[DAY, "constant"]["drift"] == 0 and found[DAY, "apart"]["drift"] == 1
    with pytest.raises(EmptySideError):
        feature_drift(df, names, "2020-01-01")
    with pytest.raises(EmptySideError):
        feature_drift(df, names, "2030-01-01")


def test_drift_of_the_dataset(spark, medium):
    drift = market.feature_drift_job(spark, medium).collect()
    assert drift and all(0 <= r["drift"] <= 1 for r in drift)
    assert all(r["drift"] == 0 for r in drift if r["feature"] == "industryscore")


def test_pins_start_from_the_last_close_before(spark):
    at = lambda d, h: dt.datetime(2026, 1, d, h)
    pinned = spark.createDataFrame(
        [(1, "A", (at(3, 0), 1)), (2, "A", (at(3, 9), 2)), (3, "A", (at(1, 9), 3)), (4, "A", (at(9, 9), 4)), (5, "B", (at(3, 9), 5))],
        "session_id bigint, code string, pinned_at struct<t: timestamp, i: bigint>")
    day = lambda d: dt.date(2026, 1, d)
    bars = spark.createDataFrame([("A", day(1), 10.0), ("A", day(2), None), ("A", day(3), 20.0), ("A", day(5), 15.0)],
                                 "code string, date date, close double")
    found = {r["session_id"]: tuple(r)[3:] for r in watchlist.watchlist_performance(pinned, bars).collect()}
    first = (day(1), 10.0, day(5), 15.0, 0.5)
    assert found == {1: first, 2: first, 3: (None, None, day(5), 15.0, None), 4: (day(5), 15.0, day(5), 15.0, 0.0),
                     5: (None,) * 5}


def test_performance_of_every_pin(spark, medium):
    closes = {}
    for r in refresh.levelled_bars(spark, medium).where("close is not null").collect():
        closes.setdefault(r["code"], []).append((r["date"], r["close"]))
    rows = dashboard.watchlist_performance(spark, medium).collect()
    state = dashboard.watchlist_state(spark, medium).collect()
    assert sorted((r["session_id"], r["code"]) for r in rows) == sorted((r["session_id"], r["code"]) for r in state)
    for r in rows:
        own = sorted(closes.get(r["code"], []))
        before = [c for c in own if c[0] < r["pinned_at"].date()]
        assert (r["pin_date"], r["latest_date"]) == (before[-1][0] if before else None, own[-1][0] if own else None)
        if before:
            assert r["return_since"] == pytest.approx(own[-1][1] / before[-1][1] - 1)
