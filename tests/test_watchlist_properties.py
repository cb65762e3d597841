"""Watchlist rebuild against a sequential replay on generated pin events."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.watchlist import watchlist_state
from tidemark.sources.tables import SCHEMAS
from tests.test_streams import replay_watchlists

T0 = dt.datetime(2026, 3, 1, 10)
events = st.lists(st.tuples(
    st.integers(1, 40),                                  # event id (repeats are copies)
    st.sampled_from([7, 8]),                             # session
    st.integers(0, 5),                                   # minute: ties are common
    st.sampled_from(["add", "add", "remove", "pin"]),
    st.sampled_from(["1001", "1002", "1003", "9999"])), max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_watchlists_match_replay(spark, raw):
    # Copies share every field: keep the first spelling of each event id.
    first = {}
    for e in raw:
        first.setdefault(e[0], e)
    rows = [first[e[0]] for e in raw]
    df = spark.createDataFrame([(i, s, T0 + dt.timedelta(minutes=m), a, c) for i, s, m, a, c in rows],
                               SCHEMAS["pin_events"])
    universe = spark.createDataFrame([("1001",), ("1002",), ("1003",)], "code string")
    got = sorted(tuple(r) for r in watchlist_state(df, universe).collect())
    dicts = [{"event_id": i, "session_id": s, "event_time": T0 + dt.timedelta(minutes=m), "action": a, "code": c}
             for i, s, m, a, c in rows]
    assert got == replay_watchlists(dicts, {"1001", "1002", "1003"})
