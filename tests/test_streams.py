"""Streams against the batch plans, with shuffled arrival and restarts."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from tidemark.plans import dashboard, ledger, market, streams
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import forecast_evaluation
from tidemark.streaming import watchlist as wl_stream
from tidemark.operators.watchlist import watchlist_state


def split_table(src_dir: str, name: str, dst_dir: str, parts: int, seed: int,
                order_by: str | None = None) -> list[str]:
    """Write ``name`` as ``parts`` files in shuffled row order (or, with
    ``order_by``, in that column's order); return their paths, not yet
    placed in the stream folder."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    idx = list(range(table.num_rows))
    if order_by:
        col = table.column(order_by).to_pylist()
        idx.sort(key=lambda i: col[i])
        size = -(-len(idx) // parts)
        chunks = [idx[i:i + size] for i in range(0, len(idx), size)]
    else:
        random.Random(seed).shuffle(idx)
        chunks = [idx[i::parts] for i in range(parts)]
    staging = f"{dst_dir}/staging-{name}"
    os.makedirs(staging, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{staging}/part-{i:03d}.parquet"
        pq.write_table(table.take(sorted(chunk)), path)
        paths.append(path)
    return paths


def stage_inputs(src_dir, dst_dir, static=("stored_bars", "listing_pages", "industry_weights")):
    for name in static:
        pq.write_table(pq.read_table(f"{src_dir}/{name}.parquet"), f"{dst_dir}/{name}.parquet")


def release(paths, dst_dir, name):
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, f"{folder}/{os.path.basename(p)}")


def same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_price_stream_equals_batch_after_restart(spark, request, scratch, which):
    src = request.getfixturevalue(which)
    stage_inputs(src, scratch)
    files = split_table(src, "bar_downloads", scratch, 6, seed=3)
    root = f"{scratch}/run"
    release(files[:2], scratch, "bar_downloads")
    streams.price_refresh_stream(spark, scratch, root, max_files_per_trigger=1)
    release(files[2:], scratch, "bar_downloads")
    got = streams.price_refresh_stream(spark, scratch, root, max_files_per_trigger=2)
    assert same(got, market.bars(spark, src))
    # Running again with nothing new changes nothing.
    assert same(streams.price_refresh_stream(spark, scratch, root), got)


def test_forecast_history_stream_equals_batch(spark, scratch, odd):
    files = split_table(odd, "forecast_log", scratch, 5, seed=5)
    release(files[:3], scratch, "forecast_log")
    root = f"{scratch}/run"
    streams.forecast_history_stream(spark, scratch, root, max_files_per_trigger=1)
    release(files[3:], scratch, "forecast_log")
    # A file delivered again: every forecast in it arrives a second time.
    folder = f"{scratch}/forecast_log.parquet"
    os.link(files[0], f"{folder}/again-{os.path.basename(files[0])}")
    got = streams.forecast_history_stream(spark, scratch, root, max_files_per_trigger=1)
    assert same(got, ledger.forecast_history(spark, odd))


def replay_watchlists(events, listed):
    """Apply pin events one by one, per session, in (time, id) order."""
    seen, pinned = set(), {}
    for e in sorted(events, key=lambda e: (e["event_time"], e["event_id"])):
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        lst = pinned.setdefault(e["session_id"], [])
        if e["action"] == "add" and e["code"] in listed and e["code"] not in lst:
            lst.append(e["code"])
        elif e["action"] == "remove" and e["code"] in lst:
            lst.remove(e["code"])
    return sorted((s, c, i + 1) for s, lst in pinned.items() for i, c in enumerate(lst))


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_watchlist_matches_sequential_replay(spark, request, which):
    tables = request.getfixturevalue(which)
    universe = market.universe(spark, tables)
    listed = {r["code"] for r in universe.collect()}
    events = spark.read.parquet(f"{tables}/pin_events.parquet").collect()
    got = sorted(tuple(r) for r in dashboard.watchlist_state(spark, tables).collect())
    assert got == replay_watchlists(events, listed)


def test_watchlist_hand_built(spark):
    import datetime as dt
    t = [dt.datetime(2026, 1, 1, 10, m) for m in range(10)]
    # Made-up session activity: a repeated add, an unpin of something not
    # pinned, a re-pin after unpinning, an unlisted code and a duplicate event.
    rows = [(1, 7, t[0], "add", "1001"), (2, 7, t[1], "add", "1002"), (3, 7, t[2], "add", "1001"),
            (4, 7, t[3], "remove", "1003"), (5, 7, t[4], "remove", "1001"), (6, 7, t[5], "add", "9999"),
            (7, 7, t[6], "add", "1001"), (7, 7, t[6], "add", "1001"), (8, 7, t[7], "pin", "1003"),
            (9, 8, t[0], "add", "1003"), (10, 8, t[1], "remove", "1003")]
    events = spark.createDataFrame(rows, "event_id bigint, session_id bigint, event_time timestamp, "
                                         "action string, code string")
    universe = spark.createDataFrame([("1001",), ("1002",), ("1003",)], "code string")
    got = sorted(tuple(r) for r in watchlist_state(events, universe).collect())
    assert got == [(7, "1001", 2), (7, "1002", 1)]


def test_watchlist_stream_with_late_events(spark, scratch, medium):
    stage_inputs(medium, scratch)
    files = split_table(medium, "pin_events", scratch, 4, seed=11)
    root = f"{scratch}/run"
    release(files[:2], scratch, "pin_events")
    streams.watchlist_state_stream(spark, scratch, root, max_files_per_trigger=1)
    release(files[2:], scratch, "pin_events")
    got = streams.watchlist_state_stream(spark, scratch, root, max_files_per_trigger=1)
    assert same(got, dashboard.watchlist_state(spark, medium))


def test_watchlist_state_helpers():
    state = wl_stream.apply_events({}, {"action": ["add", "remove"], "t": [1, 3], "event_id": [1, 3]})
    assert wl_stream.pinned_at(state) is None
    # Adds arriving out of order after the remove; the earliest one pins.
    state = wl_stream.apply_events(state, {"action": ["add", "add", "add"], "t": [5, 4, 4],
                                           "event_id": [5, 4, 4]})
    assert wl_stream.pinned_at(state) == [4, 4] and len(state["a"]) == 2
    # A late remove between the two adds: the later add now pins.
    state = wl_stream.apply_events(state, {"action": ["remove"], "t": [4], "event_id": [9]})
    assert wl_stream.pinned_at(state) == [5, 5]


@pytest.mark.parametrize("in_fetch_order", [True, False])
def test_evaluation_stream(spark, scratch, medium, in_fetch_order):
    stage_inputs(medium, scratch)
    bars_files = split_table(medium, "bar_downloads", scratch, 3, seed=1,
                             order_by="fetched_at" if in_fetch_order else None)
    log_files = split_table(medium, "forecast_log", scratch, 3, seed=2)
    release(log_files[:2], scratch, "forecast_log")
    release(bars_files[:1], scratch, "bar_downloads")
    # Files in random order mix all two years, so nothing may expire before the end.
    run = lambda: streams.forecast_evaluation_stream(spark, scratch, f"{scratch}/run", 1,
                                                     keep_days=400 if in_fetch_order else 1000)
    run()
    release(log_files[2:], scratch, "forecast_log")
    release(bars_files[1:], scratch, "bar_downloads")
    got = run()
    batch = ledger.evaluation(spark, medium)
    keys = ["symbol", "target_date"]
    assert same(got.select(*keys), batch.select(*keys))
    if in_fetch_order:
        # Bars arrive as they were fetched, so each evaluation saw the final
        # first-seen close; out of order, an early evaluation is kept as made.
        assert same(got, batch)


def test_settling_keeps_the_first_bar_and_never_revises():
    settle = forecast_evaluation.settle
    state, settled = settle({}, [[20, 1, 0, 5.0], None], [])
    assert settled == [] and state["bar"] == [20, 1, 0, 5.0]
    state, settled = settle(state, [[10, 2, 1, None]], [["A", 3, 1, 100, 4.0, 6.0]])
    assert settled == []  # the first bar seen has no close
    state, settled = settle(state, [], [["A", 5, 0, 101, 4.5, 6.5], ["A", 4, 9, 100, 4.0, 6.0], ["B", 1, 1, 99, 1.0, 2.0]])
    assert settled == []
    state, settled = settle(state, [[5, 3, 0, 7.0]], [])
    assert settled == [["A", 101, 4.5, 6.5, 7.0], ["B", 99, 1.0, 2.0, 7.0]]
    assert settle(state, [[1, 1, 0, 9.0]], [["A", 9, 9, 102, 1.0, 1.0]])[1] == []


def test_old_months_leave_the_state(spark, scratch):
    """Made-up downloads and forecasts, one file of each a month apart."""
    def write(name, row, schema):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    stored = "code string, date string, open double, high double, low double, close double, volume bigint"
    spark.createDataFrame([], stored).write.parquet(f"{scratch}/stored_bars.parquet")
    for month in (1, 2, 3, 4):
        at = dt.datetime(2026, month, 2, 12)
        write("bar_downloads", (month, at, "1111.TW", at.date(), *[10.0] * 4, 5), SCHEMAS["bar_downloads"])
        write("forecast_log", (month, at, "2222.TW", 1.0, 2.0), SCHEMAS["forecast_log"])
        streams.forecast_evaluation_stream(spark, scratch, f"{scratch}/run", keep_days=10)
    state = spark.read.format("statestore").load(f"{scratch}/run/checkpoint")
    months = {r["month"] for r in state.select("key.month").distinct().collect()}
    assert months == {(dt.date(2026, m, 1) - dt.date(1970, 1, 1)).days for m in (3, 4)}
