"""Exchange sessions, incremental merges, overtaken downloads, daily cycles and signal results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tidemark.operators import backtest, bars, sessions
from tidemark.operators.ledger import KEY
from tidemark.plans import ledger, market
from tidemark.plans.common import load, write_table
from tidemark.schemas import BAR_COLUMNS


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_session_gaps_against_day_by_day_search(spark, request, which):
    tables = request.getfixturevalue(which)
    markets = {r["code"]: r["market"] for r in market.universe(spark, tables).collect()}
    dates = {}
    for code, date in rows(market.bars(spark, tables).select("code", "date")):
        if code in markets:
            dates.setdefault(code, set()).add(date)
    closed = set(rows(load(spark, tables, "exchange_holidays").select("market", "date")))
    latest = max(max(d) for d in dates.values())
    expected = []
    for code, have in dates.items():
        day, stretch = min(have), []
        while day <= latest + dt.timedelta(1):
            is_open = day.weekday() < 5 and (markets[code], day) not in closed
            if stretch and (day > latest or is_open and day in have):
                expected.append((code, markets[code], stretch[0], stretch[-1], len(stretch), max(have) < stretch[-1]))
                stretch = []
            elif is_open and day not in have and day <= latest:
                stretch.append(day)
            day += dt.timedelta(1)
    assert expected
    assert same_rows(rows(market.session_gaps(spark, tables)), expected) is None


def test_gap_after_a_first_bar_on_a_closed_day(spark):
    """2026-01-03 is a Saturday, Tuesday the 6th a holiday."""
    day = lambda d: dt.date(2026, 1, d)
    universe = spark.createDataFrame([("1111", "TWSE"), ("2222", "TPEX")], "code string, market string")
    table = spark.createDataFrame([("1111", day(3)), ("1111", day(8)), ("2222", day(5)), ("2222", day(10))],
                                  "code string, date date")
    holidays = spark.createDataFrame([("TWSE", day(6))] * 2, "market string, date date")
    assert sorted(rows(sessions.session_gaps(universe, table, holidays))) == [
        ("1111", "TWSE", day(5), day(7), 2, False), ("1111", "TWSE", day(9), day(9), 1, True),
        ("2222", "TPEX", day(6), day(9), 4, False)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_increments_in_any_order_give_the_full_merge(spark, request, which):
    tables = request.getfixturevalue(which)
    stored, downloads = load(spark, tables, "stored_bars"), load(spark, tables, "bar_downloads")
    part = lambda i: downloads.where(F.pmod(F.hash("run_id"), F.lit(3)) == i)
    table = bars.merge_first_seen(stored, part(0))
    for i in (2, 1, 2):
        table = bars.apply_increment(table, bars.increment(table, part(i))).checkpoint()
    assert same_rows(rows(table.select(*BAR_COLUMNS)), rows(market.bars(spark, tables))) is None


def test_previous_run_follows_days_and_times(spark):
    at = lambda d, h: dt.datetime(2026, 1, d, h)
    runs = spark.createDataFrame([(5, "A", at(2, 9)), (3, "A", at(2, 12)), (9, "A", at(2, 12)), (1, "A", at(7, 1)),
                                  (2, "B", at(3, 1))], "run_id bigint, ticker string, fetched_at timestamp")
    found = {r["run_id"]: r["previous_run_id"] for r in bars.with_previous_run(runs).collect()}
    assert found == {5: None, 3: 5, 9: 3, 1: 9, 2: None}


def test_a_day_repeated_within_a_run_counts_once(spark):
    day, at = lambda d: dt.date(2026, 1, d), lambda d: dt.datetime(2026, 1, d)
    data = [(run, at(8 + run), "A", day(d), close) for run, close in ((1, 10.0), (2, 9.0)) for d in (5, 5, 6)]
    downloads = spark.createDataFrame(data, "run_id bigint, fetched_at timestamp, ticker string, date date, "
                                            "close double")
    [event] = bars.restatements(downloads).collect()
    assert (event["run_id"], event["previous_run_id"], event["overlap_days"]) == (2, 1, 2)
    assert event["median_ratio"] == pytest.approx(0.9)


def test_a_cycle_keeps_history_and_a_second_run_changes_nothing(spark, medium, scratch):
    table = market.checkpointed_bars(spark, medium)
    write_table(ledger.forecast_history(spark, medium), f"{scratch}/history")
    write_table(ledger.evaluation(spark, medium, table), f"{scratch}/evaluation")
    predictions = spark.createDataFrame([("2330.TW", 10.0, 11.0)], "ticker string, close double, pred_price double")
    cycle = lambda state, out: ledger.daily_cycle(spark, predictions, table, "2026-12-31", state[0], state[1],
                                                  f"{scratch}/{out}")
    first = cycle((f"{scratch}/history", f"{scratch}/evaluation"), "a")
    before = spark.read.parquet(f"{scratch}/history")
    assert before.join(first, KEY, "left_anti").isEmpty()
    assert first.where("symbol = '2330.TW' and target_date = '2027-01-01'").count() == 1
    assert first.where("evaluated").count() >= spark.read.parquet(f"{scratch}/evaluation").count()
    again = cycle((f"{scratch}/a/forecast_history", f"{scratch}/a/evaluation"), "b")
    assert same_rows(rows(again), rows(first)) is None
    fresh = cycle((f"{scratch}/none", f"{scratch}/none"), "c")
    assert fresh.count() == 1


def test_an_empty_saved_universe_is_built_again(spark, small, scratch):
    built = market.universe(spark, small)
    write_table(built.limit(0), f"{scratch}/empty")
    write_table(built.limit(1), f"{scratch}/saved")
    assert market.saved_or_built_universe(spark, small, f"{scratch}/empty").count() == built.count()
    assert market.saved_or_built_universe(spark, small, f"{scratch}/saved").count() == 1


def test_signal_outcomes(spark):
    day = lambda d: dt.date(2026, 1, d)
    signals = spark.createDataFrame(
        [("A", day(5), "BUY", 0.03), ("B", day(5), "WATCH", 0.01), ("A", day(6), "BUY", 0.05), ("B", day(6), "BUY", 0.1)],
        "code string, date date, signal string, pred_return double")
    forward = spark.createDataFrame([("A", day(5), 0.04), ("B", day(5), 0.0), ("A", day(6), -0.02), ("B", day(6), None)],
                                    "code string, date date, fwd_return double")
    out = {r["signal"]: r.asDict() for r in backtest.signal_outcomes(signals, forward).collect()}
    assert out["BUY"]["observations"] == 2 and out["BUY"]["securities"] == 1
    assert out["BUY"]["mean_excess"] == pytest.approx(0.01) and out["BUY"]["win_rate"] == 0.5
    assert out["WATCH"]["mean_excess"] == pytest.approx(-0.02) and out["WATCH"]["win_rate"] == 0
