"""Forecast history, reconciliation and ledger summaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ledger as led
from tidemark.plans import ledger as plans
from tidemark.plans import market
from tidemark.schemas import HISTORY_COLUMNS

LOG = "forecast_id bigint, run_at timestamp, symbol string, today_close double, predicted_close double"
BARS = "code string, date date, close double"


def ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h)


def test_history_latest_run_wins_and_copies_count_once(spark):
    rows = [(1, ts(2026, 1, 1, 9), " 2330", 10.0, 11.0),
            (2, ts(2026, 1, 1, 15), "2330.TW", 10.0, 9.0),
            (2, ts(2026, 1, 1, 15), "2330.TW", 10.0, 9.0),
            (3, ts(2026, 1, 2), "8064.TWO", 0.0, 5.0),
            (4, ts(2026, 1, 3), "8064.TWO", 5.0, 5.0)]
    hist = {(r["symbol"], r["target_date"]): r for r in
            led.forecast_history(spark.createDataFrame(rows, LOG)).collect()}
    assert set(hist) == {("2330.TW", dt.date(2026, 1, 2)), ("8064.TWO", dt.date(2026, 1, 5))}
    assert hist[("2330.TW", dt.date(2026, 1, 2))]["predicted_close"] == 9.0
    # Friday's and Saturday's forecasts share Monday; Saturday's is later.
    monday = hist[("8064.TWO", dt.date(2026, 1, 5))]
    assert monday["prediction_date"] == dt.date(2026, 1, 3) and monday["predicted_direction"] == "UP"


def test_upserts(spark):
    schema = "symbol string, target_date date, v double"
    old = spark.createDataFrame([("a", dt.date(2026, 1, 2), 10.0), ("b", dt.date(2026, 1, 2), 1.0)], schema)
    new = spark.createDataFrame([("a", dt.date(2026, 1, 2), 11.0)], schema)
    assert sorted(tuple(r) for r in led.upsert_new_wins(old, new, led.KEY).collect()) == [
        ("a", dt.date(2026, 1, 2), 11.0), ("b", dt.date(2026, 1, 2), 1.0)]
    assert sorted(tuple(r) for r in led.upsert_keep_existing(old, new, led.KEY).collect()) == [
        ("a", dt.date(2026, 1, 2), 10.0), ("b", dt.date(2026, 1, 2), 1.0)]


def history_frame(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2026, 1, 1), td, s, tc, pc, 0.0, "UP" if pc >= tc else "DOWN") for s, td, tc, pc in rows],
        "prediction_date date, target_date date, symbol string, today_close double, "
        "predicted_close double, predicted_return double, predicted_direction string")


def test_exact_date_match_and_pending(spark):
    hist = history_frame(spark, [("2330.TW", dt.date(2026, 1, 2), 10.0, 11.0),
                                 ("8064.TWO", dt.date(2026, 1, 2), 10.0, 9.0),
                                 ("1101.TW", dt.date(2026, 1, 2), 10.0, 9.0)])
    bars = spark.createDataFrame([("2330", dt.date(2026, 1, 2), 10.0), ("8064", dt.date(2026, 1, 2), 0.0),
                                  ("1101", dt.date(2026, 1, 3), 9.0)], BARS)
    ev = {r["symbol"]: r for r in led.evaluate(hist, bars).collect()}
    assert set(ev) == {"2330.TW", "8064.TWO"}
    assert ev["2330.TW"]["actual_direction"] == "UP" and ev["2330.TW"]["direction_correct"] == 1
    assert ev["8064.TWO"]["pct_error"] is None and ev["8064.TWO"]["abs_error"] == 9.0
    pending = led.pending_forecasts(hist, led.evaluate(hist, bars)).collect()
    assert [r["symbol"] for r in pending] == ["1101.TW"]


def test_reconcile_never_revises_and_rerun_is_stable(spark):
    hist = history_frame(spark, [("2330.TW", dt.date(2026, 1, 2), 10.0, 11.0)])
    bars1 = spark.createDataFrame([("2330", dt.date(2026, 1, 2), 10.5)], BARS)
    bars2 = spark.createDataFrame([("2330", dt.date(2026, 1, 2), 99.0)], BARS)
    first = led.reconcile(hist, bars1)
    again = led.reconcile(hist, bars2, first)
    assert [r["actual_close"] for r in again.collect()] == [10.5]
    assert again.count() == led.reconcile(hist, bars1, again).count() == 1


def test_accuracy_summary_windows(spark):
    newest = dt.date(2026, 3, 31)
    rows = [(newest - dt.timedelta(days=d), f"s{d}", c) for d, c in [(0, 1), (7, 1), (8, 0), (30, 0), (31, 1)]]
    ev = spark.createDataFrame([(td, s, c, 1.0, 0.1) for td, s, c in rows],
                               "target_date date, symbol string, direction_correct int, "
                               "abs_error double, pct_error double")
    s = led.accuracy_summary(ev).first()
    assert s["count"] == 5 and s["mape"] == pytest.approx(10.0)
    assert s["last_7_acc"] == 100.0
    assert s["last_30_acc"] == pytest.approx(50.0)
    empty = led.accuracy_summary(ev.where(F.lit(False))).first()
    assert empty["count"] == 0 and empty["mae"] is None


def test_latest_evaluation_ties_to_smallest_symbol(spark):
    ev = spark.createDataFrame([(dt.date(2026, 1, 2), "8064.TWO"), (dt.date(2026, 1, 2), "8064"),
                                (dt.date(2026, 1, 1), "8064.TW")], "target_date date, symbol string")
    full = ev.select(*[F.lit(None).cast(t).alias(c) if c not in ("target_date", "symbol") else F.col(c)
                       for c, t in [("prediction_date", "date"), ("target_date", "date"),
                                    ("actual_date", "date"), ("symbol", "string"),
                                    ("today_close", "double"), ("predicted_close", "double"),
                                    ("actual_close", "double"), ("predicted_direction", "string"),
                                    ("actual_direction", "string"), ("direction_correct", "int"),
                                    ("abs_error", "double"), ("pct_error", "double")]])
    got = led.latest_evaluation(full).collect()
    assert [(r["code"], r["symbol"]) for r in got] == [("8064", "8064")]


def test_pct_error_quantiles_rank_rule(spark, medium):
    ev = plans.evaluation(spark, medium)
    values = sorted(r[0] for r in ev.where(F.col("pct_error").isNotNull()).select("pct_error").collect())
    n = len(values)
    for row in plans.pct_error_quantiles(spark, medium).collect():
        q, v = row["q"], row["value"]
        assert sum(x <= v for x in values) >= (q - 0.01) * n
        assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ledger_replay_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    replay = {r["day"]: r for r in plans.ledger_replay(spark, tables).collect()}
    log = [r for r in led.log_forecasts(spark.read.parquet(f"{tables}/forecast_log.parquet")).collect()]
    hist_rows = plans.forecast_history(spark, tables).collect()
    hist = {(r["symbol"], r["target_date"]) for r in hist_rows}
    ev = {(r["symbol"], r["target_date"]): r["direction_correct"]
          for r in plans.evaluation(spark, tables).collect()}
    bars = {(r["code"], r["date"]): r for r in market.bars_with_source(spark, tables).collect()}
    first = {}
    for r in log:
        k = (r["symbol"], r["target_date"])
        first[k] = min(first.get(k, r["prediction_date"]), r["prediction_date"])
    days = sorted(replay)
    assert days[0] == min(r["prediction_date"] for r in hist_rows)
    assert days[-1] == max(r["target_date"] for r in hist_rows)
    assert len(days) == (days[-1] - days[0]).days + 1
    for d in days[:: max(1, len(days) // 40)]:
        recorded = {k for k in hist if first[k] <= d}
        evaluated = []
        for k in recorded:
            if k not in ev:
                continue
            b = bars[(k[0].split(".")[0], k[1])]
            if b["source"] == "stored" or b["fetched_at"].date() <= d:
                evaluated.append(ev[k])
        row = replay[d]
        assert row["recorded"] == len(recorded)
        assert row["evaluated"] == len(evaluated)
        assert row["pending"] == len(recorded) - len(evaluated)
        if evaluated:
            assert row["direction_acc"] == pytest.approx(100 * sum(evaluated) / len(evaluated))
        else:
            assert row["direction_acc"] is None


def test_history_columns(spark, small):
    assert plans.forecast_history(spark, small).columns == HISTORY_COLUMNS


def test_record_and_evaluation_jobs_upsert_and_rerun(spark, small, scratch):
    first = plans.forecast_record_job(spark, small, f"{scratch}/h1")
    again = plans.forecast_record_job(spark, small, f"{scratch}/h2", history=f"{scratch}/h1")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    with pytest.raises(ValueError):
        plans.forecast_record_job(spark, small, f"{scratch}/h1", history=f"{scratch}/h1")
    ev1 = plans.forecast_evaluation_job(spark, small, f"{scratch}/e1")
    ev2 = plans.forecast_evaluation_job(spark, small, f"{scratch}/e2", ledger=f"{scratch}/e1")
    assert sorted(map(tuple, ev2.collect())) == sorted(map(tuple, ev1.collect()))


def test_price_refresh_rerun_writes_the_same_table(spark, small, scratch):
    a = sorted(map(tuple, market.price_refresh_job(spark, small, f"{scratch}/bars").collect()))
    b = sorted(map(tuple, market.price_refresh_job(spark, small, f"{scratch}/bars").collect()))
    assert a == b
    codes = {r["code"] for r in spark.read.parquet(f"{scratch}/bars").select("code").distinct().collect()}
    assert len(codes) > 0
