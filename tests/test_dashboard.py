"""Values of the dashboard's tables on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import bars as bar_ops
from tidemark.operators import dataset, ledger, scan, universe, watchlist
from tidemark.operators.detail import security_detail
from tidemark.plans import dashboard, market
from tidemark.sources.tables import SCHEMAS

D0 = dt.date(2024, 1, 1)
LATEST = "code string, direction_correct int, abs_error double"


def day(i):
    return D0 + dt.timedelta(days=i)


def test_watchlist_cards(spark):
    state = spark.createDataFrame([(1, "1001", 1), (1, "1002", 2), (2, "1001", 1)],
                                  "session_id bigint, code string, position int")
    listed = spark.createDataFrame([("1001", "A", "Steel"), ("1002", "B", None)],
                                   "code string, name string, industry string")
    preds = spark.createDataFrame([("1001", 0.6, 0.02, "BUY"), ("9999", 0.9, 0.1, "BUY")],
                                  "code string, prob_up double, pred_return double, signal string")
    weights = spark.createDataFrame([("Steel", 1.5), ("steel", 9.0)], "industry string, weight double")
    latest = spark.createDataFrame([("1002", 1, 0.25)], LATEST)
    rows = watchlist.watchlist_snapshot(state, listed, preds, weights, latest).collect()
    steel = ("A", "Steel", 0.6, 0.02, "BUY", 1.5, pytest.approx(0.9), None, None)
    assert sorted(map(tuple, rows)) == [
        (1, "1001", 1, *steel), (1, "1002", 2, "B", None, None, None, None, 1.0, None, 1, 0.25),
        (2, "1001", 1, *steel)]


def test_security_detail_follows_the_chosen_source(spark):
    """1001 has enough stored bars, 1002 only a download, 1003 nothing."""
    close = lambda i, base: base + i + 3.0 * (i % 2)
    stored = spark.createDataFrame(
        [("1001", str(day(i)), None, None, None, close(i, 100), 1000 + i % 7) for i in range(90)]
        + [("1001", "2024-02-31", None, None, None, 1.0, 1)], SCHEMAS["stored_bars"])
    run = lambda number, ticker, base: [
        (number, dt.datetime(2024, 6, number), ticker, day(i), None, None, None, close(i, base), 1000 + i % 7)
        for i in range(90)]
    downloads = spark.createDataFrame(
        run(1, "1002.TW", 700) + run(2, " 1002.TW", 200) + run(3, "1001.TW", 900), SCHEMAS["bar_downloads"])
    listed = spark.createDataFrame([("1001", "1001.TW"), ("1002", "1002.TW"), ("1003", "1003.TWO")],
                                   "code string, ticker string")
    preds = spark.createDataFrame([("1001", 0.6, 0.05), ("1003", 0.6, 0.05)],
                                  "code string, prob_up double, pred_return double")
    latest_run = bar_ops.latest_run_bars(listed, downloads)
    choice = bar_ops.best_price_source(listed, stored, latest_run)
    got = {r["code"]: r for r in security_detail(
        listed, choice, stored, latest_run, preds, spark.createDataFrame([("1001", 0, 2.5)], LATEST)).collect()}
    for code, source, base in (("1001", "stored", 100), ("1002", "fresh", 200)):
        row, closes = got[code], [close(i, base) for i in range(90)]
        assert (row["source"], row["date"], row["close"]) == (source, day(89), closes[-1])
        assert row["ma20"] == pytest.approx(sum(closes[-20:]) / 20)
        assert row["ma60"] == pytest.approx(sum(closes[-60:]) / 60)
        assert row["rsi14"] == pytest.approx(200 / 3)  # gains of 4 and losses of 2 take turns
    assert (got["1001"]["signal"], got["1001"]["last_abs_error"]) == ("STRONG BUY", 2.5)
    assert (got["1002"]["signal"], got["1002"]["prob_up"]) == ("NO DATA", None)
    # Without bars, no comparison with an average holds.
    assert (got["1003"]["source"], got["1003"]["date"], got["1003"]["signal"]) == ("none", None, "NO BUY")


def test_one_security_newest_forecast_first(spark):
    rows = [(day(0), day(i), s, 10.0, 11.0, 0.1, "UP")
            for i, s in ((1, "1001.TW"), (3, "1001.TW"), (2, "1001.TWO"), (9, "1002.TW"))]
    history = spark.createDataFrame(rows, "prediction_date date, target_date date, symbol string, "
                                          "today_close double, predicted_close double, "
                                          "predicted_return double, predicted_direction string")
    got = ledger.security_forecasts(history, "1001").orderBy("position").collect()
    assert [(r["position"], r["target_date"]) for r in got] == [(1, day(3)), (2, day(2)), (3, day(1))]
    assert ledger.most_forecast_code(history) == "1001"


def test_universe_head_is_in_listing_order(spark):
    listed = spark.createDataFrame([("9", 1), ("1", 3), ("5", 2)], "code string, ordinal int")
    assert {r["code"] for r in universe.universe_head(listed, 2).collect()} == {"9", "5"}
    assert universe.universe_head(listed, 50).count() == 3


def test_split_at_a_date(spark):
    clean = spark.createDataFrame([("a", day(i)) for i in range(3)], "code string, date date")
    got = {r["date"]: r["split"] for r in dataset.split_by_date(clean, str(day(1))).collect()}
    assert got == {day(0): "train", day(1): "test", day(2): "test"}


def test_report_texts(spark):
    top = spark.createDataFrame(
        [(1, "1001", "A", "Steel", "BUY", 0.61234, -0.005, 10.0, 9.95),
         (2, "1002", "B", "Steel", "WATCH", None, None, 1234.5, None)],
        "rank int, code string, name string, industry string, signal string, prob_up double, pred_return double, "
        "close double, pred_price double")
    assert [tuple(r) for r in scan.report_projection(top).orderBy("rank").collect()] == [
        (1, "1001 - A (Steel)", "BUY", "61.23%", "-0.50%", "10.00", "9.95"),
        (2, "1002 - B (Steel)", "WATCH", "N/A", "N/A", "1234.50", "N/A")]


def test_dashboard_tables(spark, medium, scratch):
    """The job's folders hold the tables it names, for a scan saved before."""
    rows = market.scan_rows(spark, medium).withColumn("prob_up", F.lit(0.5)).withColumn("raw_pred_return", F.lit(0.02))
    scan.daily_predictions(rows).write.parquet(f"{scratch}/predictions")
    cards = dashboard.dashboard_job(spark, medium, f"{scratch}/out", f"{scratch}/predictions")
    written = lambda name: spark.read.parquet(f"{scratch}/out/{name}")
    assert cards.count() == written("cards").count() == dashboard.watchlist_state(spark, medium).count() > 0
    assert cards.where("weighted_score <> 0.5 * weight").count() == 0
    assert written("detail").count() == market.universe(spark, medium).count()
    assert written("accuracy").first()["count"] == written("ledger").count() > 0
    weights = {r["industry"]: r["weight"] for r in spark.read.parquet(f"{medium}/industry_weights.parquet").collect()}
    industries = written("industries").orderBy("position").collect()
    assert [r["industry"] for r in industries] == sorted({r["industry"] for r in industries})
    assert all(r["weight"] == weights.get(r["industry"], 1.0) for r in industries)
