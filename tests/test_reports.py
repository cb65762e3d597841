"""Dataset split, scan ranking, backtest and holdout reports on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import backtest as bt
from tidemark.operators import dataset as ds
from tidemark.operators import holdout as ho
from tidemark.operators import scan
from tidemark.operators.ranking import global_positions

D0 = dt.date(2024, 3, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_split_by_position_eleven_rows(spark):
    rows = [("a", 1, day(i)) for i in range(6)] + [("b", 2, day(i)) for i in range(5)]
    clean = spark.createDataFrame(rows, "code string, ordinal bigint, date date")
    split = ds.split_by_position(clean).orderBy("position").collect()
    assert [r["position"] for r in split] == list(range(1, 12))
    assert [r["split"] for r in split] == ["train"] * 8 + ["test"] * 3
    assert [r["code"] for r in split[:6]] == ["a"] * 6


def test_split_fails_on_empty_side(spark):
    clean = spark.createDataFrame([("a", 1, day(0))], "code string, ordinal bigint, date date")
    with pytest.raises(Exception, match="side empty"):
        ds.split_by_position(clean).collect()
    with pytest.raises(Exception, match="side empty"):
        ds.split_by_date(clean, "2000-01-01").collect()
    for rows in (clean, clean.where("false")):
        with pytest.raises(Exception, match="side empty"):
            ds.split_by_position(rows).count()
        with pytest.raises(Exception, match="side empty"):
            ds.split_by_date(rows, "2000-01-01").count()


def test_active_features_resolution():
    cols = ["close", "target", "target_return", "ma5", "ma20", "rsi14", "return", "vol_change", "extra"]
    active, missing = ds.resolve_active_features(cols)
    assert active == ["ma5", "ma20", "rsi14", "return", "vol_change"]
    assert "ma60" in missing and "extra" not in missing
    with pytest.raises(ds.FeatureResolutionError):
        ds.resolve_active_features(cols[:-2])
    with pytest.raises(ds.FeatureResolutionError):
        ds.resolve_active_features([c for c in cols if c != "target"])


def test_global_positions_match_sort(spark):
    rows = [(d, s) for d in range(5) for s in ("b", "a", "c")[: (d % 3) + 1]]
    df = spark.createDataFrame(rows, "d int, s string")
    got = global_positions(df, "d", F.col("d").desc(), [F.col("s")]).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r["d"], r["s"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))


def test_forward_returns_skip_dropped_rows(spark):
    rows = [("a", day(0), 10.0), ("a", day(3), 11.0), ("a", day(4), 0.0), ("a", day(5), 5.0)]
    df = spark.createDataFrame(rows, "code string, date date, close double")
    got = ds.forward_returns(df).orderBy("date").collect()
    assert [(r["next_date"], r["fwd_return"]) for r in got] == [
        (day(3), pytest.approx(0.1)), (day(4), -1.0), (day(5), None)]


def test_cumulative_return_compounds(spark):
    top = spark.createDataFrame([(day(0), 1, "a", 0.9, 0.1), (day(1), 1, "a", 0.9, -0.1)],
                                "date date, rank int, code string, prob_up double, fwd_return double")
    daily = bt.backtest_daily(top).orderBy("date").collect()
    assert [r["cumulative_return"] for r in daily] == [pytest.approx(0.1), pytest.approx(-0.01)]
    summary = bt.backtest_summary(bt.backtest_daily(top)).first()
    assert summary["days"] == 2 and summary["total_return"] == pytest.approx(-0.01)
    assert summary["avg_win_rate"] == pytest.approx(0.5)


def test_daily_top_n_ties_by_code(spark):
    rows = [("b", day(0), 0.7, 0.01), ("a", day(0), 0.7, 0.02), ("c", day(0), 0.9, None),
            ("d", day(0), 0.1, -0.01)]
    df = spark.createDataFrame(rows, "code string, date date, prob_up double, fwd_return double")
    got = bt.daily_top_n(df, 2).orderBy("rank").collect()
    assert [(r["rank"], r["code"]) for r in got] == [(1, "a"), (2, "b")]


def test_backtest_tail_positions(spark):
    daily = spark.createDataFrame([(day(i), 1, 0.0, 0.0, 0.0) for i in range(12)],
                                  "date date, selected_count bigint, average_return double, "
                                  "win_rate double, cumulative_return double")
    tail = bt.backtest_tail(daily, 10).orderBy("position").collect()
    assert [(r["position"], r["date"]) for r in tail] == [(i + 1, day(i + 2)) for i in range(10)]


def holdout_rows(spark, rows):
    return spark.createDataFrame(rows, "p double, r double, close double, ma20 double, ma60 double, "
                                       "target int, prob_up double")


def test_threshold_sweep_edges(spark):
    rows = [(0.02, 0.05, 10.0, 9.0, 8.0, 1, 0.6),   # exactly on 0.02: not a trade there
            (0.03, -0.01, 10.0, 11.0, 8.0, 0, 0.4),  # no uptrend
            (0.012, 0.02, 10.0, 9.0, 8.0, 1, 0.7)]
    sweep = {(r["threshold"], r["trend_filter"]): r for r in ho.threshold_sweep(holdout_rows(spark, rows)).collect()}
    assert len(sweep) == 14
    assert sweep[(0.01, False)]["trades"] == 3
    assert sweep[(0.02, False)]["trades"] == 1
    assert sweep[(0.02, True)]["trades"] == 0 and sweep[(0.02, True)]["win_rate"] is None
    assert sweep[(0.05, False)]["trades"] == 0 and sweep[(0.05, False)]["total_return"] is None
    cell = sweep[(0.01, True)]
    assert cell["trades"] == 2
    assert cell["total_return"] == pytest.approx(0.07)
    assert cell["net_total_return"] == pytest.approx(0.07 - 2 * 0.0015)
    assert cell["win_rate"] == 1.0
    counts = [sweep[(t, False)]["trades"] for t in sorted(t for t, f in sweep if not f)]
    assert counts == sorted(counts, reverse=True)


def test_strategy_summary_three_rules(spark):
    rows = [(0.01, 0.02, 10.0, 9.0, 8.0, 1, 0.6), (-0.01, 0.01, 10.0, 9.0, 8.0, 1, 0.4)]
    got = {r["strategy"]: r for r in ho.strategy_summary(holdout_rows(spark, rows)).collect()}
    assert set(got) == {"return_gt_0", "return_gt_2pct", "return_gt_2pct_trend"}
    assert got["return_gt_0"]["trades"] == 1 and got["return_gt_0"]["avg_return"] == 0.02
    assert got["return_gt_2pct_trend"]["trend_filter"] is True


def test_classifier_precision_zero_without_positives(spark):
    rows = [(0.0, 0.0, 1.0, 1.0, 1.0, 1, 0.2), (0.0, 0.0, 1.0, 1.0, 1.0, 0, 0.5)]
    m = ho.classifier_metrics(holdout_rows(spark, rows)).first()
    assert m["precision"] == 0.0 and m["accuracy"] == 0.5 and m["test_rows"] == 2


def test_price_and_regression_metrics(spark):
    rows = [(0.01, 0.03, 100.0, 1.0, 1.0, 1, 0.5), (-0.02, 0.0, 50.0, 1.0, 1.0, 0, 0.5)]
    m = ho.holdout_price_metrics(holdout_rows(spark, rows)).first()
    assert m["return_mae"] == pytest.approx(0.02)
    assert m["price_mae"] == pytest.approx((2.0 + 1.0) / 2)
    assert m["direction_accuracy"] == 1.0
    r = ho.regression_metrics(holdout_rows(spark, rows)).first()
    assert r["rmse"] == pytest.approx(0.02)


def predictions(spark, rows):
    return spark.createDataFrame(
        [(day(0), c, f"n{c}", "TWSE", ind, f"{c}.TW", 10.0, 9.0, 8.0, 50.0, p, r)
         for c, ind, p, r in rows],
        "date date, code string, name string, market string, industry string, ticker string, "
        "close double, ma20 double, ma60 double, rsi14 double, prob_up double, raw_pred_return double")


def test_rank_and_top_candidates(spark):
    preds = scan.daily_predictions(predictions(spark, [
        ("1001", "Other", 0.6, 0.05), ("1002", "Other", 0.5, 0.2), ("1003", "Other", 0.9, 0.02),
        ("1004", "Other", 0.9, 0.0), ("1005", "Other", 0.6, 0.05)]))
    ranked = scan.rank_predictions(preds).orderBy("rank").collect()
    # 1002's return is bounded to 0.10 but its probability misses STRONG BUY.
    assert [(r["code"], r["signal"]) for r in ranked] == [
        ("1001", "STRONG BUY"), ("1005", "STRONG BUY"), ("1002", "BUY"), ("1003", "BUY"),
        ("1004", "NO BUY")]
    assert ranked[2]["pred_return"] == 0.1 and ranked[2]["pred_price"] == pytest.approx(11.0)
    assert scan.top_candidates(preds, 2).count() == 2


def test_weighted_score_defaults_to_one(spark):
    preds = scan.daily_predictions(predictions(spark, [("1001", "Semiconductor", 0.5, 0.0),
                                                       ("1002", "化學工業", 0.5, 0.0)]))
    weights = spark.createDataFrame([("Semiconductor", 2.0)], "industry string, weight double")
    got = {r["code"]: r for r in scan.weighted_scores(preds, weights).collect()}
    assert got["1001"]["weighted_score"] == 1.0 and got["1002"]["weight"] == 1.0


def test_scan_forecasts_weekday_and_direction(spark):
    preds = spark.createDataFrame([("2330.TW", 10.0, 10.0), ("1101.TW", 0.0, 1.0)],
                                  "ticker string, close double, pred_price double")
    got = {r["symbol"]: r for r in scan.scan_forecasts(preds, "2026-01-02").collect()}
    assert got["2330.TW"]["target_date"] == dt.date(2026, 1, 5)
    assert got["2330.TW"]["predicted_direction"] == "UP"
    assert got["1101.TW"]["predicted_return"] == 0.0


def test_failure_reasons(spark):
    universe = spark.createDataFrame([("1001", "1001.TW"), ("1002", "1002.TW"), ("1003", "1003.TWO")],
                                     "code string, ticker string")
    downloads = spark.createDataFrame([(" 1001.TW", day(0)), ("1002.TW", day(0)), ("1003.TWO", None)],
                                      "ticker string, date date")
    feats = spark.createDataFrame([("1001",)], "code string")
    preds = spark.createDataFrame([], "code string")
    got = {r["code"]: r["reason"] for r in scan.failure_report(universe, downloads, feats, preds).collect()}
    assert got == {"1001": "predict_failed: non-finite score", "1002": "feature_failed",
                   "1003": "download_failed"}


def test_signal_changes(spark):
    rows = [("a", day(0), "BUY"), ("a", day(1), "BUY"), ("a", day(2), "WATCH"), ("a", day(3), "BUY"),
            ("b", day(1), "NO BUY")]
    df = spark.createDataFrame([(c, d, s, 0.0, 0.5) for c, d, s in rows],
                               "code string, date date, signal string, pred_return double, prob_up double")
    got = sorted((r["code"], r["date"], r["previous_signal"], r["signal"])
                 for r in scan.signal_changes(df).collect())
    assert got == [("a", day(0), None, "BUY"), ("a", day(2), "BUY", "WATCH"), ("a", day(3), "WATCH", "BUY"),
                   ("b", day(1), None, "NO BUY")]
