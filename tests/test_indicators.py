"""Indicators and labels on hand-built bars, and against pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.indicators import add_indicators, feature_table, latest_rows, next_day_labels
from tidemark.operators.dataset import labelled_dataset
from tidemark.schemas import FEATURES

BAR_SCHEMA = "code string, date date, close double, volume bigint"


def bars(spark, closes, volumes=None, code="1001", start=dt.date(2024, 1, 1)):
    volumes = volumes or [1000] * len(closes)
    rows = [(code, start + dt.timedelta(days=i), c, v) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def column(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def test_ma5_needs_five_bars(spark):
    out = add_indicators(bars(spark, [1.0, 2.0, 3.0, 4.0, 5.0]))
    assert column(out, "ma5") == [None, None, None, None, 3.0]


def test_vol_change_null_after_zero_volume(spark):
    out = add_indicators(bars(spark, [1.0, 1.0], [0, 10]))
    assert column(out, "vol_change") == [None, None]


def last_rsi(spark, closes):
    return column(add_indicators(bars(spark, closes)), "rsi14")[-1]


def test_rsi_rising_has_no_losses(spark):
    assert last_rsi(spark, [float(i) for i in range(1, 16)]) is None


def test_rsi_falling_is_zero(spark):
    assert last_rsi(spark, [float(30 - i) for i in range(15)]) == 0.0


def test_rsi_alternating(spark):
    # +2, -1 alternately: 7 gains of 2 and 7 losses of 1 -> 100 - 100 / 3.
    closes = [10.0]
    for i in range(14):
        closes.append(closes[-1] + (2.0 if i % 2 == 0 else -1.0))
    assert last_rsi(spark, closes) == pytest.approx(100 - 100 / 3)


def test_rsi_first_defined_on_bar_15(spark):
    closes = [10.0 + (2 if i % 2 else -1) for i in range(20)]
    rsi = column(add_indicators(bars(spark, closes)), "rsi14")
    assert rsi[13] is None and rsi[14] is not None


def test_next_day_labels(spark):
    out = next_day_labels(bars(spark, [100.0, 100.0, 120.0, 60.0]))
    assert column(out, "target") == [0, 1, 0, 0]
    assert column(out, "target_return") == [0.0, 0.1, -0.1, None]


def test_labels_keep_null_close_null(spark):
    out = next_day_labels(bars(spark, [100.0, None, 50.0, 0.0, 5.0]))
    assert column(out, "target_return") == [None, None, -0.1, None, None]
    assert column(out, "target") == [0, 0, 0, 1, 0]


@pytest.mark.parametrize("n,features,labelled", [(60, 0, 0), (61, 1, 0), (62, 2, 1)])
def test_warm_up(spark, n, features, labelled):
    closes = [10.0 + (i % 7) * 0.5 + (0.3 if i % 2 else -0.2) for i in range(n)]
    b = bars(spark, closes, [1000 + 10 * i for i in range(n)])
    assert feature_table(b).count() == features
    universe = spark.createDataFrame([("1001", "n", "TWSE", "Other", "1001.TW", 1)],
                                     "code string, name string, market string, industry string, "
                                     "ticker string, ordinal bigint")
    assert labelled_dataset(b, universe).count() == labelled


def pandas_features(frame: pd.DataFrame, required=FEATURES, scores=None) -> pd.DataFrame:
    """Indicator definitions written directly in pandas, one security at a time."""
    out = []
    for code, g in frame.sort_values(["code", "date"]).groupby("code"):
        g = g.copy()
        c, v = g["close"], g["volume"].astype(float)

        def pct(x, k):
            prev = x.shift(k)
            return x / prev.where(prev != 0) - 1

        g["ma5"], g["ma20"], g["ma60"] = (c.rolling(n).mean() for n in (5, 20, 60))
        chg = c.diff()
        gain = chg.clip(lower=0).rolling(14).mean()
        loss = (-chg).clip(lower=0).rolling(14).mean()
        g["rsi14"] = 100 - 100 / (1 + gain / loss.where(loss != 0))
        g["return"] = g["return_1d"] = pct(c, 1)
        g["vol_change"] = pct(v, 1)
        g["return_3d"] = pct(c, 3)
        g["return_5d"] = g["price_trend_5d"] = pct(c, 5)
        g["return_10d"] = g["price_trend_10d"] = pct(c, 10)
        g["volatility20"] = g["return"].rolling(20).std()
        g["vol_5d"] = g["return"].rolling(5).std()
        g["vol_10d"] = g["return"].rolling(10).std()
        g["ma20_slope"], g["ma60_slope"] = g["ma20"].diff(), g["ma60"].diff()
        g["rsi_trend"] = g["rsi14"].diff()
        g["ma20_gap"] = (c - g["ma20"]) / g["ma20"].where(g["ma20"] != 0)
        g["ma60_gap"] = (c - g["ma60"]) / g["ma60"].where(g["ma60"] != 0)
        vm = v.rolling(20).mean()
        g["volume_ratio"] = v / vm.where(vm != 0)
        g["industryscore"] = 1.0 if scores is None else scores[code]
        out.append(g)
    full = pd.concat(out)
    return full.dropna(subset=["close"] + list(required))


def test_features_match_pandas(spark):
    rng = np.random.default_rng(7)
    rows = []
    for k in range(4):
        price = 50.0 + 10 * k
        for i in range(150):
            price *= 1 + rng.normal(0, 0.02)
            close = None if (k == 2 and i == 90) else round(price, 2)
            if k == 3 and 40 <= i < 60:
                close = 20.0
            volume = 0 if (k == 1 and i % 37 == 0) else int(rng.integers(1000, 5000))
            rows.append((f"10{k:02d}", dt.date(2023, 1, 1) + dt.timedelta(days=i), close, volume))
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    got = feature_table(df).toPandas().sort_values(["code", "date"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["code", "date", "close", "volume"]).astype({"close": float})
    exp = pandas_features(pdf).sort_values(["code", "date"]).reset_index(drop=True)
    assert len(got) == len(exp) > 0
    assert list(got["date"]) == list(exp["date"])
    for c in FEATURES:
        for a, b in zip(got[c], exp[c]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), c


def test_later_bars_do_not_change_earlier_features(spark):
    closes = [10.0 + math.sin(i / 3) for i in range(120)]
    full = feature_table(bars(spark, closes)).orderBy("date").collect()
    cut = feature_table(bars(spark, closes[:100])).orderBy("date").collect()
    assert [tuple(r) for r in full[:len(cut)]] == [tuple(r) for r in cut]


def test_latest_rows_pick_newest(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0, 1), ("a", dt.date(2024, 1, 3), 3.0, 1),
                                ("b", dt.date(2024, 1, 2), 2.0, 1)], BAR_SCHEMA)
    assert sorted(tuple(r) for r in latest_rows(df).collect()) == [
        ("a", dt.date(2024, 1, 3), 3.0, 1), ("b", dt.date(2024, 1, 2), 2.0, 1)]


def test_securities_independent_and_order_free(spark):
    rows = []
    for k in range(3):
        for i in range(90):
            rows.append((f"20{k:02d}", dt.date(2024, 1, 1) + dt.timedelta(days=i),
                         20.0 + k + math.sin(i / (3 + k)) + 0.01 * i, 1000 + 7 * i + k))
    full = spark.createDataFrame(rows, BAR_SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(rows)), BAR_SCHEMA).repartition(7)
    one = spark.createDataFrame([r for r in rows if r[0] == "2001"], BAR_SCHEMA).repartition(3)
    a = sorted(tuple(r) for r in feature_table(full).collect())
    b = sorted(tuple(r) for r in feature_table(shuffled).collect())
    c = sorted(tuple(r) for r in feature_table(one).collect())
    assert a == b
    assert [r for r in a if r[0] == "2001"] == c


def test_thirteen_feature_variant_matches_pandas(spark, small):
    from tidemark.plans import market
    universe = {r["code"]: r["industry"] for r in market.universe(spark, small).collect()}
    score = {c: 1.2 if i == "Semiconductor" else 1.1 if i == "Electronics" else 0.5 for c, i in universe.items()}
    bars = market.bars(spark, small).select("code", "date", "close", "volume").toPandas()
    bars = bars[bars["code"].isin(universe)]
    thirteen = FEATURES[:13]
    exp = pandas_features(bars, thirteen, score).sort_values(["code", "date"]).reset_index(drop=True)
    got = market.feature_table_thirteen(spark, small).toPandas().sort_values(["code", "date"]).reset_index(drop=True)
    assert list(zip(got["code"], got["date"])) == list(zip(exp["code"], exp["date"]))
    for c in thirteen:
        for a, b in zip(got[c], exp[c]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), c
