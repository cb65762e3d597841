"""Closest securities against plain correlations of every pair."""

import datetime as dt

import numpy as np
import pytest

from tidemark.operators.similarity import similar_securities
from tidemark.plans import market

DAY = dt.date(2026, 1, 1)


def plain(table, k, min_days):
    """``table``: code -> {day: return}."""
    out = {}
    for code, own in table.items():
        peers = []
        for peer, other in table.items():
            days = sorted(own.keys() & other.keys())
            a, b = ([x[d] for d in days] for x in (own, other))
            if peer != code and len(days) >= min_days and len(set(a)) > 1 and len(set(b)) > 1:
                peers.append((-np.corrcoef(a, b)[0, 1], peer, len(days)))
        for rank, (found, peer, days) in enumerate(sorted(peers)[:k], 1):
            out[code, rank] = (peer, pytest.approx(-found, abs=1e-9), days)
    return out


def found(df):
    return {(r["code"], r["rank"]): (r["peer"], r["correlation"], r["common_days"]) for r in df.collect()}


@pytest.mark.parametrize("block", [4, 256])
def test_closest_peers_match_all_pairs(spark, block):
    rng = np.random.default_rng(block)
    market_moves = rng.normal(0, 0.01, 90)
    table = {}
    for i in range(30):
        days = [d for d in range(90) if rng.random() < (0.5 if i % 7 == 0 else 0.95)]
        table[f"{i:04d}"] = {d: float(rng.uniform(-1, 1) * market_moves[d] + rng.normal(0, 0.01)) for d in days}
    table["9000"] = dict.fromkeys(range(90), 0.0)  # never moves
    table["9001"] = {d: 0.001 if d < 88 else 0.5 for d in range(90)}
    rows = [(code, DAY + dt.timedelta(d), r) for code, own in table.items() for d, r in own.items()]
    returns = spark.createDataFrame(rows, "code string, date date, return double")
    assert found(similar_securities(returns, 5, 60, block)) == plain(table, 5, 60)


def test_whole_market(spark, medium):
    listed = {r["code"] for r in market.universe(spark, medium).collect()}
    table = {}
    for r in market.feature_table(spark, medium).select("code", "date", "return").collect():
        if r["code"] in listed:
            table.setdefault(r["code"], {})[r["date"]] = r["return"]
    assert found(market.similar_securities(spark, medium)) == plain(table, 5, 60)


def test_no_rows_and_a_single_security(spark):
    returns = spark.createDataFrame([("1111", DAY, 0.1)], "code string, date date, return double")
    assert similar_securities(returns).count() == similar_securities(returns.limit(0)).count() == 0
