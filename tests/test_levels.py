"""Price levels with a planted dividend, split and gap between downloads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import bars, levels

START = dt.date(2026, 1, 1)
DOWNLOADS = ("run_id bigint, fetched_at timestamp, ticker string, date date, open double, high double, low double, "
             "close double, volume bigint")


def download(run, first, last, factor, ticker="1111.TW", close=lambda i: 100.0 + i):
    """Made-up daily bars of days first to last, with prices adjusted by ``factor``."""
    return [(run, dt.datetime(2026, 6, 1) + dt.timedelta(hours=9 * run), ticker, START + dt.timedelta(i),
             *[close(i) * factor] * 4, 10) for i in range(first, last)]


def levelled(spark, stored, downloads):
    stored = spark.createDataFrame(stored, "code string, date string, open double, high double, low double, "
                                           "close double, volume bigint")
    downloads = spark.createDataFrame(downloads, DOWNLOADS)
    table = bars.merge_first_seen(stored, downloads)
    rows = levels.level_prices(table, levels.source_levels(levels.source_closes(stored, downloads))).collect()
    return {(r["code"], (r["date"] - START).days): r for r in rows}


def test_sources_that_differ_by_a_factor_join_without_a_jump(spark):
    stored = [("1111", (START + dt.timedelta(i)).isoformat(), *[8 * (100.0 + i)] * 4, 10) for i in range(30)]
    runs = (download(1, 5, 40, 4.0) + download(2, 10, 50, 2.0)
            + download(3, 48, 55, 1.9)  # too few dates: takes the next one's level
            + download(4, 20, 60, 1.0) + download(4, 20, 60, 1.0))
    found = levelled(spark, stored, runs)
    assert len(found) == 60
    for (_, i), row in found.items():
        own = {8.0: range(30), 4.0: range(30, 40), 2.0: range(40, 50), 1.9: range(50, 55), 1.0: range(55, 60)}
        factor = next(f for f, days in own.items() if i in days)
        level = 1.0 if factor == 1.9 else 1 / factor
        assert row["level"] == pytest.approx(level)
        assert row["close"] == pytest.approx((100 + i) * factor * level) and row["volume"] == 10


def test_sources_without_common_dates_and_other_securities_stay_apart(spark):
    runs = (download(1, 0, 25, 1.0) + download(2, 30, 60, 5.0) + download(3, 30, 60, 2.5)
            + download(1, 0, 25, 3.0, "2222.TWO") + download(9, 0, 30, 1.5, "2222.TWO", lambda i: 7.0))
    found = levelled(spark, [], runs)
    assert found["1111", 0]["level"] == found["1111", 40]["level"] == pytest.approx(0.5)
    # The middle of 25 ratios, each of another day.
    assert found["2222", 3]["level"] == pytest.approx(7 * 1.5 / (3 * 112))
    assert found["2222", 27]["level"] == 1


def test_unusable_closes_neither_count_nor_break(spark):
    zero = download(1, 0, 25, 1.0, close=lambda i: 0.0 if i < 3 else float("nan") if i < 5 else 50.0)
    found = levelled(spark, [], zero + download(2, 0, 25, 2.0, close=lambda i: 50.0))
    assert found["1111", 1]["close"] == 0 and found["1111", 4]["close"] is None
    assert found["1111", 20]["close"] == pytest.approx(100)
    assert levelled(spark, [], []) == {}


def test_closes_stay_spread_however_small_they_are(spark):
    runs = [row for run in range(1, 41) for row in download(run, 0, 25, 1.0)]
    closes = levels.source_closes(spark.createDataFrame([], "code string, date string, open double, high double, "
                                                            "low double, close double, volume bigint"),
                                  spark.createDataFrame(runs, DOWNLOADS), partitions=16)
    held = closes.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 1000 and max(r["count"] for r in held) < 300
    assert levels.partitions_for(1, least=4) == 4 and levels.partitions_for(5_000_001) == 11
