"""File sources and sinks: per-security CSVs, universe CSV, round trips."""

import os

from pyspark.sql import functions as F

from tidemark.sources import files
from tidemark.sources.tables import SCHEMAS


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_per_security_csv_binds_by_name(spark, scratch):
    folder = f"{scratch}/price"
    os.makedirs(folder)
    # Made-up price files: two column orders, a bad date, a non-numeric close
    # and a leading-zero code.
    write(f"{folder}/2330.csv", "Date,Close,Volume\n2024-01-02,10.5,100\nnan,1,1\n2024-01-03,x,5\n")
    write(f"{folder}/0050.csv", "Volume,Close,Date,Open\n7,20.0,2024-01-02,19.5\n")
    write(f"{folder}/notes.txt", "ignored")
    got = sorted(tuple(r) for r in files.read_per_security_csv(spark, folder).collect())
    import datetime as dt
    assert got == [("0050", dt.date(2024, 1, 2), 19.5, None, None, 20.0, 7),
                   ("2330", dt.date(2024, 1, 2), None, None, None, 10.5, 100),
                   ("2330", dt.date(2024, 1, 3), None, None, None, None, 5)]


def test_universe_csv_keeps_codes_as_text(spark, scratch):
    path = f"{scratch}/universe.csv"
    write(path, "﻿code,name,market,industry,ticker\n0050,元大台灣50,TWSE,Other,0050.TW\n2330.0,台積電,TWSE,"
                "Semiconductor,2330.TW\n")
    got = sorted(r["code"] for r in files.read_universe_csv(spark, path).collect())
    assert got == ["0050", "2330"]


def test_result_tables_round_trip_and_empty(spark, scratch):
    schema = SCHEMAS["industry_weights"]
    assert files.read_or_empty(spark, f"{scratch}/none", schema).count() == 0
    df = spark.createDataFrame([("Semiconductor", 1.5)], schema)
    df.write.parquet(f"{scratch}/w")
    assert files.read_or_empty(spark, f"{scratch}/w", schema).collect() == df.collect()
    files.export_csv(df, f"{scratch}/csv")
    back = spark.read.option("header", "true").schema(schema).csv(f"{scratch}/csv")
    assert back.collect() == df.collect()


def test_per_security_csv_sink_round_trip(spark, scratch):
    import datetime as dt
    bars = spark.createDataFrame([("0050", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)],
                                 "code string, date date, open double, high double, low double, "
                                 "close double, volume bigint")
    files.write_per_security_csv(bars, f"{scratch}/out")
    back = (spark.read.option("header", "true").schema(
        "date string, open double, high double, low double, close double, volume bigint, code string")
        .option("basePath", f"{scratch}/out").csv(f"{scratch}/out/code=0050")
        .withColumn("code", F.lit("0050")))
    assert back.select("date", "close").collect()[0]["date"] == "2024-01-02"


def test_per_security_csv_requires_columns(spark, scratch):
    import pytest
    folder = f"{scratch}/price"
    os.makedirs(folder)
    write(f"{folder}/2330.csv", "Date,Close\n2024-01-02,10.5\n")
    with pytest.raises(Exception, match="lacks date, close or volume"):
        files.read_per_security_csv(spark, folder).collect()
    write(f"{folder}/2330.csv", "Day,Close,Volume\n2024-01-02,10.5,1\n")
    with pytest.raises(Exception, match="lacks date, close or volume"):
        files.read_per_security_csv(spark, folder).count()


def test_saved_or_built_universe(spark, small, scratch):
    from tidemark.plans import market
    built = sorted(map(tuple, market.saved_or_built_universe(spark, small, f"{scratch}/none").collect()))
    market.universe_build_job(spark, small, f"{scratch}/universe")
    saved = sorted(map(tuple, market.saved_or_built_universe(spark, small, f"{scratch}/universe").collect()))
    assert built == saved and len(built) > 0


def test_restatements_match_pandas(spark, small):
    import numpy as np
    import pandas as pd
    from tidemark.plans import market
    dl = pd.read_parquet(f"{small}/bar_downloads.parquet")
    dl = dl[dl["date"].notna()].copy()
    dl["close"] = dl["close"].where(np.isfinite(dl["close"]))
    dl = dl.drop_duplicates()  # a repeated row doesn't make a day count twice
    runs = dl.groupby(["run_id", "ticker", "fetched_at"]).size().reset_index()[["run_id", "ticker", "fetched_at"]]
    runs = runs.sort_values(["ticker", "fetched_at", "run_id"])
    runs["prev"] = runs.groupby("ticker")["run_id"].shift(1, fill_value=-1)
    expected = {}
    for r in runs[runs["prev"] != -1].itertuples():
        cur = dl[dl["run_id"] == r.run_id][["date", "close"]]
        prev = dl[dl["run_id"] == int(r.prev)][["date", "close"]].rename(columns={"close": "p"})
        m = cur.merge(prev, on="date")
        ratios = np.sort((m["close"] / m["p"].where(m["p"] != 0)).dropna().to_numpy())
        if len(ratios) == 0:
            continue
        lo, hi = ratios[(len(ratios) - 1) // 2], ratios[len(ratios) // 2]
        if abs(lo - 1) > 1e-6 and abs(hi - 1) > 1e-6:
            expected[r.run_id] = (lo, hi, len(m))
    got = {r["run_id"]: r for r in market.restatement_events(spark, small).collect()}
    assert set(got) == set(expected)
    for run_id, (lo, hi, n) in expected.items():
        assert got[run_id]["overlap_days"] == n
        assert min(lo, hi) - 1e-12 <= got[run_id]["median_ratio"] <= max(lo, hi) + 1e-12
