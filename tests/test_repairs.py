"""Damaged pages, character references, rewrites, replayed batches and early forecasts."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from tidemark.functions.text import html_text
from tidemark.operators import ledger
from tidemark.plans import streams
from tidemark.plans.common import write_and_read
from tidemark.sources.listings import listing_rows


def test_character_references(spark):
    cases = {"&#22531;&#x5803;&#X41;": "堃堃A", "a&middot;b&eacute;": "a·bé", "&amp;lt;&lt;": "&lt;<",
             "AT&T &unknown; &": "AT&T &unknown; &", "&nbsp;x&apos;&#39;": " x''", "&#0;&#xD800;": "��",
             "<b>x</b>": "x", "": "", None: None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r["t"]: r["out"] for r in df.select("t", html_text(F.col("t")).alias("out")).collect()} == cases


def test_names_beyond_plain_big5_and_damaged_bytes(spark):
    head = "<table><tr><td>有價證券代號及名稱</td><td>產業別</td></tr>".encode("big5")
    row = lambda code, name: b"<tr><td>" + code + "　".encode("big5") + name + b"</td><td></td></tr>"
    page = head + row(b"2353", "宏".encode("big5") + b"\xf9\xd6") + row(b"1111", b"A\xff B") + b"</table>"
    pages = spark.createDataFrame([(1, "TWSE", bytearray(page))], "page_id bigint, market string, content binary")
    names = {r["code"]: r["name"] for r in listing_rows(pages).collect()}
    assert names["2353"] == "宏碁"
    assert names["1111"].startswith("A") and names["1111"].endswith("B")


def test_a_rewrite_replaces_all_partitions(spark, scratch):
    table = lambda *codes: spark.createDataFrame([(c, 1) for c in codes], "code string, x int")
    for codes in (["0050", "2330"], ["2330"]):
        out = write_and_read(spark, table(*codes), "t", f"{scratch}/t", partition_by=["code"])
    assert [r["code"] for r in out.collect()] == ["2330"]


def test_replay_counts_keys_whose_first_forecasts_were_replaced(spark):
    """Runs on Friday, Saturday and Sunday forecast the same Monday."""
    at = lambda d: dt.datetime(2026, 1, d, 12)
    log = spark.createDataFrame(
        [(1, at(2), "1111.TW", 10.0, 11.0), (2, at(2), "2222.TW", 10.0, 11.0), (3, at(3), "1111.TW", 10.0, 11.0),
         (4, at(4), "2222.TW", 10.0, 11.0)],
        "forecast_id bigint, run_at timestamp, symbol string, today_close double, predicted_close double")
    bars = spark.createDataFrame([("1111", dt.date(2026, 1, 5), 12.0, "stored", None)],
                                 "code string, date date, close double, source string, fetched_at timestamp")
    history = ledger.forecast_history(log)
    days = ledger.ledger_replay(log, history, ledger.evaluate(history, bars), bars).orderBy("day").collect()
    assert days[0]["day"] == dt.date(2026, 1, 3)
    assert (days[-1]["recorded"], days[-1]["evaluated"]) == (2, 1)


def test_no_evaluation_is_lost_when_a_batch_is_replayed(spark, scratch, medium):
    run = lambda: streams.forecast_evaluation_stream(spark, medium, f"{scratch}/state")
    before = sorted(map(str, run().collect()))
    assert before
    commits = [c for c in glob.glob(f"{scratch}/**/checkpoint/commits/*", recursive=True)
               if os.path.basename(c).isdigit()]
    last = max(commits, key=lambda c: int(os.path.basename(c)))
    shutil.move(last, f"{scratch}/removed")
    check = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(check):
        shutil.move(check, f"{scratch}/removed.crc")
    assert sorted(map(str, run().collect())) == before
