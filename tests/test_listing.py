"""Listing pages to rows and universe, against a plain-Python parser."""

import re
from html.parser import HTMLParser

import duckdb
import pytest
from pyspark.sql import types as T

from tidemark.functions.industry import INDUSTRY_GROUPS
from tidemark.operators.universe import industry_list, universe_from_rows
from tidemark.sources.listings import listing_rows
from tidemark.sources.tables import SCHEMAS


class _FirstTable(HTMLParser):
    """Rows of cell texts of the first <table> of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.depth, self.done, self.cell = [], 0, False, None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif tag == "tr" and self.depth:
            if self.cell is not None:
                self.rows[-1].append(self.cell)
                self.cell = None
            self.rows.append([])
        elif tag in ("td", "th") and self.depth and self.rows:
            if self.cell is not None:
                self.rows[-1].append(self.cell)
            self.cell = ""

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append(self.cell)
            self.cell = None
        elif tag == "table" and self.depth:
            if self.cell is not None:
                self.rows[-1].append(self.cell)
                self.cell = None
            self.done = True

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell += data


def python_listing_rows(pages):
    out = []
    for page_id, market, content in pages:
        p = _FirstTable()
        p.feed(bytes(content).decode("big5"))
        rows = [[c.strip() for c in r] for r in p.rows]
        header = rows[0]
        ci = header.index("有價證券代號及名稱")
        ii = header.index("產業別") if "產業別" in header else None
        for pos, cells in enumerate(rows[1:], start=1):
            if ci >= len(cells):
                continue
            m = re.match(r"^(\d{4,6})\s+(.+)$", cells[ci])
            if not m or not re.match(r"^\d{4}$", m.group(1)):
                continue
            ind = cells[ii] if ii is not None and ii < len(cells) else ""
            out.append((page_id, pos, market, m.group(1), m.group(2).strip(), ind))
    return out


def python_universe(rows):
    order = sorted(rows, key=lambda r: (0 if r[2] == "TWSE" else 1, r[0], r[1]))
    seen, out = set(), []
    for page_id, pos, market, code, name, ind in order:
        if code in seen:
            continue
        seen.add(code)
        group = INDUSTRY_GROUPS.get(ind, ind if ind else "Other")
        ticker = code + (".TW" if market == "TWSE" else ".TWO")
        out.append((code, name, market, group, ticker, len(out) + 1))
    return out


def read_pages(path):
    return duckdb.connect().execute(
        f"SELECT page_id, market, content FROM read_parquet('{path}/listing_pages.parquet')").fetchall()


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_listing_rows_match_python_parser(spark, request, which):
    path = request.getfixturevalue(which)
    pages = spark.read.schema(SCHEMAS["listing_pages"]).parquet(f"{path}/listing_pages.parquet")
    got = sorted(tuple(r) for r in listing_rows(pages).collect())
    expected = sorted(python_listing_rows(read_pages(path)))
    assert got == expected
    uni = sorted(tuple(r) for r in universe_from_rows(listing_rows(pages)).collect())
    assert uni == sorted(python_universe(expected))


def _page(rows_html: str) -> bytes:
    head = ("<tr><td>有價證券代號及名稱 </td><td>國際證券辨識號碼(ISIN Code)</td><td>上市日</td>"
            "<td>市場別</td><td>產業別</td><td>CFICode</td><td>備註</td></tr>")
    body = f"<html><body><table class=h4>{head}{rows_html}</table><table><tr><td>9999 尾</td></tr></table>"
    return (body + "</body></html>").encode("big5")


def test_hand_built_pages(spark):
    # Made-up listing pages: an ideographic space, an ASCII space, an entity,
    # a section heading, a six-digit warrant, padded and blank industries, a
    # code listed on both markets and a leading-zero fund code.
    twse = _page(
        "<tr><td colspan=7><B> 股票<B> </td></tr>"
        "<tr><td>2330　台積電</td><td>X</td><td>d</td><td>上市</td><td> 半導體業 </td><td>E</td><td></td></tr>"
        "<tr><td>2208 雲電&amp;欣</td><td>X</td><td>d</td><td>上市</td><td>航運業</td><td>E</td><td></td></tr>"
        "<tr><td>030001　大揚購01</td><td>X</td><td>d</td><td>上市</td><td></td><td>R</td><td></td></tr>"
        "<tr><td>0050　元大台灣50</td><td>X</td><td>d</td><td>上市</td><td></td><td>C</td><td></td></tr>")
    tpex = _page(
        "<tr><td>2330　重複</td><td>X</td><td>d</td><td>上櫃</td><td>光電業</td><td>E</td><td></td></tr>"
        "<tr><td>8064　東捷</td><td>X</td><td>d</td><td>上櫃</td><td>化學工業</td><td>E</td><td></td></tr>")
    pages = spark.createDataFrame([(2, "TPEX", None, bytearray(tpex)), (1, "TWSE", None, bytearray(twse))],
                                  SCHEMAS["listing_pages"])
    rows = sorted(tuple(r) for r in listing_rows(pages).collect())
    assert rows == [
        (1, 2, "TWSE", "2330", "台積電", "半導體業"),
        (1, 3, "TWSE", "2208", "雲電&欣", "航運業"),
        (1, 5, "TWSE", "0050", "元大台灣50", ""),
        (2, 1, "TPEX", "2330", "重複", "光電業"),
        (2, 2, "TPEX", "8064", "東捷", "化學工業"),
    ]
    uni = universe_from_rows(listing_rows(pages))
    assert sorted(tuple(r) for r in uni.collect()) == [
        ("0050", "元大台灣50", "TWSE", "Other", "0050.TW", 3),
        ("2208", "雲電&欣", "TWSE", "Other", "2208.TW", 2),
        ("2330", "台積電", "TWSE", "Semiconductor", "2330.TW", 1),
        ("8064", "東捷", "TPEX", "化學工業", "8064.TWO", 4),
    ]
    assert [tuple(r) for r in industry_list(uni).orderBy("position").collect()] == [
        ("Other", 1), ("Semiconductor", 2), ("化學工業", 3)]


def test_schema_of_universe(spark, small):
    pages = spark.read.schema(SCHEMAS["listing_pages"]).parquet(f"{small}/listing_pages.parquet")
    uni = universe_from_rows(listing_rows(pages))
    assert [(f.name, f.dataType) for f in uni.schema.fields] == [
        ("code", T.StringType()), ("name", T.StringType()), ("market", T.StringType()),
        ("industry", T.StringType()), ("ticker", T.StringType()), ("ordinal", T.LongType())]
