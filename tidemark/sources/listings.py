"""Exchange listing pages (Big5 HTML) to listing rows, as a Spark job.

The listing is the page's first ``<table>``; its first row is the header and
names the columns. Every later row is a section heading (one cell) or one
security. Rows are cut and cells extracted with regular expressions on the
JVM, one page per task row, so a large set of pages parses in parallel with no
Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import html_text, strip_ws

# Header names of the columns the screen reads.
CODE_NAME_HEADER = "有價證券代號及名稱"
INDUSTRY_HEADER = "產業別"

# Big5 with the characters that Windows adds to it, which company names use.
PAGE_CHARSET = "x-windows-950"

_CODE_NAME = r"(?U)^(\d{4,6})\s+(.+)$"
_CELL = r"(?is)<t[dh][^>]*>(.*?)(?=</t[dh]>|<t[dh][\s>]|</tr>|$)"


def _cells(row_html: Column) -> Column:
    """Cell texts of one table row: tags removed, entities decoded, trimmed."""
    return F.transform(F.regexp_extract_all(row_html, F.lit(_CELL), 1),
                       lambda c: strip_ws(html_text(c)))


def listing_cells(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's first table, with its cells.

    Returns page_id, market, row_position (1-based; the header is row 0),
    ``cells`` and the 1-based positions of the code-and-name and industry
    columns found in the header (0 when absent).
    """
    html = F.decode(F.col("content"), PAGE_CHARSET)
    first_table = F.regexp_extract(html, r"(?is)<table[^>]*>(.*?)(?:</table>|$)", 1)
    # Element 0 is whatever precedes the first <tr>; element 1 is the header.
    rows = F.split(first_table, r"(?i)<tr(?:\s[^>]*)?>")
    with_header = pages.select(
        "page_id", "market", rows.alias("rows"),
        _cells(F.try_element_at(rows, F.lit(2))).alias("header"))
    exploded = with_header.select(
        "page_id", "market",
        F.array_position("header", F.lit(CODE_NAME_HEADER)).cast("int").alias("code_idx"),
        F.array_position("header", F.lit(INDUSTRY_HEADER)).cast("int").alias("ind_idx"),
        F.posexplode("rows").alias("pos", "row_html"))
    return exploded.where(F.col("pos") > 1).select(
        "page_id", "market",
        (F.col("pos") - 1).cast("int").alias("row_position"),
        _cells(F.col("row_html")).alias("cells"),
        "code_idx", "ind_idx")


def listing_rows(pages: DataFrame) -> DataFrame:
    """Security rows of the listing pages before de-duplication.

    Keeps rows whose code-and-name cell is 4-6 digits, white space and a name,
    and whose code has exactly four digits (equities and funds; six-digit
    warrants and section headings drop). Columns: page_id, row_position,
    market, code, name, industry_raw (trimmed, '' when blank).
    """
    cells = listing_cells(pages).where(F.col("code_idx") > 0)
    code_name = F.try_element_at("cells", F.col("code_idx"))
    industry = F.when(F.col("ind_idx") > 0, F.try_element_at("cells", F.col("ind_idx")))
    parsed = cells.select(
        "page_id", "row_position", "market",
        F.regexp_extract(code_name, _CODE_NAME, 1).alias("code"),
        strip_ws(F.regexp_extract(code_name, _CODE_NAME, 2)).alias("name"),
        F.coalesce(industry, F.lit("")).alias("industry_raw"))
    # The code is the cell's leading digit run, so four characters means
    # four digits.
    return parsed.where((F.length("code") == 4) & (F.col("name") != ""))
