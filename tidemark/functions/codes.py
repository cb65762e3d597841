"""Security identifiers: exchange codes, vendor tickers and ledger symbols.

A security has a code (``2330``) and a vendor ticker: the code plus ``.TW``
for the main board (TWSE) or ``.TWO`` for the over-the-counter market (TPEX).
Codes are text and keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws

TWSE = "TWSE"
TPEX = "TPEX"


def ticker_for(code: Column, market: Column) -> Column:
    """Vendor ticker: ``.TW`` for TWSE, ``.TWO`` for any other market."""
    return F.concat(code, F.when(market == F.lit(TWSE), F.lit(".TW")).otherwise(F.lit(".TWO")))


def code_of_ticker(ticker: Column) -> Column:
    """Exchange code of a vendor ticker or symbol: trimmed, suffix removed.

    ``.TWO`` is tested before ``.TW`` so ``8064.TWO`` gives ``8064``.
    """
    return F.regexp_replace(strip_ws(ticker), r"\.TWO?$", "")


def normalize_code(value: Column) -> Column:
    """Code text from a possibly numeric cell: null becomes '', a trailing
    '.0' is removed and outer white space trimmed."""
    return F.coalesce(F.regexp_replace(strip_ws(value), r"\.0$", ""), F.lit(""))


def normalize_symbol(symbol: Column) -> Column:
    """Ledger symbol: trimmed; digits (or digits and dots) not already ending
    in an exchange suffix get '.TW' appended; other text is kept."""
    s = strip_ws(symbol)
    needs_suffix = s.rlike(r"^[0-9.]+$") & ~s.rlike(r"\.TWO?$")
    return F.when(needs_suffix, F.concat(s, F.lit(".TW"))).otherwise(s)
