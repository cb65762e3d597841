"""Display formatting for reports: percentages, prices, security labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_text(x: Column) -> Column:
    """100 * x with two decimals and a '%' sign; 'N/A' for null."""
    return F.when(x.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.format_string("%.2f", F.round(x * 100, 2)), F.lit("%")))


def num_text(x: Column) -> Column:
    """x with two decimals; 'N/A' for null."""
    return F.when(x.isNull(), F.lit("N/A")).otherwise(F.format_string("%.2f", F.round(x, 2)))


def security_label(code: Column, name: Column, industry: Column) -> Column:
    """'code - name (industry)'."""
    return F.concat(code, F.lit(" - "), name, F.lit(" ("), industry, F.lit(")"))
