"""The security universe: one row per listed four-digit code.

Built from listing rows: the industry is normalized to the screen's groups,
a code listed on both markets keeps its TWSE row (then the least page and row
position), and ``ordinal`` numbers the kept rows in listing order (TWSE first,
then page, then row). The universe is bounded by the code space (four digits,
at most 10,000 rows), which is what lets later joins broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import TWSE, ticker_for
from tidemark.functions.industry import normalize_industry

def universe_from_rows(rows: DataFrame) -> DataFrame:
    """Universe from listing rows (page_id, row_position, market, code, name,
    industry_raw). Columns: code, name, market, industry, ticker, ordinal."""
    market_rank = F.when(F.col("market") == F.lit(TWSE), 0).otherwise(1)
    order = F.struct(market_rank.alias("m"), F.col("page_id").alias("p"),
                     F.col("row_position").alias("r"))
    # One row per code: TWSE first, then least (page_id, row_position). A
    # min over a struct is a partial aggregate, so repeated codes combine
    # before the shuffle.
    best = (rows.groupBy("code")
            .agg(F.min(F.struct(order.alias("k"), "name", "market", "industry_raw")).alias("w"))
            .select("code", "w.k", "w.name", "w.market", "w.industry_raw"))
    # The universe is bounded (four-digit codes), so a single ordered window
    # over it is cheap.
    ordinal = F.row_number().over(Window.orderBy(F.col("k.m"), F.col("k.p"), F.col("k.r")))
    return best.select(
        "code", "name", "market",
        normalize_industry(F.col("industry_raw")).alias("industry"),
        ticker_for(F.col("code"), F.col("market")).alias("ticker"),
        ordinal.cast("bigint").alias("ordinal"))


def universe_head(universe: DataFrame, n: int) -> DataFrame:
    """The first n securities in listing order."""
    return universe.where(F.col("ordinal") <= F.lit(n))


def industry_list(universe: DataFrame) -> DataFrame:
    """Distinct non-null industries in code-point order, with a position.

    Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    inds = universe.where(F.col("industry").isNotNull()).select("industry").distinct()
    return inds.select("industry",
                       F.row_number().over(Window.orderBy("industry")).cast("int").alias("position"))
