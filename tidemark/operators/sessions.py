"""Exchange sessions: open days, the next one, and bars missing from them.

A session is a Monday-to-Friday date that the exchange's holiday list does not
name. Calendars hold one row per market and day, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import TPEX, TWSE


def market_days(span: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every date of ``span`` (one row: first, last) per market, with is_open
    and session: how many sessions the market had up to and on that date."""
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"),
                       F.array(F.lit(TWSE), F.lit(TPEX)).alias("_m")).select("date", F.explode("_m").alias("market"))
    closed = holidays.select("market", "date").distinct().withColumn("_closed", F.lit(True))
    is_open = F.weekday("date").between(0, 4) & F.col("_closed").isNull()
    upto = Window.partitionBy("market").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(closed, ["market", "date"], "left")
            .select("market", "date", is_open.alias("is_open"))
            .withColumn("session", F.count_if("is_open").over(upto)))


def next_sessions(holidays: DataFrame) -> DataFrame:
    """Each market's holidays with the first session after them."""
    # Any weekday after the last holiday is open, so a week more suffices.
    span = holidays.agg(F.min("date").alias("first"), F.date_add(F.max("date"), 7).alias("last"))
    after = Window.partitionBy("market").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    opens = F.min(F.when(F.col("is_open"), F.col("date"))).over(after)
    return (market_days(span, holidays).withColumn("session_date", opens)
            .join(holidays.select("market", "date").distinct(), ["market", "date"], "left_semi")
            .select("market", "date", "session_date"))


def session_gaps(universe: DataFrame, bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each longest stretch of sessions for which a listed security has no bar.

    Sessions are numbered per market, so a gap is a jump between the numbers
    of neighbouring bars; missing days are never spelled out per security.
    The calendar runs from the first to the latest bar of any listed security.
    """
    listed = bars.select("code", "date").join(F.broadcast(universe.select("code", "market")), "code")
    span = listed.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = market_days(span, holidays)
    ends = F.broadcast(calendar.groupBy("market").agg(F.max("session").alias("_end")))
    per_code = Window.partitionBy("code")
    numbered = (listed.join(F.broadcast(calendar), ["market", "date"])
                .withColumn("_last_bar", F.max("date").over(per_code))
                .withColumn("_first_bar", F.min("date").over(per_code)))
    # The first bar also starts the search, even if it lies on a closed day.
    seen = numbered.where(F.col("is_open") | (F.col("date") == F.col("_first_bar")))
    following = F.lead("session").over(per_code.orderBy("date"))
    gaps = (seen.withColumn("_next", following).join(ends, "market")
            .select("code", "market", "_last_bar", (F.col("session") + 1).alias("_from"),
                    (F.coalesce(F.col("_next"), F.col("_end") + 1) - 1).alias("_to"))
            .where(F.col("_to") >= F.col("_from")))
    opened = calendar.where("is_open")
    first = F.broadcast(opened.select("market", F.col("session").alias("_from"), F.col("date").alias("first_missing")))
    last = F.broadcast(opened.select("market", F.col("session").alias("_to"), F.col("date").alias("last_missing")))
    return (gaps.join(first, ["market", "_from"]).join(last, ["market", "_to"])
            .select("code", "market", "first_missing", "last_missing",
                    (F.col("_to") - F.col("_from") + 1).cast("bigint").alias("sessions"),
                    (F.col("_last_bar") < F.col("last_missing")).alias("ongoing")))
