"""One price level for each security's whole history.

Vendors adjust past prices for dividends and splits as of the day they are
asked. A bar table merged from many downloads therefore mixes prices from before
and after such adjustments, which looks like a jump. Neighbouring downloads share
many dates, and the ratio of their closes there tells the adjustment between
them; the product of all later adjustments brings a bar to today's level.

A source is a download, or all stored rows of a security together. Closes are
spread by source, and sources are chained within single fetch days first, so a
security that is downloaded all the time never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import code_of_ticker
from tidemark.functions.dates import utc_day
from tidemark.functions.numeric import finite_or_null
from tidemark.operators.bars import PRICE_COLUMNS, stored_candidates
from tidemark.schemas import BAR_COLUMNS

MIN_DATES = 20  # a source with fewer usable closes says too little about adjustments

# Every download carries a year, so closes are many. Their number of partitions is
# given outright: adaptive execution would join them to about one per core, and a
# task would hold more the longer downloads go on.
CLOSES_PER_PARTITION = 500_000


def _run() -> Column:
    """Sources in order: stored rows (both null) first, then downloads as fetched."""
    return F.struct("fetched_at", "run_id").alias("run")


def partitions_for(closes: int, least: int = 1) -> int:
    """How many partitions keep a task's share of so many closes small."""
    return max(least, -(-closes // CLOSES_PER_PARTITION))


def source_closes(stored: DataFrame, downloads: DataFrame, partitions: int = 1) -> DataFrame:
    """Each source's close per date: code, run, date, close.

    A close that is not a finite number above 0 is null. Of several usable closes
    for one date of a source, the least counts. ``partitions`` comes from
    ``partitions_for``.
    """
    rows = (stored_candidates(stored).select("code", _run(), "date", "close").unionByName(
        downloads.where(F.col("date").isNotNull()).select(
            code_of_ticker(F.col("ticker")).alias("code"), _run(), "date",
            finite_or_null(F.col("close")).alias("close"))))
    return (rows.repartition(partitions, "code", "run").groupBy("code", "run", "date")
            .agg(F.min(F.when(F.col("close") > 0, F.col("close"))).alias("close")))


def with_next_source(sources: DataFrame) -> DataFrame:
    """``sources`` (code, run) plus next, the following one of the same code."""
    by_day = sources.withColumn("_day", utc_day(F.col("run.fetched_at")))
    days = by_day.groupBy("code", "_day").agg(F.min("run").alias("_first"))
    days = days.select("code", F.col("_day").alias("_of"), F.lead("_first").over(
        Window.partitionBy("code").orderBy("_day")).alias("_later"))
    within = Window.partitionBy("code", "_day").orderBy("run")
    by_day = by_day.withColumn("_next", F.lead("run").over(within)).withColumnRenamed("code", "_code")
    return (by_day.join(days, (F.col("code") == F.col("_code")) & F.col("_day").eqNullSafe(F.col("_of")))
            .select("code", "run", F.coalesce("_next", "_later").alias("next")))


def source_levels(closes: DataFrame, partitions: int = 1, min_dates: int = MIN_DATES) -> DataFrame:
    """What each source's prices must be multiplied by: code, run, level.

    The newest source has level 1. Between two neighbours, the median ratio of
    their closes on common dates counts, 1 if they have none. Sources with usable
    closes on fewer than ``min_dates`` dates are skipped, and take the level of
    the next one that is not. ``closes`` is read three times, so it should be stored;
    ``partitions`` is what it was made with.
    """
    sources = closes.groupBy("code", "run").agg(F.count("close").alias("_dates"))
    pairs = with_next_source(sources.where(F.col("_dates") >= min_dates).select("code", "run")).where(
        F.col("next").isNotNull())
    usable = closes.where("close is not null")
    same_date = [partitions, "code", "next", "date"]
    own = usable.repartition(partitions, "code", "run").join(pairs, ["code", "run"]).repartition(*same_date)
    later = usable.select("code", F.col("run").alias("next"), "date",
                          F.col("close").alias("_later")).repartition(*same_date)
    ratios = (own.join(later, ["code", "next", "date"])
              .select("code", "run", (F.col("_later") / F.col("close")).alias("_ratio")))
    steps = ratios.repartition(partitions, "code", "run").groupBy("code", "run").agg(F.median("_ratio").alias("_step"))
    steps = (sources.select("code", "run", utc_day(F.col("run.fetched_at")).alias("_day"))
             .join(steps, ["code", "run"], "left").withColumn("_step", F.coalesce("_step", F.lit(1.0))))
    # Backwards in time: this day's steps from the source on, then all later days'.
    days = steps.groupBy("code", "_day").agg(F.product("_step").alias("_step"))
    later_days = Window.partitionBy("code").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("code").alias("_code"), F.col("_day").alias("_of"),
                       F.coalesce(F.product("_step").over(later_days), F.lit(1.0)).alias("_after"))
    same_day = (Window.partitionBy("code", "_day").orderBy(F.desc("run"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (steps.withColumn("_step", F.product("_step").over(same_day))
            .join(days, (F.col("code") == F.col("_code")) & F.col("_day").eqNullSafe(F.col("_of")))
            .select("code", "run", (F.col("_step") * F.col("_after")).alias("level")))


def level_prices(bars: DataFrame, levels: DataFrame) -> DataFrame:
    """Bars with their prices on their security's newest level, and that factor.

    ``bars`` has the columns of ``bars.merge_first_seen``.
    """
    moved = bars.withColumn("run", _run()).join(levels, ["code", "run"], "left").withColumn(
        "level", F.coalesce("level", F.lit(1.0)))
    prices = {c: F.col(c) * F.col("level") for c in PRICE_COLUMNS}
    return moved.select(*[prices[c].alias(c) if c in prices else F.col(c) for c in BAR_COLUMNS], "level")
