"""Run monitoring: market breadth, download coverage and run counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day


def return_quantiles_by_date(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: securities with a return and approximate return quartiles.

    percentile_approx is a mergeable sketch, so each date's quartiles are
    built from partial sketches rather than one task sorting the date.
    """
    qs = F.percentile_approx("return", [0.25, 0.5, 0.75], accuracy)
    per = (features.where(F.col("return").isNotNull()).groupBy("date")
           .agg(F.count(F.lit(1)).alias("securities"), qs.alias("q")))
    return per.select("date", "securities", F.col("q")[0].alias("q25"),
                      F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def download_coverage(downloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC fetch day: rows, distinct runs (exact) and distinct tickers
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (downloads.groupBy(utc_day(F.col("fetched_at")).alias("fetch_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("run_id").alias("runs"),
                 F.approx_count_distinct("ticker", rsd).alias("tickers")))


def one_row_counts(**counts: DataFrame) -> DataFrame:
    """One row of named counts from one-row, one-column count frames.

    The counts are stacked as (name, value) rows and pivoted by a single
    aggregation, so no join is needed.
    """
    frames = [df.select(F.lit(name).alias("name"), F.col(df.columns[0]).cast("bigint").alias("value"))
              for name, df in counts.items()]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("name") == n, F.col("value"))), F.lit(0))
                         .cast("bigint").alias(n) for n in counts])
