"""How far features have moved from the data that models were trained on."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 200


class EmptySideError(ValueError):
    """There are no rows before the cut-off date, or none after."""


def feature_drift(rows: DataFrame, features: list[str], cutoff: str, bins: int = BINS) -> DataFrame:
    """Per month from ``cutoff`` on and feature, the greatest gap between the shares
    of the month's rows and of the earlier rows that lie at or below any value.

    Rows are counted between quantiles of the earlier rows, and at these quantiles
    apart, so no table is sorted. Between two quantiles lies little more than 1 /
    ``bins`` of the earlier rows, which bounds the error. ``rows`` has one row per
    code and date and is read three times, so it should be stored. Columns: month,
    feature, rows, drift.
    """
    early = F.col("date") < F.lit(cutoff).cast("date")
    marks = [i / bins for i in range(bins + 1)]
    found = rows.where(early).agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(f, marks, 20 * bins).alias(f) for f in features]).first()
    if not found["n"] or rows.where(~early).isEmpty():
        raise EmptySideError(f"cut-off {cutoff} leaves a side empty")
    cuts = {f: sorted(set(found[f])) for f in features}
    inner = {f: [float("-inf"), *cuts[f], float("inf")] for f in features}
    binned = Bucketizer(splitsArray=[inner[f] for f in features], inputCols=features,
                        outputCols=[f"_{f}" for f in features]).transform(rows)

    def place(f: str):
        """Twice the number of quantiles at or below the value, less one if it is the last of them."""
        at = F.col(f"_{f}").cast("int")
        own = F.get(F.array(*map(F.lit, cuts[f])), at - 1)
        on_it = F.coalesce((F.col(f) == own).cast("int"), F.lit(0))
        return F.struct(F.lit(f).alias("feature"), (2 * at - on_it).alias("place"))

    month = F.when(~early, F.trunc("date", "month"))
    counted = (binned.select(month.alias("month"), F.explode(F.array(*map(place, features))).alias("x"))
               .groupBy("month", "x.feature", "x.place").count())
    # From here on, one row per month, feature and place: bounded by the calendar.
    months = counted.where("month is not null").select("month").distinct()
    grid = (F.broadcast(months).select("month", F.explode(F.create_map(*[
        x for f in features for x in (F.lit(f), F.lit(2 * len(cuts[f])))])).alias("feature", "last"))
        .select("month", "feature", F.explode(F.sequence(F.lit(0), "last")).alias("place")))
    now = counted.where("month is not null")
    then = counted.where("month is null").select("feature", "place", F.col("count").alias("earlier"))
    upto = Window.partitionBy("month", "feature").orderBy("place")
    whole = Window.partitionBy("month", "feature")
    share = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0)) / F.sum(c).over(whole)
    return (grid.join(now, ["month", "feature", "place"], "left").join(then, ["feature", "place"], "left")
            .select("month", "feature", F.sum("count").over(whole).alias("rows"),
                    F.abs(share("count") - share("earlier")).alias("gap"))
            .groupBy("month", "feature").agg(F.first("rows").alias("rows"), F.max("gap").alias("drift")))
