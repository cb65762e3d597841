"""Null-safe numeric helpers.

Spark's ``greatest``/``least`` skip nulls and ``NaN > x`` is true, so bounds and
comparisons here are written with ``when`` to keep null as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(x: Column) -> Column:
    """The value if it is a finite number, else null (NaN and ±inf too)."""
    bad = F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def bound(x: Column, limit: float) -> Column:
    """Clip to [-limit, limit]; null stays null."""
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x > limit, F.lit(limit))
            .when(x < -limit, F.lit(-limit))
            .otherwise(x))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
