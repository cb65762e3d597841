"""Calendar helpers: ISO date validation, UTC days and the next weekday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(text: Column) -> Column:
    """The date written as YYYY-MM-DD, null unless it is a real calendar date."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def next_weekday(day: Column) -> Column:
    """First Monday-to-Friday date after ``day``; holidays are ignored."""
    dow = F.dayofweek(day)  # 1 = Sunday ... 6 = Friday, 7 = Saturday
    return F.date_add(day, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))
