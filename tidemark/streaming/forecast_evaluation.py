"""Continuous reconciliation as new bars and new forecasts arrive.

Vendor downloads and the forecast log are read as one stream, keyed by security
and month: a bar by its own date, a forecast by its target date. For each date,
Spark's state store holds the bar seen first and the forecasts that still wait
for one, so a micro-batch looks at no earlier one. A forecast is settled as soon
as both are there, and never revised; what is settled goes to the batch's folder.

A month is dropped ``KEEP_DAYS`` after its end, once both streams are that far.
Downloads go back one year, so by then neither a first bar nor a forecast can
still come. Streams that are read far out of order need more days.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.codes import code_of_ticker
from tidemark.functions.numeric import finite_or_null
from tidemark.operators import bars as bar_ops
from tidemark.operators import ledger as led
from tidemark.operators.scan import forecast_fields
from tidemark.schemas import EVALUATION_COLUMNS
from tidemark.session import is_written
from tidemark.sources.files import EVALUATION_SCHEMA
from tidemark.sources.tables import read_stream, read_table
from tidemark.streaming.batchlog import read_batches, write_batch

# The state function runs in Python workers; shipping this module's code with
# it means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEEP_DAYS = 400
DAY_MS = 86_400_000

SETTLED_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("day", T.IntegerType()),
    T.StructField("prediction_day", T.IntegerType()), T.StructField("today_close", T.DoubleType()),
    T.StructField("predicted_close", T.DoubleType()), T.StructField("actual_close", T.DoubleType()),
])
STATE_SCHEMA = T.StructType([T.StructField("key", T.StringType())])


def settle(state: dict, bars: Iterable[list], forecasts: Iterable[list]) -> tuple[dict, list[list]]:
    """Merge one date's new bars and forecasts into its state; return what that settles.

    ``state`` is {"bar": [time, run, missing values, close], "open": {symbol:
    [time, id, prediction day, today's close, predicted close]}, "done":
    [symbols]}. The least bar and each symbol's greatest forecast count.
    """
    seen = [b for b in [state.get("bar"), *bars] if b]
    bar = min(seen, key=lambda b: (*b[:3], b[3] is not None, b[3] or 0.0), default=None)
    waiting, done = dict(state.get("open", {})), set(state.get("done", []))
    for symbol, *forecast in forecasts:
        if symbol not in done:
            waiting[symbol] = max(waiting.get(symbol, forecast), forecast)
    settled = []
    if bar and bar[3] is not None:
        settled = [[symbol, *forecast[2:], bar[3]] for symbol, forecast in sorted(waiting.items())]
        done.update(waiting)
        waiting = {}
    return {"bar": bar, "open": waiting, "done": sorted(done)}, settled


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    dates = json.loads(state.get[0]) if state.exists else {}
    rows = pd.concat(list(batches))
    # The first bar of each date is all that matters of this micro-batch's bars.
    order = ["bar_time", "bar_run", "bar_missing", "bar_close"]
    first = rows[rows["bar_time"].notna()].sort_values(order, na_position="first").drop_duplicates("day")
    bars = {day: [int(t), int(run), int(missing), None if pd.isna(close) else close]
            for day, t, run, missing, close in first[["day", *order]].itertuples(index=False)}
    forecasts = {}
    for day, symbol, t, *numbers in rows.loc[rows["symbol"].notna(), [
            "day", "symbol", "time", "id", "prediction_day", "today_close", "predicted_close"]].itertuples(index=False):
        forecasts.setdefault(day, []).append([symbol, int(t), int(numbers[0]), int(numbers[1]), *numbers[2:]])
    found = []
    for day in sorted({*bars, *forecasts}):
        dates[str(day)], settled = settle(dates.get(str(day), {}), [bars.get(day)], forecasts.get(day, []))
        found += [[symbol, day, *rest] for symbol, *rest in settled]
    expires = (int(key[1]) + 31) * DAY_MS
    if expires > state.getCurrentWatermarkMs():
        state.update((json.dumps(dates),))
        state.setTimeoutTimestamp(expires)
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=[f.name for f in SETTLED_SCHEMA])


def stored_closes(stored: DataFrame) -> DataFrame:
    """The stored bar that wins each date, whatever downloads say."""
    table = bar_ops.pick_winners(bar_ops.stored_candidates(stored), F.lit(0), latest=False)
    return table.select("code", F.unix_date("date").alias("day"), F.col("close").alias("bar_close"))


def events(downloads: DataFrame, log: DataFrame, stored: DataFrame, keep_days: int) -> DataFrame:
    """Bars and forecasts as rows of one stream: code, month (its first day), day...

    ``stored`` comes from ``stored_closes``; a forecast brings the stored bar of
    its date along.
    """
    delay = f"{keep_days} days"
    missing = sum((F.col(c).isNull().cast("int") for c in [*bar_ops.PRICE_COLUMNS, "volume"]), F.lit(0))
    prices = [finite_or_null(F.col(c)).alias(c) for c in bar_ops.PRICE_COLUMNS]
    bars = (downloads.withWatermark("fetched_at", delay).where(F.col("date").isNotNull())
            .select("ticker", "date", "fetched_at", "run_id", "volume", *prices)
            .select(code_of_ticker(F.col("ticker")).alias("code"), F.unix_date("date").alias("day"),
                    F.col("fetched_at").alias("seen_at"), F.unix_micros("fetched_at").alias("bar_time"),
                    F.col("run_id").alias("bar_run"), missing.alias("bar_missing"), F.col("close").alias("bar_close")))
    forecasts = led.log_forecasts(log.withWatermark("run_at", delay)).select(
        code_of_ticker(F.col("symbol")).alias("code"), F.unix_date("target_date").alias("day"),
        F.col("run_at").alias("seen_at"), "symbol", F.unix_micros("run_at").alias("time"), F.col("forecast_id").alias("id"),
        F.unix_date("prediction_date").alias("prediction_day"), "today_close", "predicted_close")
    earlier = stored.select("*", F.lit(-1).cast("bigint").alias("bar_time"),
                            F.lit(0).cast("bigint").alias("bar_run"), F.lit(0).alias("bar_missing"))
    rows = bars.unionByName(forecasts.join(earlier, ["code", "day"], "left"), allowMissingColumns=True)
    return rows.withColumn("month", F.unix_date(F.trunc(F.date_from_unix_date("day"), "month")))


def start(spark: SparkSession, tables: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True, keep_days: int = KEEP_DAYS) -> StreamingQuery:
    """Start reconciling; settled forecasts are written below ``root``.

    ``checkpoint`` holds the stream's progress and its state. The stored history
    is saved in ``root`` once and does not change after.
    """
    if not is_written(spark, f"{root}/stored"):
        stored_closes(read_table(spark, tables, "stored_bars")).write.mode("overwrite").parquet(f"{root}/stored")
    rows = events(read_stream(spark, tables, "bar_downloads", max_files_per_trigger),
                  read_stream(spark, tables, "forecast_log", max_files_per_trigger),
                  spark.read.schema("code string, day int, bar_close double").parquet(f"{root}/stored"), keep_days)
    settled = (rows.groupBy("code", "month")
               .applyInPandasWithState(_update, SETTLED_SCHEMA, STATE_SCHEMA, "append",
                                       GroupStateTimeout.EventTimeTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date("day")
        found = batch.select(
            "symbol", "today_close", "predicted_close", "actual_close", day.alias("target_date"), day.alias("actual_date"),
            F.date_from_unix_date("prediction_day").alias("prediction_date"),
            *forecast_fields(F.col("today_close"), F.col("predicted_close")))
        write_batch(led.compared(found).select(*EVALUATION_COLUMNS), f"{root}/evaluations", batch_id)

    writer = settled.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def evaluation_table(spark: SparkSession, root: str) -> DataFrame:
    """All forecasts settled so far; each is settled once."""
    return read_batches(spark, f"{root}/evaluations", EVALUATION_SCHEMA).select(*EVALUATION_COLUMNS)
