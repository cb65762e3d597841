"""Continuous forecast history from the scanner's forecast log.

Each micro-batch keeps, per (symbol, target_date), its forecast with the
latest run_at (then larger forecast_id) and writes it to its batch folder.
The history is the same selection over all batches: a max, so arrival order
does not matter and a forecast delivered again in a later batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import ledger as led
from tidemark.sources.tables import read_stream, read_table
from tidemark.streaming.batchlog import read_batches, write_batch

RECORD_COLUMNS = led.HISTORY_COLUMNS + ["run_at", "forecast_id"]


def batch_records(batch: DataFrame) -> DataFrame:
    """Per key, the batch's winning record with its precedence columns."""
    recs = led.log_forecasts(batch)
    payload = [c for c in RECORD_COLUMNS if c not in led.KEY]
    return (recs.groupBy(*led.KEY).agg(F.max(F.struct("run_at", "forecast_id", *[
        c for c in payload if c not in ("run_at", "forecast_id")])).alias("w"))
        .select(*led.KEY, *[F.col(f"w.{c}").alias(c) for c in payload]))


def start(spark: SparkSession, tables: str, table_root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, tables, "forecast_log", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_records(batch), f"{table_root}/forecasts", batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def history_table(spark: SparkSession, tables: str, table_root: str) -> DataFrame:
    """The current forecast history from all batches."""
    sample = batch_records(read_table(spark, tables, "forecast_log").limit(0))
    rows = read_batches(spark, f"{table_root}/forecasts", sample.schema)
    return led.latest_per_key(rows.select(*sample.columns))
