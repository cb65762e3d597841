"""Continuous merge of vendor download batches into the saved daily bar table.

Downloads are read as a file stream. Each micro-batch is merged into the bar
table as a daily refresh is (see ``operators/refresh.py``): only the securities
it adds to or restates are written. The earliest fetch wins a bar, so a download
that arrives after a later fetch still wins its dates, and the table equals the
batch job's however the stream was cut into micro-batches. A micro-batch that is
replayed after a stop finds its step done, or starts it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import bars as bar_ops
from tidemark.operators import refresh
from tidemark.sources.tables import read_stream, read_table


def start(spark: SparkSession, tables: str, table_root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream over ``tables``/bar_downloads.

    ``table_root`` holds the bar table, which starts from the stored history;
    ``checkpoint`` holds the stream's progress, so a restart resumes where it
    stopped. One belongs to the other.
    """
    if not refresh.is_started(spark, table_root):
        none = read_table(spark, tables, "bar_downloads").limit(0)
        refresh.start_table(spark, table_root, bar_ops.merge_first_seen(read_table(spark, tables, "stored_bars"), none))
    stream = read_stream(spark, tables, "bar_downloads", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh.merge_downloads(batch.sparkSession, table_root, f"batch {batch_id}", batch)

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bar_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The bar table as of the last finished micro-batch."""
    return bar_ops.bar_columns(refresh.bar_table(spark, table_root))
