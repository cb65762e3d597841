"""Dashboard watchlists kept current from a stream of pin events.

For one session and one code, the outcome depends only on that pair's
events: the code is pinned when an 'add' follows its latest 'remove', and
the add that pinned it is the first such add. State is therefore kept per
(session, code) in Spark's state store, and so in the stream's checkpoint:
the latest remove seen and the adds after it. An event's effect depends on
its time, not on when it arrives, so a late event is simply merged in; a
repeated event changes nothing because the state keeps a maximum and a set.
Keying by (session, code) spreads even a very busy session over many tasks.

After each batch every updated pair emits when it was pinned (or that it is
not pinned) to the batch folder; the current watchlists take each pair's
latest emission and number a session's pinned codes by pin time.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.sources.tables import read_stream
from tidemark.streaming.batchlog import read_batches, write_batch

# The state function runs in Python workers; shipping this module's code with
# it means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMIT_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("pinned_t", T.LongType()),
    T.StructField("pinned_id", T.LongType()),
])
STATE_SCHEMA = T.StructType([T.StructField("pair", T.StringType())])


def apply_events(state: dict, events: pd.DataFrame) -> dict:
    """Merge one (session, code)'s pin events into its state.

    ``state`` is {"r": latest remove key or None, "a": add keys after it};
    keys are [event_time in microseconds, event_id].
    """
    r, adds = state.get("r"), [list(a) for a in state.get("a", [])]
    for action, t, eid in zip(events["action"], events["t"], events["event_id"]):
        key = [int(t), int(eid)]
        if action == "remove":
            if r is None or key > r:
                r = key
        elif action == "add" and key not in adds:
            adds.append(key)
    if r is not None:
        adds = [a for a in adds if a > r]
    return {"r": r, "a": sorted(adds)}


def pinned_at(state: dict):
    """The key of the add that pinned the code, or None when not pinned."""
    return state["a"][0] if state["a"] else None


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    session_id, code = int(key[0]), key[1]
    pair = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        pair = apply_events(pair, pdf)
    state.update((json.dumps(pair),))
    pin = pinned_at(pair)
    yield pd.DataFrame({"session_id": [session_id], "code": [code],
                        "pinned_t": [pin[0] if pin else None],
                        "pinned_id": [pin[1] if pin else None]}).astype(
        {"pinned_t": "Int64", "pinned_id": "Int64"})


def start(spark: SparkSession, tables: str, universe: DataFrame, table_root: str,
          checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the watchlist stream; ``universe`` (bounded, broadcast) limits
    pins to listed codes."""
    events = read_stream(spark, tables, "pin_events", max_files_per_trigger)
    listed = F.broadcast(universe.select("code"))
    keyed = (events.where(F.col("action").isin("add", "remove"))
             .join(listed, "code", "left_semi")
             .select("session_id", "code", "action", "event_id",
                     F.unix_micros("event_time").alias("t")))
    pins = keyed.groupBy("session_id", "code").applyInPandasWithState(
        _update, EMIT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table_root}/pins", batch_id)

    writer = (pins.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def watchlists(spark: SparkSession, table_root: str) -> DataFrame:
    """Current watchlists: session_id, code, position (1-based pin order)."""
    rows = read_batches(spark, f"{table_root}/pins", EMIT_SCHEMA)
    latest = (rows.groupBy("session_id", "code")
              .agg(F.max(F.struct("batch_id", "pinned_t", "pinned_id")).alias("w"))
              .where(F.col("w.pinned_t").isNotNull()))
    order = Window.partitionBy("session_id").orderBy(F.col("w.pinned_t"), F.col("w.pinned_id"))
    return latest.select("session_id", "code", F.row_number().over(order).cast("int").alias("position"))
