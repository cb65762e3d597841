"""Dashboard watchlists rebuilt from pin and unpin events.

Per session, events apply in (event_time, event_id) order: 'add' pins a
listed code not already pinned, 'remove' unpins a pinned code, anything else
is ignored. For one (session, code) the outcome only depends on that pair's
events: the code ends pinned exactly when an 'add' follows its last
'remove', and the add that pinned it is the first such add. That turns the
replay into two keyed aggregations, with no per-session sequential loop and
no need to hold a session's events together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day


def _order_key():
    return F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("i"))


def pinned_codes(events: DataFrame, universe: DataFrame) -> DataFrame:
    """(session_id, code, pinned_at) for codes pinned after the last event;
    pinned_at is the (event_time, event_id) of the add that pinned it."""
    listed = F.broadcast(universe.select("code"))
    ev = (events.where(F.col("action").isin("add", "remove"))
          .join(listed, "code", "left_semi")
          .select("session_id", "code", "action", _order_key().alias("k")))
    last_remove = (ev.where(F.col("action") == "remove")
                   .groupBy("session_id", "code").agg(F.max("k").alias("last_remove")))
    adds = ev.where(F.col("action") == "add")
    after = (adds.join(last_remove, ["session_id", "code"], "left")
             .where(F.col("last_remove").isNull() | (F.col("k") > F.col("last_remove"))))
    return after.groupBy("session_id", "code").agg(F.min("k").alias("pinned_at"))


def watchlist_state(events: DataFrame, universe: DataFrame) -> DataFrame:
    """Each session's pinned codes with their 1-based pin order."""
    pinned = pinned_codes(events, universe)
    w = Window.partitionBy("session_id").orderBy("pinned_at")
    return pinned.select("session_id", "code",
                         F.row_number().over(w).cast("int").alias("position"))


def watchlist_snapshot(state: DataFrame, universe: DataFrame, predictions: DataFrame,
                       weights: DataFrame, latest_eval: DataFrame) -> DataFrame:
    """Card data per pinned security: prediction, weighted score, signal and
    the latest reconciliation. Every side but the watchlist is keyed by code
    and bounded by the universe, so each is broadcast."""
    uni = F.broadcast(universe.select("code", "name", "industry"))
    pred = F.broadcast(predictions.join(F.broadcast(universe.select("code")), "code", "left_semi")
                       .select("code", "prob_up", "pred_return", "signal"))
    w = F.broadcast(weights.select("industry", F.col("weight").alias("_w")))
    # Ledger codes come from free-text symbols; keeping listed codes bounds
    # this side by the universe before it is broadcast.
    listed_eval = latest_eval.join(F.broadcast(universe.select("code")), "code", "left_semi")
    ev = F.broadcast(listed_eval.select("code", F.col("direction_correct").alias("last_direction_correct"),
                                        F.col("abs_error").alias("last_abs_error")))
    out = (state.join(uni, "code", "left").join(pred, "code", "left")
           .join(w, "industry", "left").join(ev, "code", "left"))
    return out.select(
        "session_id", "code", "position", "name", "industry", "prob_up", "pred_return", "signal",
        F.coalesce("_w", F.lit(1.0)).alias("weight"),
        (F.col("prob_up") * F.coalesce("_w", F.lit(1.0))).alias("weighted_score"),
        "last_direction_correct", "last_abs_error")


def watchlist_performance(pinned: DataFrame, bars: DataFrame) -> DataFrame:
    """How each pinned security has done since it was pinned.

    ``pinned`` comes from ``pinned_codes``. A pin starts from the last close of a
    day before its own. Many sessions pin the same popular security, so the start is
    found once for each security and day: closes and those days are merged into one
    list per security, in which each day takes the last close passed before it.
    """
    pins = pinned.select("session_id", "code", F.col("pinned_at.t").alias("pinned_at"),
                         utc_day(F.col("pinned_at.t")).alias("_day"))
    closes = bars.where(F.col("close").isNotNull()).select(
        "code", F.col("date").alias("_day"), F.struct("date", "close").alias("_bar"))
    # On one date the day itself comes first, so it does not see its own close.
    before = (Window.partitionBy("code").orderBy("_day", F.col("_bar").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = (pins.select("code", "_day").distinct().unionByName(closes, allowMissingColumns=True)
              .withColumn("_start", F.last("_bar", ignorenulls=True).over(before))
              .where(F.col("_bar").isNull()).drop("_bar"))
    latest = closes.groupBy("code").agg(F.max("_bar").alias("_last"))
    return (pins.join(starts, ["code", "_day"], "left").join(latest, "code", "left")
            .select("session_id", "code", "pinned_at", F.col("_start.date").alias("pin_date"),
                    F.col("_start.close").alias("pin_close"), F.col("_last.date").alias("latest_date"),
                    F.col("_last.close").alias("latest_close"),
                    (F.try_divide("_last.close", "_start.close") - 1).alias("return_since")))
