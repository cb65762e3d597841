"""The forecast ledger: forecast history, reconciliation and accuracy.

History holds one forecast per (symbol, target_date); the evaluation ledger
holds one reconciled forecast per key and never revises it. Both are
upserted with anti-joins and partial aggregates keyed by (symbol,
target_date), so reruns are idempotent and no key's rows meet in one task
beyond the few copies a key can have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import TPEX, TWSE, code_of_ticker, normalize_symbol
from tidemark.functions.dates import next_weekday, utc_day
from tidemark.operators.ranking import global_positions
from tidemark.operators.scan import forecast_fields
from tidemark.schemas import DELAYED_COLUMNS, EVALUATION_COLUMNS, HISTORY_COLUMNS, SETTLEMENT_COLUMNS

KEY = ["symbol", "target_date"]


def log_forecasts(log: DataFrame) -> DataFrame:
    """Scan-log rows as forecast records, before one-per-key selection.

    Keeps run_at and forecast_id for precedence. Copies (same forecast_id)
    are harmless: they are identical rows and lose or win together.
    """
    day = utc_day(F.col("run_at"))
    return log.select(
        day.alias("prediction_date"), next_weekday(day).alias("target_date"),
        normalize_symbol(F.col("symbol")).alias("symbol"),
        "today_close", "predicted_close",
        *forecast_fields(F.col("today_close"), F.col("predicted_close")),
        "run_at", "forecast_id")


def latest_per_key(records: DataFrame) -> DataFrame:
    """One record per (symbol, target_date): latest run_at, then the larger
    forecast_id. A max over a struct, combined map-side."""
    payload = [c for c in HISTORY_COLUMNS if c not in KEY]
    return (records.groupBy(*KEY)
            .agg(F.max(F.struct("run_at", "forecast_id", *payload)).alias("w"))
            .select(*[F.col(c) if c in KEY else F.col(f"w.{c}").alias(c) for c in HISTORY_COLUMNS]))


def forecast_history(log: DataFrame) -> DataFrame:
    return latest_per_key(log_forecasts(log))


def upsert_new_wins(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Existing rows whose key is not in ``incoming``, plus all of ``incoming``."""
    kept = existing.join(incoming.select(*key), key, "left_anti").select(*existing.columns)
    return kept.unionByName(incoming)


def upsert_keep_existing(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """All existing rows, plus incoming rows whose key is new."""
    return existing.unionByName(incoming.join(existing.select(*key), key, "left_anti"))


def evaluate(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile forecasts with the close on exactly their target date.

    Forecasts without a non-null close for their code on that date stay
    pending and give no row. ``bars`` has one row per (code, date).
    """
    return _reconciled(history.withColumn("actual_date", F.col("target_date")), bars).select(*EVALUATION_COLUMNS)


def settle_holidays(pending: DataFrame, next_sessions: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile pending forecasts whose target date was a holiday of their
    exchange with the close of its next session.

    ``next_sessions`` holds market, date and session_date, one row per holiday,
    and is broadcast. Forecasts without a close on that session give no row.
    """
    market = F.when(F.col("symbol").endswith(".TWO"), F.lit(TPEX)).otherwise(F.lit(TWSE))
    moved = (pending.withColumn("market", market)
             .join(F.broadcast(next_sessions.withColumnRenamed("date", "target_date")), ["market", "target_date"])
             .withColumnRenamed("session_date", "actual_date"))
    return _reconciled(moved, bars).withColumnRenamed("actual_date", "session_date").select(*SETTLEMENT_COLUMNS)


def settle_delayed(pending: DataFrame, bars: DataFrame, max_days: int = 10) -> DataFrame:
    """Reconcile pending forecasts whose security had no close on the target
    date, as after a suspension, with its next close within ``max_days``.

    Forecasts and closes of a security are merged into one list, newest date
    first, in which each forecast takes the last close passed before it. So
    neither side is joined by a range of dates, and a security's list has no more
    rows than it has trading days and forecasts. Forecasts without such a close
    stay pending and give no row.
    """
    close = F.struct(F.col("date").alias("settled_date"), F.col("close").alias("actual_close"))
    waiting = pending.select(code_of_ticker(F.col("symbol")).alias("_code"), F.col("target_date").alias("_date"),
                             F.struct(*pending.columns).alias("_forecast"))
    closes = bars.where(F.col("close").isNotNull()).select(F.col("code").alias("_code"), F.col("date").alias("_date"),
                                                           close.alias("_close"))
    # On one date forecasts come first, so none sees a close of its own date.
    later = (Window.partitionBy("_code").orderBy(F.desc("_date"), F.col("_close").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (waiting.unionByName(closes, allowMissingColumns=True)
             .withColumn("_next", F.last("_close", ignorenulls=True).over(later))
             .where(F.col("_forecast").isNotNull()).select("_forecast.*", "_next.*")
             .withColumn("waited_days", F.datediff("settled_date", "target_date")))
    return compared(found.where(F.col("waited_days") <= max_days)).select(*DELAYED_COLUMNS)


def _reconciled(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Forecasts compared with the close on their ``actual_date``."""
    h = history.withColumn("_code", code_of_ticker(F.col("symbol")))
    b = bars.where(F.col("close").isNotNull()).select(
        F.col("code").alias("_code"), F.col("date").alias("actual_date"),
        F.col("close").alias("actual_close"))
    return compared(h.join(b, ["_code", "actual_date"]))


def compared(found: DataFrame) -> DataFrame:
    """``found``, forecasts with their actual_close, plus how right they were."""
    abs_err = F.abs(F.col("predicted_close") - F.col("actual_close"))
    actual_dir = F.when(F.col("actual_close") >= F.col("today_close"), F.lit("UP")).otherwise(F.lit("DOWN"))
    return found.select(
        "*", actual_dir.alias("actual_direction"),
        F.when(F.col("predicted_direction") == actual_dir, 1).otherwise(0).cast("int")
        .alias("direction_correct"),
        abs_err.alias("abs_error"),
        F.try_divide(abs_err, F.col("actual_close")).alias("pct_error"))


def reconcile(history: DataFrame, bars: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Upsert newly reconcilable forecasts into the evaluation ledger.

    Only pending keys are evaluated; evaluated keys are never revised, so a
    rerun changes nothing.
    """
    if ledger is None:
        return evaluate(history, bars)
    pending_hist = history.join(ledger.select(*KEY), KEY, "left_anti")
    return upsert_keep_existing(ledger, evaluate(pending_hist, bars), KEY)


def pending_forecasts(history: DataFrame, evaluation: DataFrame) -> DataFrame:
    """History rows whose key has no evaluation yet."""
    return history.join(evaluation.select(*KEY), KEY, "left_anti").select(*history.columns)


def with_outcomes(history: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Every recorded forecast with its reconciliation, null while pending."""
    done = evaluation.select(*KEY, F.lit(True).alias("_done"), "actual_close", "direction_correct", "pct_error")
    return history.join(done, KEY, "left").select(
        *HISTORY_COLUMNS, F.coalesce("_done", F.lit(False)).alias("evaluated"),
        "actual_close", "direction_correct", "pct_error")


def accuracy_summary(evaluation: DataFrame) -> DataFrame:
    """Count, MAE, MAPE x 100, direction accuracy x 100, and accuracy over
    the last 7 and 30 days before the newest target date.

    Rows are first reduced per target date (one row per calendar date), so
    finding the newest date and the windows never needs the whole ledger in
    one place.
    """
    per_day = evaluation.groupBy("target_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("abs_error").alias("s_abs"), F.count("abs_error").alias("n_abs"),
        F.sum("pct_error").alias("s_pct"), F.count("pct_error").alias("n_pct"),
        F.sum("direction_correct").alias("s_dir"), F.count("direction_correct").alias("n_dir"))
    newest = F.max("target_date").over(Window.partitionBy(F.lit(1)))
    marked = per_day.withColumn("_m", newest)
    in7 = F.col("target_date") >= F.date_sub(F.col("_m"), 7)
    in30 = F.col("target_date") >= F.date_sub(F.col("_m"), 30)
    return marked.agg(
        (F.try_divide(F.sum("s_abs"), F.sum("n_abs"))).alias("mae"),
        (F.try_divide(F.sum("s_pct"), F.sum("n_pct")) * 100).alias("mape"),
        (F.try_divide(F.sum("s_dir").cast("double"), F.sum("n_dir")) * 100).alias("direction_acc"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"),
        (F.try_divide(F.sum(F.when(in7, F.col("s_dir"))).cast("double"),
                      F.sum(F.when(in7, F.col("n_dir")))) * 100).alias("last_7_acc"),
        (F.try_divide(F.sum(F.when(in30, F.col("s_dir"))).cast("double"),
                      F.sum(F.when(in30, F.col("n_dir")))) * 100).alias("last_30_acc"))


def latest_evaluation(evaluation: DataFrame) -> DataFrame:
    """Per code, the evaluation with the greatest target date (ties: the
    smallest symbol)."""
    far = F.lit("9999-12-31").cast("date")
    key = F.struct(F.datediff(far, F.col("target_date")).alias("_age"), F.col("symbol").alias("_s"))
    payload = F.struct(*[F.col(c) for c in EVALUATION_COLUMNS])
    return (evaluation.withColumn("code", code_of_ticker(F.col("symbol")))
            .groupBy("code").agg(F.min(F.struct(key.alias("k"), payload.alias("v"))).alias("w"))
            .select("code", *[F.col(f"w.v.{c}").alias(c) for c in EVALUATION_COLUMNS]))


def forecast_skill(evaluation: DataFrame) -> DataFrame:
    """Per code, how much nearer forecasts come than today's close would have.

    skill is 1 for perfect forecasts, 0 for those no better than assuming no
    change, and null where the close never changed. Rows whose close today is 0, a
    failed reading, do not count.
    """
    rows = evaluation.where(F.col("today_close") > 0)
    actual = F.col("actual_close")
    return (rows.groupBy(code_of_ticker(F.col("symbol")).alias("code"))
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("predicted_close") - actual)).alias("mae"),
                 F.avg(F.abs(F.col("today_close") - actual)).alias("naive_mae"))
            .withColumn("skill", 1 - F.try_divide("mae", "naive_mae")))


def ledger_listing(evaluation: DataFrame) -> DataFrame:
    """All evaluations, newest target date first, with a global position."""
    ranked = global_positions(evaluation.withColumn("code", code_of_ticker(F.col("symbol"))),
                              "target_date", F.col("target_date").desc(), [F.col("symbol").asc()])
    return ranked.select("position", "code", "symbol", "target_date", "predicted_close",
                         "actual_close", "direction_correct", "abs_error", "pct_error")


def security_forecasts(history: DataFrame, code: str) -> DataFrame:
    """One security's forecasts, newest target date first."""
    mine = history.where(code_of_ticker(F.col("symbol")) == F.lit(code))
    ranked = global_positions(mine, "target_date", F.col("target_date").desc(),
                              [F.col("symbol").asc()])
    return ranked.select("position", *HISTORY_COLUMNS)


def most_forecast_code(history: DataFrame) -> str | None:
    """The code with the most forecasts in ``history`` (ties: smallest)."""
    top = (history.groupBy(code_of_ticker(F.col("symbol")).alias("code"))
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("code")).first())
    return top["code"] if top else None


def pct_error_quantiles(evaluation: DataFrame, levels=(0.5, 0.9, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of pct_error (rank error at most 1/accuracy)."""
    qs = F.percentile_approx("pct_error", list(levels), accuracy)
    one = evaluation.where(F.col("pct_error").isNotNull()).agg(qs.alias("v"))
    levels_col = F.array(*[F.lit(float(q)) for q in levels])
    return one.select(F.posexplode(levels_col).alias("i", "q"), "v").select(
        "q", F.when(F.col("v").isNull(), F.lit(None).cast("double"))
        .otherwise(F.element_at("v", F.col("i") + 1)).alias("value"))


def ledger_replay(log: DataFrame, history: DataFrame, evaluation: DataFrame,
                  bars: DataFrame) -> DataFrame:
    """Ledger state at the end of each calendar day.

    recorded: history keys with a forecast run by that day; evaluated:
    recorded keys whose reconciling bar was known by that day (a stored bar
    always, a download once fetched); pending = recorded - evaluated;
    direction_acc over the keys evaluated so far. Each key contributes one
    event per measure on the day it first counts; days come from a bounded
    calendar and running sums over it.
    """
    first_run = (log_forecasts(log).groupBy(*KEY)
                 .agg(F.min("prediction_date").alias("rec_day")))
    keys = history.select(*KEY, "prediction_date").join(first_run, KEY)
    bar_known = bars.select(
        F.col("code").alias("_code"), F.col("date").alias("target_date"),
        F.when(F.col("source") == "stored", F.lit(None).cast("date"))
        .otherwise(utc_day(F.col("fetched_at"))).alias("bar_day"))
    ev = (evaluation.select(*KEY, "direction_correct")
          .withColumn("_code", code_of_ticker(F.col("symbol")))
          .join(bar_known, ["_code", "target_date"])
          .join(keys, KEY)
          .select(F.greatest("rec_day", F.coalesce("bar_day", "rec_day")).alias("day"),
                  "direction_correct"))
    rec_daily = keys.groupBy(F.col("rec_day").alias("day")).agg(F.count(F.lit(1)).alias("rec"))
    ev_daily = ev.groupBy("day").agg(F.count(F.lit(1)).alias("ev"),
                                     F.sum("direction_correct").alias("ok"))
    # A key may have had forecasts before the first day that is shown, replaced
    # since: the sums start with the first of those.
    span = keys.agg(F.min("prediction_date").alias("lo"), F.min("rec_day").alias("first"),
                    F.max("target_date").alias("hi"))
    days = span.select("lo", F.explode(F.sequence(F.least("lo", "first"), "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = (days.join(rec_daily, "day", "left").join(ev_daily, "day", "left")
             .select("day", "lo",
                     F.sum(F.coalesce("rec", F.lit(0))).over(running).alias("recorded"),
                     F.sum(F.coalesce("ev", F.lit(0))).over(running).alias("evaluated"),
                     F.sum(F.coalesce("ok", F.lit(0))).over(running).alias("_ok")))
    return daily.where("day >= lo").select(
        "day", F.col("recorded").cast("bigint"), F.col("evaluated").cast("bigint"),
        (F.col("recorded") - F.col("evaluated")).cast("bigint").alias("pending"),
        (F.try_divide(F.col("_ok").cast("double"), F.col("evaluated").cast("double")) * 100)
        .alias("direction_acc"))


