"""Forecast ledger plans: record forecasts, reconcile them, summarise.

Inputs: ``forecast_log`` (the scanner's forecasts) and the bar tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ledger as led
from tidemark.operators import scan
from tidemark.operators.sessions import next_sessions
from tidemark.plans.common import load, write_and_read
from tidemark.plans.market import bars, checkpointed_bars
from tidemark.schemas import EVALUATION_COLUMNS, HISTORY_COLUMNS
from tidemark.session import new_output_dir
from tidemark.sources import files


def forecast_history(spark: SparkSession, tables: str) -> DataFrame:
    """One forecast per (symbol, target_date) from the whole forecast log."""
    return led.forecast_history(load(spark, tables, "forecast_log"))


def forecast_record_job(spark: SparkSession, tables: str, out: str | None = None,
                        history: str | None = None) -> DataFrame:
    """Stamp every logged forecast and upsert it into the forecast history.

    ``history`` is the path of the current history table, if any; new rows
    win their keys. The result is written to ``out`` (a new version, so the
    table being read is never overwritten) and returned.
    """
    if history and out and history.rstrip("/") == out.rstrip("/"):
        raise ValueError("write the upserted history to a new path, not over the one being read")
    incoming = forecast_history(spark, tables)
    merged = incoming
    if history:
        merged = led.upsert_new_wins(spark.read.parquet(history).select(*HISTORY_COLUMNS),
                                     incoming, led.KEY)
    return write_and_read(spark, merged, "forecast_history", out)


def evaluation(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """Reconciled forecasts for the whole history (not written)."""
    merged = bar_table if bar_table is not None else bars(spark, tables)
    return led.evaluate(forecast_history(spark, tables), merged)


def forecast_evaluation_job(spark: SparkSession, tables: str, out: str | None = None,
                            ledger: str | None = None) -> DataFrame:
    """Reconcile pending forecasts with the close on their target date and
    upsert the evaluation ledger; evaluated keys are never revised."""
    if ledger and out and ledger.rstrip("/") == out.rstrip("/"):
        raise ValueError("write the upserted ledger to a new path, not over the one being read")
    current = spark.read.parquet(ledger).select(*EVALUATION_COLUMNS) if ledger else None
    merged = led.reconcile(forecast_history(spark, tables), bars(spark, tables), current)
    return write_and_read(spark, merged, "evaluation", out)


def pending_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded forecasts not yet reconciled."""
    return led.pending_forecasts(forecast_history(spark, tables), evaluation(spark, tables))


def holiday_settlement_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Settle forecasts for exchange holidays on the next session's close and
    write them apart from the evaluation ledger, which leaves them pending."""
    merged = checkpointed_bars(spark, tables)
    history = forecast_history(spark, tables)
    pending = led.pending_forecasts(history, led.evaluate(history, merged))
    settled = led.settle_holidays(pending, next_sessions(load(spark, tables, "exchange_holidays")), merged)
    return write_and_read(spark, settled, "holiday_settlements", out)


def delayed_settlement_job(spark: SparkSession, tables: str, max_days: int = 10,
                           out: str | None = None) -> DataFrame:
    """Settle forecasts whose security had no close on the target date on its
    next close within ``max_days``, and write them apart from the evaluation
    ledger, which leaves them pending."""
    merged = checkpointed_bars(spark, tables)
    history = forecast_history(spark, tables)
    pending = led.pending_forecasts(history, led.evaluate(history, merged))
    return write_and_read(spark, led.settle_delayed(pending, merged, max_days), "delayed_settlements", out)


def daily_cycle(spark: SparkSession, predictions: DataFrame, bar_table: DataFrame, run_date: str,
                history: str, ledger: str, out: str | None = None) -> DataFrame:
    """Close one day: add a scan's forecasts to the history, reconcile what is
    due, and return every recorded forecast with its outcome.

    ``history`` and ``ledger`` are the paths of the current tables; one not
    written yet counts as empty. Their next versions are written to
    ``forecast_history/`` and ``evaluation/`` below ``out``. New forecasts win
    their keys, evaluations are never revised, and a second run for the same
    day on the new versions changes nothing.
    """
    out = out or new_output_dir(spark, "cycle")
    recorded = led.upsert_new_wins(files.read_or_empty(spark, history, files.HISTORY_SCHEMA),
                                   scan.scan_forecasts(predictions, run_date), led.KEY)
    recorded = write_and_read(spark, recorded, "forecast_history", f"{out}/forecast_history")
    evaluated = led.reconcile(recorded, bar_table, files.read_or_empty(spark, ledger, files.EVALUATION_SCHEMA))
    evaluated = write_and_read(spark, evaluated, "evaluation", f"{out}/evaluation")
    return led.with_outcomes(recorded, evaluated)


def accuracy_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Errors and direction accuracy over the ledger, overall and recent."""
    return led.accuracy_summary(evaluation(spark, tables))


def latest_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Each security's most recent reconciled forecast."""
    return led.latest_evaluation(evaluation(spark, tables))


def forecast_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Per security, whether forecasts beat assuming that the close stays as it is."""
    return led.forecast_skill(evaluation(spark, tables))


def ledger_listing(spark: SparkSession, tables: str) -> DataFrame:
    """All reconciled forecasts, newest target date first."""
    return led.ledger_listing(evaluation(spark, tables))


def security_forecasts(spark: SparkSession, tables: str, code: str | None = None) -> DataFrame:
    """One security's recorded forecasts, newest target date first.

    Without a code, the security with the most recorded forecasts (ties: the
    smallest code) is shown, as the dashboard opens on it.
    """
    history = forecast_history(spark, tables)
    if code is None:
        code = led.most_forecast_code(history)
    return led.security_forecasts(history, code)


def pct_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of percentage error."""
    return led.pct_error_quantiles(evaluation(spark, tables))


def ledger_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Day-by-day replay of recorded, reconciled and pending forecasts."""
    log = load(spark, tables, "forecast_log")
    history = led.forecast_history(log)
    merged = checkpointed_bars(spark, tables)
    ev = led.evaluate(history, merged)
    return led.ledger_replay(log, history, ev, merged)
