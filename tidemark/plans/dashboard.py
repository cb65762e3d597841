"""Dashboard plans: watchlists, cards, security detail.

The dashboard reads the predictions a scan wrote; ``predictions`` arguments
take that table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as bar_ops
from tidemark.operators import detail
from tidemark.operators import ledger as led
from tidemark.operators import universe as uni_ops
from tidemark.operators import watchlist as wl
from tidemark.plans import jobs
from tidemark.plans.common import load, write_and_read, write_table
from tidemark.plans.ledger import evaluation
from tidemark.plans.market import checkpointed_bars, saved_or_built_universe, universe
from tidemark.plans.refresh import levelled_bars
from tidemark.session import new_output_dir


def _listed(spark: SparkSession, tables: str, saved: str | None) -> DataFrame:
    """The saved universe, or one built and saved: plans read it several times."""
    if saved:
        return saved_or_built_universe(spark, tables, saved)
    return write_and_read(spark, universe(spark, tables), "universe")


def watchlist_state(spark: SparkSession, tables: str) -> DataFrame:
    """Each dashboard session's pinned codes, rebuilt from pin events."""
    return wl.watchlist_state(load(spark, tables, "pin_events"), universe(spark, tables))


def watchlist_snapshot(spark: SparkSession, tables: str, predictions: DataFrame, bar_table: DataFrame | None = None,
                       saved_universe: str | None = None) -> DataFrame:
    """Card data for every pinned security of every session."""
    u = _listed(spark, tables, saved_universe)
    return wl.watchlist_snapshot(wl.watchlist_state(load(spark, tables, "pin_events"), u), u,
                                 predictions, load(spark, tables, "industry_weights"),
                                 led.latest_evaluation(evaluation(spark, tables, bar_table)))


def watchlist_performance(spark: SparkSession, tables: str) -> DataFrame:
    """What each session's pinned securities have gained since they were pinned,
    on one price level, so that dividends and splits don't count as losses."""
    pinned = wl.pinned_codes(load(spark, tables, "pin_events"), universe(spark, tables))
    closes = write_and_read(spark, levelled_bars(spark, tables).select("code", "date", "close"), "levelled_closes")
    return wl.watchlist_performance(pinned, closes)


def security_detail(spark: SparkSession, tables: str, predictions: DataFrame, bar_table: DataFrame | None = None,
                    saved_universe: str | None = None) -> DataFrame:
    """Detail view for every security from its best price source."""
    u = _listed(spark, tables, saved_universe)
    stored = load(spark, tables, "stored_bars")
    # Saved: the choice of source and the indicators both read it.
    latest_run = write_and_read(spark, bar_ops.latest_run_bars(u, load(spark, tables, "bar_downloads")),
                                "latest_run")
    choice = write_and_read(spark, bar_ops.best_price_source(u, stored, latest_run), "price_source")
    return detail.security_detail(u, choice, stored, latest_run, predictions,
                                  led.latest_evaluation(evaluation(spark, tables, bar_table)))


def industry_weight_table(spark: SparkSession, tables: str) -> DataFrame:
    """Universe industries with the user's weight (1.0 when unset); the
    weights table has one row per industry and is broadcast."""
    weights = F.broadcast(load(spark, tables, "industry_weights"))
    inds = uni_ops.industry_list(universe(spark, tables))
    return (inds.join(weights, "industry", "left")
            .select("industry", "position", F.coalesce("weight", F.lit(1.0)).alias("weight")))


def dashboard_job(spark: SparkSession, tables: str, out: str | None = None,
                  predictions: str | None = None) -> DataFrame:
    """Materialise every table the dashboard serves and return the cards.

    Writes below ``out``: ``cards`` (watchlist cards of every session),
    ``detail`` (per-security detail), ``accuracy`` (ledger accuracy summary),
    ``ledger`` (reconciled forecasts, newest first) and ``industries`` (the
    weighting list). ``predictions`` is the path of a scan's predictions;
    without it the daily scan runs first with the trained models.
    """
    out = out or new_output_dir(spark, "dashboard")
    preds = (spark.read.parquet(predictions) if predictions
             else jobs.daily_scan_job(spark, tables, f"{out}/scan"))
    merged = checkpointed_bars(spark, tables)
    ev = evaluation(spark, tables, merged)
    write_table(universe(spark, tables), f"{out}/universe")
    write_table(security_detail(spark, tables, preds, merged, f"{out}/universe"), f"{out}/detail")
    write_table(led.accuracy_summary(ev), f"{out}/accuracy")
    write_table(led.ledger_listing(ev), f"{out}/ledger")
    write_table(industry_weight_table(spark, tables), f"{out}/industries")
    return write_and_read(spark, watchlist_snapshot(spark, tables, preds, merged, f"{out}/universe"), "cards",
                          f"{out}/cards")
