"""Daily bars: validation, merging stored history with vendor downloads.

Stored bars are the per-security history saved before the refresh period
(text dates, dirty). Vendor downloads return a year of bars per ticker per
run and restate earlier bars; one heavily watched ticker can hold a large
share of all download rows. Every merge here is a ``groupBy(code, date)``
with a min/max over a struct: a partial aggregate, so repeated downloads of a
hot ticker collapse map-side before the shuffle instead of piling into one
task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import code_of_ticker
from tidemark.functions.dates import iso_date, utc_day
from tidemark.functions.numeric import finite_or_null
from tidemark.functions.text import strip_ws
from tidemark.schemas import BAR_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Provenance columns kept on the internal bar table: which source won a bar
# and, for a download, when it was fetched.
SOURCE_STORED = "stored"
SOURCE_DOWNLOAD = "download"


def _clean_prices() -> list[Column]:
    return [finite_or_null(F.col(c)).alias(c) for c in PRICE_COLUMNS]


def stored_candidates(stored: DataFrame) -> DataFrame:
    """Valid stored rows as bar candidates (date a real YYYY-MM-DD date)."""
    day = iso_date(F.col("date"))
    return (stored.select(F.col("code"), day.alias("date"), *_clean_prices(), "volume",
                          F.lit(SOURCE_STORED).alias("source"),
                          F.lit(None).cast("timestamp").alias("fetched_at"),
                          F.lit(None).cast("bigint").alias("run_id"))
            .where(F.col("date").isNotNull()))


def _values() -> list[Column]:
    return [F.col(c) for c in PRICE_COLUMNS + ["volume"]]


def _win_key(priority: Column, latest: bool) -> Column:
    """What candidates are compared by; see ``pick_winners``."""
    nulls = sum((F.col(c).isNull().cast("int") for c in PRICE_COLUMNS + ["volume"]), F.lit(0))
    # Fewer missing values win among otherwise tied rows.
    completeness = -nulls if latest else nulls
    return F.struct(priority.alias("p"), F.col("fetched_at").alias("f"), F.col("run_id").alias("r"),
                    completeness.alias("n"), *_values(), "source")


def _stored_first() -> Column:
    return F.when(F.col("source") == SOURCE_STORED, 0).otherwise(1)


def pick_winners(candidates: DataFrame, priority: Column, latest: bool,
                 keys: tuple[str, str] = ("code", "date")) -> DataFrame:
    """One row per key (code, date): the candidate with the least (or
    greatest) (priority, fetched_at, run_id); the more complete row, then
    the bar values, break remaining ties so the result is deterministic."""
    key = _win_key(priority, latest)
    agg = F.max(key) if latest else F.min(key)
    return (candidates.groupBy(*keys).agg(agg.alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS + ["volume"]],
                    F.col("w.source").alias("source"), F.col("w.f").alias("fetched_at"),
                    F.col("w.r").alias("run_id")))


def download_winners(downloads: DataFrame, latest: bool) -> DataFrame:
    """Per (code, date) candidates from downloads, reduced per raw ticker first.

    Rows are first reduced to the earliest (or latest) row per (ticker as
    written, date), a partial aggregate that collapses a hot ticker's many
    re-downloads map-side; deriving the code from the ticker then runs once
    per reduced row instead of once per downloaded row.
    """
    rows = (downloads.where(F.col("date").isNotNull())
            .select("ticker", "date", *_clean_prices(), "volume",
                    F.lit(SOURCE_DOWNLOAD).alias("source"), "fetched_at", "run_id"))
    per_ticker = pick_winners(rows, F.lit(1), latest, keys=("ticker", "date"))
    return per_ticker.select(code_of_ticker(F.col("ticker")).alias("code"),
                             *[c for c in per_ticker.columns if c != "ticker"])


def by_code(candidates: DataFrame) -> DataFrame:
    """Hash-partition already reduced candidates by code.

    Candidates reach this point reduced to about one row per (ticker, date),
    so a code's partition holds at most a few rows per trading day. The
    (code, date) merge and the per-code indicator windows downstream both
    reuse this partitioning, saving a shuffle each.
    """
    return candidates.repartition("code")


def merge_first_seen(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Bar table where the first-seen bar wins.

    A valid stored row wins its (code, date); otherwise the earliest download
    carrying the date (least fetched_at, then run_id) wins, even if later
    downloads restate it. Arrival order does not matter. Columns: the bar
    columns plus provenance (source, fetched_at, run_id).
    """
    cands = stored_candidates(stored).unionByName(download_winners(downloads, latest=False))
    return pick_winners(by_code(cands), _stored_first(), latest=False)


def increment(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """Bars of newly arrived downloads that enter a saved first-seen bar table.

    ``saved`` has the columns of ``merge_first_seen``. A download fetched
    before the one that supplied a saved bar takes the bar over; a stored bar
    stays. Only the batch and the saved table are read. Columns: those of
    ``saved``; change: 'insert', 'replace', or null where the bar has a new
    source but the same values; moved: whether its close or volume is new.
    """
    fresh = pick_winners(download_winners(batch, latest=False), F.lit(1), latest=False)
    new = fresh.withColumn("_new", _win_key(_stored_first(), latest=False))
    old = saved.select("code", "date", _win_key(_stored_first(), latest=False).alias("_old"))
    entering = (new.join(old, ["code", "date"], "left")
                .where(F.col("_old").isNull() | (F.col("_new") < F.col("_old"))))
    added = F.col("_old").isNull()

    def differs(*columns: str) -> Column:
        return reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in columns])

    change = F.when(added, F.lit("insert")).when(differs(*PRICE_COLUMNS, "volume"), F.lit("replace"))
    return entering.select(*saved.columns, change.alias("change"),
                           (added | differs("close", "volume")).alias("moved"))


def apply_increment(saved: DataFrame, entering: DataFrame) -> DataFrame:
    """The saved bar table after ``increment``'s rows entered it."""
    kept = saved.join(entering.select("code", "date"), ["code", "date"], "left_anti")
    return kept.select(*saved.columns).unionByName(entering.select(*saved.columns))


def merge_latest(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Bar table where the latest download restates history.

    The latest download carrying a date (greatest fetched_at, then run_id)
    wins; a valid stored row fills dates no download carries.
    """
    cands = stored_candidates(stored).unionByName(download_winners(downloads, latest=True))
    return pick_winners(by_code(cands), _stored_first(), latest=True)


def bar_columns(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS)


def validation_failures(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Every stored or downloaded row that fails validation, with one reason.

    Reasons, first match wins: invalid_date, missing_close (null, NaN or
    infinite), missing_volume. Passing rows give no output; copies give copies.
    """
    def reason(valid_date: Column) -> Column:
        return (F.when(~valid_date, F.lit("invalid_date"))
                .when(finite_or_null(F.col("close")).isNull(), F.lit("missing_close"))
                .when(F.col("volume").isNull(), F.lit("missing_volume")))

    s = stored.select(F.lit("stored").alias("source"), F.col("code"),
                      F.lit(None).cast("bigint").alias("run_id"),
                      F.col("date").alias("raw_date"),
                      reason(iso_date(F.col("date"))
                             .isNotNull()).alias("reason"))
    d = downloads.select(F.lit("download").alias("source"), F.col("ticker").alias("code"),
                         "run_id", F.date_format("date", "yyyy-MM-dd").alias("raw_date"),
                         reason(F.col("date").isNotNull()).alias("reason"))
    return s.unionByName(d).where(F.col("reason").isNotNull())


def bar_conflicts(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Stored bars whose close differs from the latest download's close.

    For keys with both a valid stored row and a download row; only finite,
    unequal closes are reported. rel_change = latest / stored - 1.
    """
    stored_rows = (stored_candidates(stored)
                   .groupBy("code", "date").agg(F.min(F.struct(*_values())).alias("s"))
                   .select("code", "date", F.col("s.close").alias("stored_close")))
    latest = (pick_winners(download_winners(downloads, latest=True), F.lit(1), latest=True)
              .select("code", "date", F.col("close").alias("latest_close"),
                      F.col("fetched_at").alias("latest_fetched_at")))
    joined = stored_rows.join(latest, ["code", "date"])
    return (joined.where(F.col("stored_close").isNotNull() & F.col("latest_close").isNotNull()
                         & (F.col("stored_close") != F.col("latest_close")))
            .select("code", "date", "stored_close", "latest_close", "latest_fetched_at",
                    (F.try_divide("latest_close", "stored_close") - 1).alias("rel_change")))


def latest_runs(downloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """Latest download run (greatest fetched_at, then run_id) per ticker.

    Runs are first reduced per ticker as written (a partial aggregate), then
    trimmed and restricted to ``tickers`` (one ``ticker`` column, e.g. the
    universe's, bounded by the code space and broadcast).
    """
    per_raw = downloads.groupBy("ticker").agg(F.max(F.struct("fetched_at", "run_id")).alias("w"))
    trimmed = (per_raw.select(strip_ws(F.col("ticker")).alias("ticker"), "w")
               .join(F.broadcast(tickers.select("ticker")), "ticker"))
    return (trimmed.groupBy("ticker").agg(F.max("w").alias("w"))
            .select("ticker", F.col("w.fetched_at").alias("fetched_at"), F.col("w.run_id").alias("run_id")))


def latest_run_bars(universe: DataFrame, downloads: DataFrame) -> DataFrame:
    """The latest download run of each universe security, one row per date.

    Columns: code, date, close, volume. One run per security is a small part of
    the downloads, so plans that need it twice should save it.
    """
    runs = (latest_runs(downloads, universe.select("ticker"))
            .join(F.broadcast(universe.select("code", "ticker")), "ticker").select("run_id", "code"))
    return (downloads.where(F.col("date").isNotNull())
            .select("run_id", "date", finite_or_null(F.col("close")).alias("close"), "volume")
            .join(F.broadcast(runs), "run_id")
            .groupBy("code", "date").agg(F.min(F.struct("close", "volume")).alias("w"))
            .select("code", "date", "w.close", "w.volume"))


def best_price_source(universe: DataFrame, stored: DataFrame, latest_run: DataFrame,
                      min_bars: int = 80) -> DataFrame:
    """Per universe security, whether to use stored bars or the latest run.

    ``latest_run`` comes from ``latest_run_bars``. stored if it has at least
    ``min_bars`` distinct valid stored dates, else fresh if its latest run has
    that many distinct dates, else stored_fallback if any stored date exists,
    else none.
    """
    uni = universe.select("code")
    stored_count = (stored_candidates(stored).select("code", "date")
                    .join(F.broadcast(uni), "code")
                    .groupBy("code").agg(F.countDistinct("date").alias("stored_count")))
    fresh_count = latest_run.groupBy("code").agg(F.count(F.lit(1)).alias("fresh_count"))
    out = (uni.join(stored_count, "code", "left").join(fresh_count, "code", "left")
           .select("code", F.coalesce("stored_count", F.lit(0)).cast("bigint").alias("stored_count"),
                   F.coalesce("fresh_count", F.lit(0)).cast("bigint").alias("fresh_count")))
    source = (F.when(F.col("stored_count") >= min_bars, F.lit("stored"))
              .when(F.col("fresh_count") >= min_bars, F.lit("fresh"))
              .when(F.col("stored_count") > 0, F.lit("stored_fallback"))
              .otherwise(F.lit("none")))
    bar_count = (F.when(F.col("source").isin("stored", "stored_fallback"), F.col("stored_count"))
                 .when(F.col("source") == "fresh", F.col("fresh_count"))
                 .otherwise(F.lit(0)).cast("bigint"))
    return out.withColumn("source", source).withColumn("bar_count", bar_count)


def chosen_source_bars(choice: DataFrame, stored: DataFrame, latest_run: DataFrame) -> DataFrame:
    """The bars of each security's chosen source, one row per date.

    ``choice`` holds code and source (see ``best_price_source``). Stored and
    stored_fallback use valid stored rows; fresh uses ``latest_run``.
    Columns: code, date, close, volume.
    """
    def codes(*sources: str) -> DataFrame:
        return F.broadcast(choice.where(F.col("source").isin(*sources)).select("code"))

    stored_rows = (stored_candidates(stored).join(codes("stored", "stored_fallback"), "code")
                   .groupBy("code", "date").agg(F.min(F.struct("close", "volume")).alias("w"))
                   .select("code", "date", "w.close", "w.volume"))
    return stored_rows.unionByName(latest_run.join(codes("fresh"), "code"))


def with_previous_run(runs: DataFrame) -> DataFrame:
    """``runs`` (run_id, ticker, fetched_at) plus previous_run_id, the run
    before it in (fetched_at, run_id) order of the same ticker.

    A heavily watched ticker has very many runs, so they are ordered within
    each fetch day; a day's first run follows the last run of the ticker's
    previous day, found in a table of one row per ticker and day.
    """
    by_day = runs.withColumn("_day", utc_day(F.col("fetched_at")))
    last = by_day.groupBy("ticker", "_day").agg(F.max(F.struct("fetched_at", "run_id")).alias("_w"))
    before = last.select("ticker", "_day", F.lag("_w.run_id").over(
        Window.partitionBy("ticker").orderBy("_day")).alias("_before"))
    within = Window.partitionBy("ticker", "_day").orderBy("fetched_at", "run_id")
    return (by_day.withColumn("_prev", F.lag("run_id").over(within)).join(before, ["ticker", "_day"])
            .select(*runs.columns, F.coalesce("_prev", "_before").alias("previous_run_id")))


def restatements(downloads: DataFrame, tolerance: float = 1e-6, accuracy: int = 10000) -> DataFrame:
    """Downloads that rescale the closes of the same ticker's previous run.

    Each run is paired with the ticker's previous run (by fetched_at, then
    run_id) and compared on the dates both carry; the median close ratio
    shows an ex-dividend adjustment (or a split) applied between the two
    fetches, while the day a partial bar became final barely moves it. Runs
    whose median ratio differs from 1 by more than ``tolerance`` are
    reported. The run table has one row per download, far smaller than the
    bars, and the pairing joins each bar to at most one earlier bar.
    Columns: ticker, run_id, fetched_at, previous_run_id, overlap_days,
    median_ratio.
    """
    # One row per run and day: a repeated row must not count a day twice.
    rows = (downloads.where(F.col("date").isNotNull()).groupBy("run_id", "ticker", "fetched_at", "date")
            .agg(F.min(finite_or_null(F.col("close"))).alias("close")))
    runs = downloads.where(F.col("date").isNotNull()).select("run_id", "ticker", "fetched_at").distinct()
    paired = with_previous_run(runs)
    current = rows.join(paired.where(F.col("previous_run_id").isNotNull())
                        .select("run_id", "previous_run_id"), "run_id")
    earlier = rows.select(F.col("run_id").alias("previous_run_id"), "date",
                          F.col("close").alias("_prev_close"))
    ratios = (current.join(earlier, ["previous_run_id", "date"])
              .select("run_id", "previous_run_id", F.try_divide("close", "_prev_close").alias("_r")))
    per_run = (ratios.groupBy("run_id", "previous_run_id")
               .agg(F.count(F.lit(1)).alias("overlap_days"),
                    F.percentile_approx("_r", 0.5, accuracy).alias("median_ratio")))
    return (per_run.join(paired.select("run_id", "ticker", "fetched_at"), "run_id")
            .where(F.abs(F.col("median_ratio") - 1) > tolerance)
            .select("ticker", "run_id", "fetched_at", "previous_run_id",
                    F.col("overlap_days").cast("bigint"), "median_ratio"))
