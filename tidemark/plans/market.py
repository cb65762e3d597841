"""Market data plans: universe, bar table, indicators and the dataset.

Each function takes a session and the folder holding the input tables
(``listing_pages``, ``stored_bars``, ``bar_downloads``...) and returns a
DataFrame over the whole tables. Functions ending in ``_job`` also write
their result and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import normalize_code
from tidemark.functions.industry import industry_score
from tidemark.operators import arrivals
from tidemark.operators import bars as bar_ops
from tidemark.operators import dataset as ds
from tidemark.operators import indicators as ind
from tidemark.operators import monitoring as mon
from tidemark.operators import scan
from tidemark.operators import sessions
from tidemark.operators import universe as uni
from tidemark.operators.drift import feature_drift
from tidemark.operators.similarity import similar_securities as similar
from tidemark.plans.common import load, write_and_read
from tidemark.schemas import BAR_COLUMNS, FEATURES
from tidemark.session import checkpoint_root
from tidemark.sources import files
from tidemark.sources.listings import listing_rows as parse_listing_rows


# -- universe -----------------------------------------------------------------

def listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every equity row of the listing pages, before de-duplication."""
    return parse_listing_rows(load(spark, tables, "listing_pages"))


def universe(spark: SparkSession, tables: str) -> DataFrame:
    """The security universe: code, name, market, industry, ticker, ordinal."""
    return uni.universe_from_rows(listing_rows(spark, tables))


def universe_build_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Build the universe from the saved listing pages and write it."""
    return write_and_read(spark, universe(spark, tables), "universe", out)


def saved_or_built_universe(spark: SparkSession, tables: str, saved: str | None = None) -> DataFrame:
    """The universe written earlier at ``saved`` (Parquet, or CSV when the
    path ends in .csv). One is built from the listing pages if none is saved
    or it is empty. Codes read back as text and normalized either way."""
    if saved and files.path_exists(spark, saved):
        if saved.endswith(".csv"):
            written = files.read_universe_csv(spark, saved)
        else:
            written = (spark.read.schema(files.UNIVERSE_SCHEMA).parquet(saved)
                       .withColumn("code", normalize_code(F.col("code"))))
        if not written.isEmpty():
            return written
    return universe(spark, tables)


def universe_head(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """The first n securities in listing order (a limited refresh's set)."""
    return uni.universe_head(universe(spark, tables), n)


def industry_list(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct industries of the universe in sorted order, for weighting."""
    return uni.industry_list(universe(spark, tables))


# -- bars -----------------------------------------------------------------------

def _stored(spark, tables):
    return load(spark, tables, "stored_bars")


def _downloads(spark, tables):
    return load(spark, tables, "bar_downloads")


def bars_with_source(spark: SparkSession, tables: str) -> DataFrame:
    """First-seen bar table with provenance (source, fetched_at, run_id)."""
    return bar_ops.merge_first_seen(_stored(spark, tables), _downloads(spark, tables))


def bars(spark: SparkSession, tables: str) -> DataFrame:
    """The daily bar table where the first-seen bar wins."""
    return bar_ops.bar_columns(bars_with_source(spark, tables))


def checkpointed_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The first-seen bar table (with provenance) computed once and saved to
    the checkpoint folder, for plans that read it in several branches: the
    download table is then scanned once instead of once per branch."""
    checkpoint_root(spark)
    return bars_with_source(spark, tables).checkpoint(eager=True)


def price_refresh_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge stored history with every download batch and write the bar
    table partitioned by code (provenance columns included). Rerunning, or
    rerunning after a stop, writes the same table."""
    merged = bars_with_source(spark, tables)
    written = write_and_read(spark, merged, "bars", out, partition_by=["code"])
    return written.select(*BAR_COLUMNS)


def download_arrival_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per download: how late it arrived and which bars it supplies."""
    return arrivals.arrival_lag(_stored(spark, tables), _downloads(spark, tables),
                                load(spark, tables, "download_arrivals"))


def session_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of open trading days without a bar, per listed security."""
    return sessions.session_gaps(universe(spark, tables), checkpointed_bars(spark, tables),
                                 load(spark, tables, "exchange_holidays"))


def bars_latest_wins(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Bar table restated by the latest download, written partitioned by code."""
    merged = bar_ops.merge_latest(_stored(spark, tables), _downloads(spark, tables))
    written = write_and_read(spark, merged, "bars_latest", out, partition_by=["code"])
    return written.select(*BAR_COLUMNS)


def bar_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored closes that the latest download restates."""
    return bar_ops.bar_conflicts(_stored(spark, tables), _downloads(spark, tables))


def restatement_events(spark: SparkSession, tables: str) -> DataFrame:
    """Downloads whose closes are rescaled against the ticker's previous run
    (ex-dividend adjustments and splits), with the median ratio."""
    return bar_ops.restatements(_downloads(spark, tables))


def download_validation(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Quarantine of stored and downloaded rows failing validation."""
    bad = bar_ops.validation_failures(_stored(spark, tables), _downloads(spark, tables))
    return write_and_read(spark, bad, "quarantine", out)


def best_price_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per universe security: stored bars or the latest run, by bar counts."""
    listed = universe(spark, tables)
    return bar_ops.best_price_source(listed, _stored(spark, tables),
                                     bar_ops.latest_run_bars(listed, _downloads(spark, tables)))


def _bars(spark, tables, bar_table):
    return bar_ops.bar_columns(bar_table) if bar_table is not None else bars(spark, tables)


# -- indicators -------------------------------------------------------------------

def feature_table(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """The 22 indicators for every complete bar row of every security."""
    return ind.feature_table(_bars(spark, tables, bar_table))


def feature_table_thirteen(spark: SparkSession, tables: str) -> DataFrame:
    """The thirteen-feature variant with the per-industry score, for listed
    securities only."""
    meta = F.broadcast(universe(spark, tables).select("code", "industry"))
    panel = bars(spark, tables).join(meta, "code")
    feats = ind.add_indicators(panel, industry_score=industry_score(F.col("industry")))
    return ind.complete_rows(feats, FEATURES[:13]).select(*ind.FEATURE_TABLE_13_COLUMNS)


def next_day_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Next-bar direction and bounded return for every bar."""
    return ind.next_day_labels(bars(spark, tables))


def latest_features(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """Each security's most recent complete feature row."""
    return ind.latest_rows(feature_table(spark, tables, bar_table))


def return_quantiles_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Per trading day: approximate quartiles of one-day returns."""
    return mon.return_quantiles_by_date(feature_table(spark, tables))


def similar_securities(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """For every listed security, the ``k`` whose daily returns move most closely with it."""
    listed = F.broadcast(universe(spark, tables).select("code"))
    returns = feature_table(spark, tables).select("code", "date", "return").join(listed, "code")
    return similar(write_and_read(spark, returns, "returns"), k)


def download_coverage_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Per fetch day: rows, runs and approximate distinct tickers."""
    return mon.download_coverage(_downloads(spark, tables))


# -- dataset ------------------------------------------------------------------------

def dataset(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """Labelled feature rows of listed securities (not written)."""
    return ds.labelled_dataset(_bars(spark, tables, bar_table), universe(spark, tables))


def feature_build_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Compute features and labels for every security and write the
    labelled dataset, one folder of feature rows per security."""
    # The dataset is already hash-partitioned by code (its windows), so each
    # task writes whole securities: one file per security folder.
    return write_and_read(spark, dataset(spark, tables), "dataset", out, partition_by=["code"])


def active_features(spark: SparkSession, tables: str) -> DataFrame:
    """Configured features the dataset carries, and those skipped."""
    return ds.active_features_frame(spark, dataset(spark, tables).columns)


def dataset_clean(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Clean the labelled dataset for training and write it."""
    data = dataset(spark, tables)
    active, _ = ds.resolve_active_features(data.columns)
    return write_and_read(spark, ds.clean_dataset(data, active), "dataset_clean", out)


def clean_dataset(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """The cleaned labelled dataset (not written)."""
    data = dataset(spark, tables, bar_table)
    active, _ = ds.resolve_active_features(data.columns)
    return ds.clean_dataset(data, active)


def feature_drift_job(spark: SparkSession, tables: str, cutoff: str = "2026-01-01",
                      out: str | None = None) -> DataFrame:
    """Month by month from ``cutoff`` on, how far each model feature has moved from
    the earlier rows; written."""
    clean = write_and_read(spark, clean_dataset(spark, tables), "dataset_clean")
    active, _ = ds.resolve_active_features(clean.columns)
    return write_and_read(spark, feature_drift(clean.select("date", *active), active, cutoff), "feature_drift", out)


def train_test_split(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """80/20 split of the cleaned dataset in listing-then-date order."""
    clean = write_and_read(spark, clean_dataset(spark, tables, bar_table), "dataset_clean")
    return ds.split_by_position(clean)


def train_test_split_by_date(spark: SparkSession, tables: str, cutoff: str = "2026-01-01") -> DataFrame:
    """Split of the cleaned dataset at a cut-off date."""
    return ds.split_by_date(write_and_read(spark, clean_dataset(spark, tables), "dataset_clean"), cutoff)


def forward_returns(spark: SparkSession, tables: str, bar_table: DataFrame | None = None) -> DataFrame:
    """Unbounded return to each security's next remaining dataset row."""
    return ds.forward_returns(dataset(spark, tables, bar_table))


# -- scan eligibility and run overview ----------------------------------------------

def scan_rows(spark: SparkSession, tables: str, bar_table: DataFrame | None = None,
              saved_universe: str | None = None) -> DataFrame:
    """Latest complete feature rows of securities the daily scan can score."""
    return scan.scan_rows(latest_features(spark, tables, bar_table),
                          saved_or_built_universe(spark, tables, saved_universe), _downloads(spark, tables))


def run_overview(spark: SparkSession, tables: str) -> DataFrame:
    """One row: securities listed, with bars, in the dataset, scored, failed,
    and training and test rows."""
    u = universe(spark, tables)
    merged = checkpointed_bars(spark, tables)
    with_bars = u.join(merged.select("code").distinct(), "code", "left_semi")
    data = dataset(spark, tables, merged)
    active, _ = ds.resolve_active_features(data.columns)
    # Both sides of the split follow from the number of usable rows.
    rows = data.agg(F.count(F.lit(1)).alias("n"), F.count_if(ds.is_usable(data, active)).alias("usable"))
    rows = write_and_read(spark, rows, "dataset_counts")
    train = F.floor(F.col("usable") * F.lit(ds.TRAIN_FRACTION))
    scanned = scan_rows(spark, tables, merged)
    failures = u.join(scanned.select("code"), "code", "left_anti")

    def count(df):
        return df.agg(F.count(F.lit(1)).alias("n"))

    return mon.one_row_counts(
        securities=count(u), with_bars=count(with_bars), dataset_rows=rows.select("n"),
        train_rows=rows.select(train.alias("n")), test_rows=rows.select((F.col("usable") - train).alias("n")),
        predictions=count(scanned), failures=count(failures))
