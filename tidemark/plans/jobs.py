"""Model jobs: train, score, scan, backtest and holdout report.

The models are trained once per input and settings and saved below the
checkpoint root; later jobs load the saved set. Training caches its input,
and the boosted trees checkpoint their state every few iterations to the
shared checkpoint folder so long fits survive lost executors.
"""

from __future__ import annotations

import hashlib
import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import bound
from tidemark.operators import backtest as bt
from tidemark.operators import dataset as ds
from tidemark.operators import holdout as ho
from tidemark.operators import ledger as led
from tidemark.operators import models as mdl
from tidemark.operators import scan
from tidemark.plans import market
from tidemark.plans.common import load, write_and_read, write_table
from tidemark.schemas import HISTORY_COLUMNS, RETURN_BOUND
from tidemark.session import checkpoint_root, is_written, new_output_dir

# Most and fewest partitions of the boosting input, and rows for each in between.
# Rows are sampled per partition, so their number must not follow the cluster, or
# scores would. Every tree takes a dozen stages, and on few rows nearly all of
# their time goes into starting tasks.
TRAINING_PARTITIONS = 16
FEWEST_TRAINING_PARTITIONS = 4
ROWS_PER_TRAINING_PARTITION = 10_000

METRICS_SCHEMA = T.StructType([
    T.StructField("train_time_sec", T.DoubleType()),
    T.StructField("classifier_accuracy", T.DoubleType()),
    T.StructField("classifier_precision", T.DoubleType()),
    T.StructField("regression_mae", T.DoubleType()),
    T.StructField("regression_rmse", T.DoubleType()),
    T.StructField("rows_used", T.LongType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("active_features", T.ArrayType(T.StringType())),
    T.StructField("missing_features_skipped", T.ArrayType(T.StringType())),
])


def _input_fingerprint(spark: SparkSession, tables: str, settings: mdl.TreeSettings) -> str:
    """Hash of the input tables' file listing (paths, sizes, times) and the
    settings, naming the folder a trained model set is kept in."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = [json.dumps(asdict(settings), sort_keys=True)]
    for name in ("listing_pages", "stored_bars", "bar_downloads"):
        path = jvm.org.apache.hadoop.fs.Path(f"{tables.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def _training_frames(spark: SparkSession, tables: str):
    data = market.dataset(spark, tables)
    active, missing = ds.resolve_active_features(data.columns)
    clean = ds.clean_dataset(data, active)
    return clean, active, missing


def _with_split(clean: DataFrame) -> DataFrame:
    return ds.with_position_split(clean).drop("position")


def training_partitions(rows: int) -> int:
    """How many partitions to train on so many rows in."""
    return min(TRAINING_PARTITIONS, max(FEWEST_TRAINING_PARTITIONS, rows // ROWS_PER_TRAINING_PARTITION))


def training_input(rows: DataFrame, n: int, active: list[str]) -> DataFrame:
    """The ``n`` training rows, dealt and ordered the same way on any cluster."""
    return (rows.repartition(training_partitions(n), "code", "date").sortWithinPartitions("code", "date")
            .select(*active, "target", "target_return"))


def model_train_job(spark: SparkSession, tables: str, out: str | None = None,
                    settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Train the pooled classifier and regressor, save both with their
    feature list, write the cleaned dataset and the metrics record, and
    return the metrics row.

    Layout below ``out``: ``dataset_clean/``, ``models/`` and ``metrics/``.
    Without ``out`` the set is saved where ``trained_models`` looks for the
    models of these inputs and settings, so later jobs reuse it.
    """
    out = out or model_folder(spark, tables, settings)
    clean, active, missing = _training_frames(spark, tables)
    write_table(clean, f"{out}/dataset_clean")
    clean = spark.read.schema(clean.schema).parquet(f"{out}/dataset_clean")
    rows = _with_split(clean)
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("split") == "train").alias("train"),
                      F.count_if(F.col("split") == "test").alias("test")).first()
    train = training_input(rows.where(F.col("split") == "train"), counts["train"], active).persist()
    test = rows.where(F.col("split") == "test")
    started = time.time()
    # The two fits are independent; submitting them from two threads lets
    # their many small per-tree jobs share the cluster.
    with ThreadPoolExecutor(max_workers=2) as pool:
        clf = pool.submit(mdl.fit_classifier, train, active, settings)
        reg = pool.submit(mdl.fit_regressor, train, active, settings)
        models = mdl.ModelSet(clf.result(), reg.result(), active)
    train_time = time.time() - started
    mdl.save_models(spark, models, f"{out}/models")
    saved = mdl.load_models(spark, f"{out}/models")
    scored = mdl.score(saved.classifier, saved.regressor, test)
    holdout = scored.select("target", "prob_up", F.col("raw_pred_return").alias("p"),
                            F.col("target_return").alias("r"))
    cls = ho.classifier_metrics(holdout).first()
    reg = ho.regression_metrics(holdout).first()
    train.unpersist()
    record = spark.createDataFrame([(
        float(train_time), cls["accuracy"], cls["precision"], reg["mae"], reg["rmse"],
        counts["n"], counts["train"], counts["test"],
        datetime.now(timezone.utc).replace(tzinfo=None), active, missing)], METRICS_SCHEMA)
    return write_and_read(spark, record, "metrics", f"{out}/metrics")


def model_folder(spark: SparkSession, tables: str, settings: mdl.TreeSettings) -> str:
    """Where the model set trained on these inputs with these settings lives."""
    return f"{checkpoint_root(spark)}/tidemark/model-{_input_fingerprint(spark, tables, settings)}"


def trained_models(spark: SparkSession, tables: str,
                   settings: mdl.TreeSettings = mdl.TreeSettings()) -> tuple[str, mdl.ModelSet]:
    """The saved model set for these inputs and settings, training it first
    when no run has finished one. A damaged or unreadable set is an error.
    Returns the job folder and the models."""
    folder = model_folder(spark, tables, settings)
    if not is_written(spark, f"{folder}/metrics"):  # written last
        model_train_job(spark, tables, folder, settings)
    return folder, mdl.load_models(spark, f"{folder}/models")


def _test_rows(spark, folder):
    clean = spark.read.parquet(f"{folder}/dataset_clean")
    return ds.with_position_split(clean, only="test").drop("position")


def train_classifier(spark: SparkSession, tables: str,
                     settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Holdout rows scored by the pooled classifier: code, date, prob_up."""
    folder, models = trained_models(spark, tables, settings)
    return mdl.class_probability(models.classifier, _test_rows(spark, folder)).select(
        "code", "date", "prob_up")


def train_regressor(spark: SparkSession, tables: str,
                    settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Holdout rows scored by the pooled regressor: code, date, raw_pred_return."""
    folder, models = trained_models(spark, tables, settings)
    return mdl.predicted_return(models.regressor, _test_rows(spark, folder)).select(
        "code", "date", "raw_pred_return")


def feature_importance(spark: SparkSession, tables: str,
                       settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """The classifier's features, ranked by the holdout accuracy that is lost
    when a feature's values change places among the securities of each day."""
    folder, models = trained_models(spark, tables, settings)
    rows = _test_rows(spark, folder).select("code", "date", "target", *models.features)
    return mdl.feature_importance(models.classifier, write_and_read(spark, rows, "test_rows"), models.features)


def regressor_learning_curve(spark: SparkSession, tables: str,
                             settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Error of the return regressor cut off after each of its trees, and which
    number of trees does best on the holdout."""
    folder, models = trained_models(spark, tables, settings)
    split = write_and_read(spark, _with_split(spark.read.parquet(f"{folder}/dataset_clean"))
                           .select("split", "target_return", *models.features), "split_rows")
    train, test = (split.where(F.col("split") == side) for side in ("train", "test"))
    curve = mdl.learning_curve(models.regressor, train, test)
    best = min(curve, key=lambda row: (row[2], row[0]))[0]
    return spark.createDataFrame([(*row, row[0] == best) for row in curve],
                                 "trees int, train_rmse double, test_rmse double, best boolean")


def score_panel(spark: SparkSession, tables: str, models_path: str | None = None,
                settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Every cleaned dataset row scored by the saved models."""
    if models_path:
        models = mdl.load_models(spark, models_path)
        clean, _, _ = _training_frames(spark, tables)
    else:
        folder, models = trained_models(spark, tables, settings)
        clean = spark.read.parquet(f"{folder}/dataset_clean")
    scored = mdl.score(models.classifier, models.regressor, clean)
    return scored.select("code", "date", "prob_up", "raw_pred_return",
                         bound(F.col("raw_pred_return"), RETURN_BOUND).alias("pred_return"))


def daily_scan_job(spark: SparkSession, tables: str, out: str | None = None,
                   run_date: str | None = None, history: str | None = None,
                   saved_universe: str | None = None,
                   settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Score each security's latest complete row with the trained models,
    label and rank, and write predictions, the top 10, the failure list and
    the forecast records (upserted into ``history`` when given). The universe
    saved at ``saved_universe`` is reused when there is one.

    Layout below ``out``: ``predictions/``, ``top_candidates/``,
    ``failures/`` and ``forecast_history/``. Returns the predictions.
    """
    out = out or new_output_dir(spark, "scan")
    _, models = trained_models(spark, tables, settings)
    merged = market.checkpointed_bars(spark, tables)
    listed = market.saved_or_built_universe(spark, tables, saved_universe)
    rows = market.scan_rows(spark, tables, merged, saved_universe)
    scored = mdl.score(models.classifier, models.regressor, rows)
    preds = write_and_read(spark, scan.daily_predictions(scored), "predictions", f"{out}/predictions")
    write_table(scan.top_candidates(preds, 10), f"{out}/top_candidates")
    failures = scan.failure_report(listed, load(spark, tables, "bar_downloads"),
                                   market.feature_table(spark, tables, merged).select("code"), preds)
    write_table(failures, f"{out}/failures")
    run = run_date or datetime.now(timezone.utc).date().isoformat()
    forecasts = scan.scan_forecasts(preds, run)
    if history:
        forecasts = led.upsert_new_wins(spark.read.parquet(history).select(*HISTORY_COLUMNS),
                                        forecasts, led.KEY)
    write_table(forecasts, f"{out}/forecast_history")
    return preds


def backtest_job(spark: SparkSession, tables: str, out: str | None = None,
                 settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """In-sample daily top-3 backtest with the trained classifier; writes the
    daily table, the summary and the last ten days, returns the daily table."""
    out = out or new_output_dir(spark, "backtest")
    panel = score_panel(spark, tables, settings=settings).select("code", "date", "prob_up")
    fwd = ds.forward_returns(market.dataset(spark, tables))
    daily = bt.backtest_daily(bt.daily_top_n(fwd.join(panel, ["code", "date"]), 3))
    daily = write_and_read(spark, daily, "backtest_daily", f"{out}/daily")
    write_table(bt.backtest_summary(daily), f"{out}/summary")
    write_table(bt.backtest_tail(daily, 10), f"{out}/tail")
    return daily


def turnover_backtest_job(spark: SparkSession, marked: DataFrame, out: str | None = None) -> DataFrame:
    """Daily backtest that charges costs only for newly bought picks.

    ``marked`` comes from ``backtest.mark_picks``. Writes the daily table and a
    summary below ``out`` and returns the daily table.
    """
    out = out or new_output_dir(spark, "turnover_backtest")
    daily = write_and_read(spark, bt.turnover_backtest(marked), "daily", f"{out}/daily")
    write_table(bt.turnover_summary(daily), f"{out}/summary")
    return daily


def walk_forward_job(spark: SparkSession, tables: str, out: str | None = None,
                     settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Out-of-sample backtest: before each calendar year, train the classifier
    on the rows whose label was known by then, and buy its three best picks on
    every day of that year.

    The first year only trains, and a year whose training rows all rose, or
    none did, is left out. Writes ``models/<year>/``, ``daily/`` and
    ``summary/`` below ``out`` and returns the daily table.
    """
    out = out or new_output_dir(spark, "walk_forward")
    merged = market.checkpointed_bars(spark, tables)
    data = write_and_read(spark, market.dataset(spark, tables, merged), "dataset", f"{out}/dataset")
    active, _ = ds.resolve_active_features(data.columns)
    next_bar = F.lead("date").over(Window.partitionBy("code").orderBy("date"))
    known = merged.select("code", "date", F.year(next_bar).alias("known"))
    clean = ds.clean_dataset(data, active).join(known, ["code", "date"])
    # One row per calendar year.
    per_year = (clean.groupBy(F.year("date").alias("year"), "known")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("up")).collect())
    forward = ds.forward_returns(data, carry=active).where(F.col("fwd_return").isNotNull())
    last = forward.agg(F.year(F.max("date"))).first()[0]

    def picks(year: int) -> DataFrame | None:
        n = sum(r["n"] for r in per_year if r["known"] < year)
        up = sum(r["up"] for r in per_year if r["known"] < year)
        if up in (0, n):
            return None
        train = training_input(clean.where(F.col("known") < year), n, active).persist()
        model = mdl.fit_classifier(train, active, settings)
        train.unpersist()
        mdl.save_classifier(spark, model, active, f"{out}/models/{year}")
        scored = mdl.class_probability(model, forward.where(F.year("date") == year))
        return bt.daily_top_n(scored, 3).withColumn("train_rows", F.lit(n).cast("bigint"))

    years = range(min((r["year"] for r in per_year), default=0) + 1, (last or 0) + 1)
    # The years' models don't depend on each other; their small jobs share the cluster.
    with ThreadPoolExecutor(max_workers=3) as pool:
        tops = [top for top in pool.map(picks, years) if top is not None]
    if not tops:
        raise ValueError("no calendar year has earlier rows to train on")
    top = write_and_read(spark, reduce(DataFrame.unionByName, tops), "picks", f"{out}/picks")
    daily = (bt.backtest_daily(top).join(bt.picked_codes(top), "date")
             .join(top.select("date", "train_rows").distinct(), "date")
             .select("date", "train_rows", "selected_count", "codes", "average_return", "win_rate",
                     "cumulative_return"))
    daily = write_and_read(spark, daily, "daily", f"{out}/daily")
    write_table(bt.backtest_summary(daily), f"{out}/summary")
    return daily


def holdout_report_job(spark: SparkSession, tables: str, out: str | None = None,
                       settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """The three trading rules and the 14-cell sweep on holdout rows scored
    by the trained regressor (17 rows); also writes the error metrics."""
    out = out or new_output_dir(spark, "holdout")
    folder, models = trained_models(spark, tables, settings)
    test = mdl.predicted_return(models.regressor, _test_rows(spark, folder))
    holdout = test.select("code", "date", "close", "ma20", "ma60", "target",
                          F.col("raw_pred_return").alias("p"), F.col("target_return").alias("r"))
    holdout = write_and_read(spark, holdout, "holdout_rows", f"{out}/rows")
    write_table(ho.holdout_price_metrics(holdout), f"{out}/metrics")
    report = ho.strategy_summary(holdout).unionByName(ho.threshold_sweep(holdout))
    return write_and_read(spark, report, "holdout_report", f"{out}/report")


def signal_transitions(spark: SparkSession, tables: str,
                       settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Dates on which each security's trading signal changed, over every
    cleaned dataset row scored by the trained models."""
    folder, models = trained_models(spark, tables, settings)
    clean = spark.read.parquet(f"{folder}/dataset_clean")
    scored = mdl.score(models.classifier, models.regressor, clean)
    return scan.signal_changes(scan.with_signals(scored))
