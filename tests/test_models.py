"""Boosted-tree models: planted signal, probabilities, save and reload, jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import models as mdl
from tidemark.plans import jobs, market
from tidemark.schemas import FEATURES

FEW = mdl.TreeSettings(trees=8, depth=3, min_leaf_rows=40)


def planted(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=5)
        ret = 0.02 * x[0] + 0.002 * rng.normal()
        rows.append((f"{1000 + i % 7}", i, *map(float, x), int(ret > 0), float(ret)))
    cols = ["code", "i", "f0", "f1", "f2", "f3", "f4", "target", "target_return"]
    return spark.createDataFrame(rows, cols)


def test_models_learn_planted_signal_and_reload(spark, scratch):
    data = planted(spark)
    feats = ["f0", "f1", "f2", "f3", "f4"]
    train, test = data.where(F.col("i") < 450), data.where(F.col("i") >= 450)
    models = mdl.ModelSet(mdl.fit_classifier(train, feats, FEW), mdl.fit_regressor(train, feats, FEW), feats)
    scored = mdl.score(models.classifier, models.regressor, test).collect()
    assert all(0.0 <= r["prob_up"] <= 1.0 for r in scored)
    acc = np.mean([(r["prob_up"] > 0.5) == (r["target"] == 1) for r in scored])
    assert acc > 0.8
    mae = np.mean([abs(r["raw_pred_return"] - r["target_return"]) for r in scored])
    assert mae < np.mean([abs(r["target_return"]) for r in scored])
    mdl.save_models(spark, models, f"{scratch}/m")
    loaded = mdl.load_models(spark, f"{scratch}/m")
    assert loaded.features == feats
    again = mdl.score(loaded.classifier, loaded.regressor, test).collect()
    assert [(r["prob_up"], r["raw_pred_return"]) for r in again] == \
        [(r["prob_up"], r["raw_pred_return"]) for r in scored]
    refit = mdl.fit_classifier(train, feats, FEW)
    assert [r["prob_up"] for r in mdl.class_probability(refit, test).collect()] == \
        [r["prob_up"] for r in scored]


def test_missing_model_fails(spark, scratch):
    with pytest.raises(mdl.MissingModelError):
        mdl.load_models(spark, f"{scratch}/nothing-here")


def test_training_and_scan_jobs(spark, small, scratch):
    metrics = jobs.model_train_job(spark, small, f"{scratch}/train", FEW).first()
    clean = spark.read.parquet(f"{scratch}/train/dataset_clean")
    n = clean.count()
    assert metrics["rows_used"] == n
    assert metrics["train_rows"] == int(0.8 * n) and metrics["test_rows"] == n - int(0.8 * n)
    assert metrics["active_features"] == FEATURES and metrics["missing_features_skipped"] == []
    assert 0.0 <= metrics["classifier_accuracy"] <= 1.0
    panel = jobs.score_panel(spark, small, f"{scratch}/train/models")
    assert panel.count() == n
    assert panel.where((F.col("pred_return") > 0.1) | (F.col("pred_return") < -0.1)).count() == 0
    preds = jobs.daily_scan_job(spark, small, f"{scratch}/scan", run_date="2026-12-31", settings=FEW)
    latest = market.latest_features(spark, small)
    scanned = market.scan_rows(spark, small)
    assert preds.count() == scanned.count()
    joined = preds.join(latest.select("code", F.col("date").alias("d2"), F.col("close").alias("c2")), "code")
    assert joined.where((F.col("date") != F.col("d2")) | (F.col("close") != F.col("c2"))).count() == 0
    failures = spark.read.parquet(f"{scratch}/scan/failures")
    assert preds.count() + failures.count() == market.universe(spark, small).count()
    assert spark.read.parquet(f"{scratch}/scan/top_candidates").count() == min(10, preds.count())
    report = jobs.holdout_report_job(spark, small, f"{scratch}/holdout", FEW).collect()
    assert len(report) == 17
    daily = jobs.backtest_job(spark, small, f"{scratch}/bt", FEW)
    assert daily.where(F.col("selected_count") > 3).count() == 0


def test_signal_transitions_runs_on_trained_scores(spark, small):
    out = jobs.signal_transitions(spark, small, FEW)
    rows = out.collect()
    assert rows and out.columns == ["code", "date", "previous_signal", "signal", "pred_return", "prob_up"]
    firsts = {}
    for r in rows:
        firsts.setdefault(r["code"], []).append(r["previous_signal"])
    assert all(sum(p is None for p in prevs) == 1 for prevs in firsts.values())


def test_walk_forward_trains_on_earlier_years_only(spark, small, scratch):
    days = jobs.walk_forward_job(spark, small, f"{scratch}/all", FEW).orderBy("date").collect()
    forward = {(r["code"], r["date"]): r["fwd_return"] for r in market.forward_returns(spark, small).collect()
               if r["fwd_return"] is not None}
    first = min(d.year for _, d in forward)
    assert [r["date"] for r in days] == sorted({d for _, d in forward if d.year > first})
    growth = 1.0
    for r in days:
        returns = [forward[code, r["date"]] for code in r["codes"]]
        assert r["selected_count"] == len(returns) == min(3, sum(d == r["date"] for _, d in forward))
        assert r["average_return"] == pytest.approx(np.mean(returns))
        growth *= 1 + r["average_return"]
        assert r["cumulative_return"] == pytest.approx(growth - 1)
    rows_by_year = {r["date"].year: r["train_rows"] for r in days}
    assert list(rows_by_year.values()) == sorted(set(rows_by_year.values()))
    assert mdl.PipelineModel.load(f"{scratch}/all/models/{first + 1}/classifier")


def test_small_training_tables_take_few_tasks(spark):
    data = planted(spark).withColumnRenamed("i", "date")
    dealt = jobs.training_input(data, 600, ["f0", "f1"])
    assert dealt.rdd.getNumPartitions() == 4 and dealt.count() == 600
    assert [jobs.training_partitions(n) for n in (0, 85_000, 10_000_000)] == [4, 8, 16]


def test_importance_of_a_planted_feature(spark):
    rng = np.random.default_rng(4)
    rows = []
    for day in range(40):
        for i in range(12):
            x = rng.normal(size=3)
            rows.append((f"{i:04d}", day, float(x[0]), float(x[1]), float(day), int(x[0] > 0), 0.01 * float(x[0])))
    data = spark.createDataFrame(rows, "code string, date int, f0 double, f1 double, same double, target int, "
                                       "target_return double").checkpoint()
    feats = ["same", "f1", "f0"]
    model = mdl.fit_classifier(data, feats, FEW)
    found = {r["feature"]: r for r in mdl.feature_importance(model, data, feats).collect()}
    assert {f: found[f]["rank"] for f in feats} == {"f0": 1, "f1": found["f1"]["rank"], "same": found["same"]["rank"]}
    assert found["f0"]["importance"] > 0.3 and abs(found["f1"]["importance"]) < 0.05
    assert found["same"]["importance"] == 0  # equal for all securities of a date
    scored = mdl.class_probability(model, data).collect()
    right = np.mean([(r["prob_up"] > 0.5) == (r["target"] == 1) for r in scored])
    assert all(r["baseline_accuracy"] == pytest.approx(right) for r in found.values())
    again = {r["feature"]: r for r in mdl.feature_importance(model, data.repartition(5), feats).collect()}
    assert again == found


def test_learning_curve_ends_at_the_models_error(spark):
    data = planted(spark)
    feats = ["f0", "f1", "f2", "f3", "f4"]
    train, test = data.where("i < 450"), data.where("i >= 450")
    model = mdl.fit_regressor(train, feats, FEW)
    curve = mdl.learning_curve(model, train, test)
    mean = np.mean([r["target_return"] for r in train.collect()])
    for side, at in ((train, 1), (test, 2)):
        rows = mdl.predicted_return(model, side).collect()
        rmse = lambda guess: np.sqrt(np.mean([(guess(r) - r["target_return"]) ** 2 for r in rows]))
        assert curve[0][at] == pytest.approx(rmse(lambda r: mean))
        assert curve[-1][at] == pytest.approx(rmse(lambda r: r["raw_pred_return"]))
    assert [row[0] for row in curve] == list(range(FEW.trees + 1))


def test_importance_and_curve_jobs(spark, small):
    ranked = jobs.feature_importance(spark, small, FEW).collect()
    assert sorted(r["feature"] for r in ranked) == sorted(FEATURES)
    assert next(r for r in ranked if r["feature"] == "industryscore")["importance"] == 0
    curve = jobs.regressor_learning_curve(spark, small, FEW).collect()
    assert [r["trees"] for r in curve] == list(range(FEW.trees + 1)) and sum(r["best"] for r in curve) == 1
