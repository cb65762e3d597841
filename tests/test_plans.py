"""Physical plans: shuffles, joins and scans stay as designed."""

import re

import pytest

from tidemark.plans import dashboard, ledger, market


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_has_two_shuffles(spark, small):
    plan = executed(market.feature_table(spark, small))
    shuffles = re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)
    # One reduces downloads per (ticker, date); one places each security's
    # candidates together, which the merge and all windows then share.
    assert len(shuffles) == 2, shuffles
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("plan_fn", [
    market.dataset, market.train_test_split, market.run_overview, ledger.ledger_replay, ledger.accuracy_summary,
    ledger.ledger_listing, dashboard.watchlist_state,
])
def test_no_cartesian_or_nested_loop_joins(spark, small, plan_fn):
    plan = executed(plan_fn(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scans_read_only_needed_columns(spark, small):
    text = formatted(spark, market.download_coverage_approx(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("close" not in s and "open" not in s for s in schemas)


def test_filters_reach_the_download_scan(spark, small):
    assert "PushedFilters: [IsNotNull(date)" in formatted(spark, market.bars(spark, small))
