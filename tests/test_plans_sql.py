"""Plans against their results stated in SQL, run on DuckDB over the same tables."""

import pytest

from tests.compare import duckdb_rows, same_rows
from tidemark.plans import ledger, ledger_sql, market, market_sql, refresh, refresh_sql

CASES = [
    (market.bars, market_sql.BARS_FIRST_SEEN),
    (market.price_refresh_job, market_sql.BARS_FIRST_SEEN),
    (market.bars_latest_wins, market_sql.BARS_LATEST_WINS),
    (refresh.price_refresh_increment_job, market_sql.BAR_CHANGES),
    (refresh.feature_refresh_increment_job, refresh_sql.FEATURE_CHANGES),
    (refresh.price_level_job, refresh_sql.PRICE_LEVELS),
    (market.download_arrival_lag, market_sql.ARRIVAL_LAG),
    (market.bar_conflicts, market_sql.BAR_CONFLICTS),
    (market.download_validation, market_sql.DOWNLOAD_VALIDATION),
    (market.feature_table, market_sql.FEATURE_TABLE),
    (market.latest_features, market_sql.LATEST_FEATURES),
    (market.next_day_labels, market_sql.NEXT_DAY_LABELS),
    (ledger.forecast_history, ledger_sql.FORECAST_HISTORY),
    (ledger.forecast_record_job, ledger_sql.FORECAST_HISTORY),
    (ledger.forecast_evaluation_job, ledger_sql.EVALUATION),
    (ledger.holiday_settlement_job, ledger_sql.HOLIDAY_SETTLEMENTS),
    (ledger.delayed_settlement_job, ledger_sql.DELAYED_SETTLEMENTS),
    (ledger.forecast_skill, ledger_sql.FORECAST_SKILL),
    (ledger.pending_forecasts, ledger_sql.PENDING_FORECASTS),
    (ledger.accuracy_summary, ledger_sql.ACCURACY_SUMMARY),
    (ledger.latest_evaluation, ledger_sql.LATEST_EVALUATION),
    (ledger.ledger_listing, ledger_sql.LEDGER_LISTING),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, request, which, plan, sql):
    tables = request.getfixturevalue(which)
    cols, expected = duckdb_rows(tables, sql)
    df = plan(spark, tables)
    assert sorted(df.columns) == sorted(cols)
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert same_rows(got, expected) is None
