"""Strategy reports against plain Python on generated holdout rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.holdout import STRATEGIES, strategy_summary, threshold_sweep
from tidemark.schemas import SWEEP_THRESHOLDS

preds = st.one_of(st.sampled_from([0.0, 0.01, 0.015, 0.02, 0.025, 0.03, 0.04, 0.05]),
                  st.floats(min_value=-0.1, max_value=0.1, allow_nan=False))
rets = st.floats(min_value=-0.1, max_value=0.1, allow_nan=False)
px = st.one_of(st.none(), st.sampled_from([8.0, 9.0, 10.0]))
rows = st.lists(st.tuples(preds, rets, st.sampled_from([9.0, 10.0]), px, px), max_size=40)


def python_cell(data, threshold, trend, cost=0.0015):
    picked = [r for p, r, c, m20, m60 in data
              if p > threshold and (not trend or (m20 is not None and m60 is not None and c > m20 and m20 > m60))]
    if not picked:
        return 0, None, None, None, None, None
    n = len(picked)
    return (n, sum(x > 0 for x in picked) / n, sum(picked) / n, sum(picked),
            sum(x - cost for x in picked) / n, sum(x - cost for x in picked))


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-12))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_reports_match_python(spark, data):
    df = spark.createDataFrame([(p, r, c, m20, m60, 0, 0.5) for p, r, c, m20, m60 in data],
                               "p double, r double, close double, ma20 double, ma60 double, "
                               "target int, prob_up double")
    cells = {(r["strategy"], r["threshold"], r["trend_filter"]): r
             for r in strategy_summary(df).unionByName(threshold_sweep(df)).collect()}
    wanted = [(n, t, f) for n, t, f in STRATEGIES] + [("sweep", t, f) for f in (False, True)
                                                      for t in SWEEP_THRESHOLDS]
    assert set(cells) == set(wanted)
    for name, t, f in wanted:
        row = cells[(name, t, f)]
        exp = python_cell(data, t, f)
        got = (row["trades"], row["win_rate"], row["avg_return"], row["total_return"],
               row["net_avg_return"], row["net_total_return"])
        assert got[0] == exp[0]
        assert all(close(a, b) for a, b in zip(got[1:], exp[1:])), (name, t, f, got, exp)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 6), st.text("abc", min_size=1, max_size=3)), max_size=50))
def test_global_positions_match_sorting(spark, data):
    from pyspark.sql import functions as F
    from tidemark.operators.ranking import global_positions
    df = spark.createDataFrame(data or [(0, "a")], "g int, s string")
    rows = data or [(0, "a")]
    got = sorted((r["position"], r["g"], r["s"]) for r in
                 global_positions(df, "g", F.col("g").desc(), [F.col("s")], total="n").collect())
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(g, s) for _, g, s in got] == [(g, s) for g, s in order]
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
