"""Signal rules against a plain-Python statement of them, on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.numeric import bound
from tidemark.functions.signals import setup_quality, trading_signal

maybe = st.one_of(st.none(), st.floats(min_value=-0.2, max_value=0.2, allow_nan=False))
prices = st.one_of(st.none(), st.sampled_from([8.0, 9.0, 10.0, 11.0]))
probs = st.one_of(st.none(), st.sampled_from([0.0, 0.3, 0.45, 0.54, 0.55, 0.7, 1.0]))
edges = st.sampled_from([0.015, 0.0149, 0.02, 0.0199, 0.03, 0.0299, 0.1, 0.11])
rows = st.lists(st.tuples(st.one_of(maybe, edges), probs, prices, prices, prices), min_size=1, max_size=60)


def expected_signal(r, p, c, m20, m60, no_data=None):
    if r is None and no_data:
        return no_data

    def gt(a, b):
        return a is not None and b is not None and a > b

    def ge(a, b):
        return a is not None and b is not None and a >= b
    up = gt(c, m20) and gt(m20, m60)
    if ge(r, 0.03) and up and ge(p, 0.55):
        return "STRONG BUY"
    if ge(r, 0.02) and up:
        return "BUY"
    if ge(r, 0.015) and gt(c, m20):
        return "WATCH"
    return "NO BUY"


def expected_quality(r):
    if r is None:
        return "No Signal"
    if r >= 0.03:
        return "High-conviction setup"
    if r >= 0.02:
        return "Valid buy setup"
    if r >= 0.015:
        return "Watchlist candidate"
    return "Weak setup"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_signals_match_python(spark, data):
    df = spark.createDataFrame(data, "r double, p double, c double, m20 double, m60 double")
    pr = bound(F.col("r"), 0.1)
    out = df.select(pr.alias("b"), trading_signal(pr, F.col("p"), F.col("c"), F.col("m20"), F.col("m60")),
                    trading_signal(F.col("r"), F.col("p"), F.col("c"), F.col("m20"), F.col("m60"),
                                   no_data_label="NO DATA"),
                    setup_quality(pr)).collect()
    for (r, p, c, m20, m60), (b, sig, sig_nd, q) in zip(data, out):
        clipped = None if r is None else max(-0.1, min(0.1, r))
        assert b == clipped
        assert sig == expected_signal(clipped, p, c, m20, m60)
        assert sig_nd == expected_signal(r, p, c, m20, m60, "NO DATA")
        assert q == expected_quality(clipped)
