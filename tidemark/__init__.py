"""tidemark: a Spark-native daily equity screen.

The package turns saved exchange listing pages, stored price history and vendor
download batches into a security universe, a de-duplicated daily bar table, 22
technical indicators with next-day labels, pooled boosted-tree models, ranked
trading signals, backtests, cost-aware threshold sweeps and a forecast ledger
that reconciles predictions with realised closes.

Every operator is a function from DataFrames to DataFrames; jobs in
``tidemark.plans`` compose them over whole tables and write their results.
"""

__all__ = ["session", "schemas"]
