"""Securities whose daily returns move most closely together.

All pairs are compared, as products of matrices of returns: securities are dealt
into blocks, each pair of blocks is one task, and a task keeps only the best few
peers of each of its securities. So a table of all pairs never exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256  # securities in a block
PEERS = pa.schema([("code", pa.string()), ("peer", pa.string()), ("correlation", pa.float64()),
                   ("common_days", pa.int64())])


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``a`` with every row of ``b``, and the
    number of columns in which both have a value (missing ones are NaN).

    The correlation is NaN where either side is constant over those columns.
    """
    in_a, in_b = (~np.isnan(x) * 1.0 for x in (a, b))
    # Moving a row by a constant changes nothing but keeps the sums small.
    a, b = (np.nan_to_num(x - np.nanmean(x, axis=1, keepdims=True)) for x in (a, b))
    days = in_a @ in_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ in_b.T, in_a @ b.T
        square_a, square_b = (a * a) @ in_b.T, in_a @ (b * b).T
        spread_a, spread_b = square_a - sum_a ** 2 / days, square_b - sum_b ** 2 / days
        found = (a @ b.T - sum_a * sum_b / days) / np.sqrt(spread_a * spread_b)
    found[(spread_a <= 1e-10 * square_a) | (spread_b <= 1e-10 * square_b)] = np.nan
    return np.clip(found, -1, 1), days.astype("int64")


def best_peers(own: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray, k: int,
               min_days: int) -> Iterator[tuple]:
    """The ``k`` best of ``others`` (names in order) for each of ``own``, as rows of ``PEERS``."""
    for code, line, common in zip(own, found, days):
        usable = np.flatnonzero((common >= min_days) & ~np.isnan(line) & (others != code))
        for i in usable[np.argsort(-line[usable], kind="stable")[:k]]:
            yield code, others[i], float(line[i]), int(common[i])


def similar_securities(returns: DataFrame, k: int = 5, min_days: int = 60, block: int = BLOCK) -> DataFrame:
    """For every security, the ``k`` others with the highest correlation of returns.

    ``returns`` has one row per code and date with a ``return``. Pairs count over
    their common dates, and only with ``min_days`` of them. Ties go to the smaller
    code. Columns: code, rank, peer, correlation, common_days.
    """
    # One row per security; it holds at most one return per trading day.
    series = (returns.where(F.col("return").isNotNull()).groupBy("code")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "return"))).alias("days")))
    blocks = -(-returns.select("code").distinct().count() // block)
    own = F.pmod(F.xxhash64("code"), F.lit(max(blocks, 1))).cast("int")
    tiles = (series.select("code", own.alias("block"), F.col("days.day").alias("day"),
                           F.col("days.return").alias("value"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = (x.as_py() for x in key)
        rows = rows.sort_by("code")
        codes, part = np.asarray(rows["code"].to_pylist(), object), rows["block"].to_numpy()
        days = [x.values.to_numpy() for x in rows["day"]]
        every = np.unique(np.concatenate(days))
        table = np.full((len(codes), len(every)), np.nan)
        for line, at, values in zip(table, days, rows["value"]):
            line[np.searchsorted(every, at)] = values.values.to_numpy()
        left, right = part == low, part == high
        if not left.any() or not right.any():
            return PEERS.empty_table()
        found, common = correlations(table[left], table[right])
        if low == high:
            # Both halves of the square hold the same pairs: let them agree to the last digit.
            found = np.triu(found) + np.triu(found, 1).T
            out = list(best_peers(codes, codes, found, common, k, min_days))
        else:
            out = [*best_peers(codes[left], codes[right], found, common, k, min_days),
                   *best_peers(codes[right], codes[left], found.T, common.T, k, min_days)]
        return pa.Table.from_pylist([dict(zip(PEERS.names, row)) for row in out], PEERS)

    order = Window.partitionBy("code").orderBy(F.desc("correlation"), "peer")
    return (tiles.groupBy("low", "high").applyInArrow(
                compare, "code string, peer string, correlation double, common_days bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("code", F.col("rank").cast("int"), "peer", "correlation", "common_days"))
