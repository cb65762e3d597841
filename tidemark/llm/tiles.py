"""Nearest-row searches in tiles of a block of rows and a block of queries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK = 8192
QUERY_BLOCK = 1024
MERGED = 16  # lists that one step of the merge tree joins


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float64")


def distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows that differ in id or vector, in order of id."""
    same = rows.assign(vector=rows["vector"].map(lambda v: v.tobytes())).duplicated(["id", "vector"])
    return rows[~same].sort_values("id", kind="stable")


def block_counts(rows: DataFrame, size: int) -> dict:
    """How many blocks of about ``size`` rows each cell needs."""
    return {r["cell"]: -(-r["count"] // size) for r in rows.groupBy("cell").count().collect()}


def top_in_tiles(rows: DataFrame, queries: DataFrame, k: int, score_type: str,
                 score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Each query's ``k`` lowest-scored rows: query_id, rank (from 1), vec_id, score.

    Rows and queries have ``id``, ``vector`` and ``cell``, and meet only in the
    same cell. ``score`` turns a block of queries and one of rows into a matrix
    of scores, of which a tile keeps ``k`` per query; the lists are then merged
    in a tree. A cell with very many rows, equal ones included, is cut into more
    blocks, so a tile's size never grows. Ties go to the smaller id. A query
    never finds rows of its own id. If an id has several vectors, all are scored
    and the lowest score counts.
    """
    row_blocks, query_blocks = block_counts(rows, ROW_BLOCK), block_counts(queries, QUERY_BLOCK)
    cells = [(c, row_blocks[c], query_blocks[c]) for c in row_blocks if c in query_blocks]
    known = rows.sparkSession.createDataFrame(cells, "cell int, row_blocks int, query_blocks int")

    def tiled(df: DataFrame, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        return (df.join(F.broadcast(known), "cell")
                .withColumn(names[0], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("cell", "rb", "qb", "id", "vector"))

    left = tiled(rows, "row_blocks", "query_blocks", ("rb", "qb"))
    right = tiled(queries, "query_blocks", "row_blocks", ("qb", "rb"))

    def tile(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows, queries = distinct(rows), distinct(queries)
        names = ["query_id", "vec_id", "score", "part"]
        if not len(rows) or not len(queries):
            return pd.DataFrame({n: [] for n in names})
        ids, row_starts = np.unique(rows["id"].to_numpy(), return_index=True)
        own, query_starts = np.unique(queries["id"].to_numpy(), return_index=True)
        scores = score(matrix(queries["vector"]), matrix(rows["vector"]))
        if len(ids) < len(rows):
            scores = np.minimum.reduceat(scores, row_starts, axis=1)
        if len(own) < len(queries):
            scores = np.minimum.reduceat(scores, query_starts, axis=0)
        out = []
        for i, line in enumerate(scores):
            near = np.arange(len(ids))
            if len(ids) > k + 1:  # all that are no worse than the (k + 1)th
                near = np.flatnonzero(line <= np.partition(line, k)[k])
            near = near[ids[near] != own[i]]
            near = near[np.lexsort((ids[near], line[near]))[:k]]
            out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[near], "score": line[near]}))
        return pd.concat(out).assign(part=key[0] * 1_000_003 + key[1])[names]

    keys = ["cell", "rb", "qb"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        tile, f"query_id bigint, vec_id bigint, score {score_type}, part bigint")
    lists = sum(row_blocks[c] for c, *_ in cells)
    while True:
        last = lists <= MERGED
        group = ["query_id"] if last else ["query_id", "part"]
        if not last:
            found = found.withColumn("part", F.pmod("part", F.lit(-(-lists // MERGED))))
        found = found.groupBy(*group, "vec_id").agg(F.min("score").alias("score"))
        order = Window.partitionBy(*group).orderBy("score", "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if last:
            return found.select("query_id", "rank", "vec_id", "score")
        lists = -(-lists // MERGED)
