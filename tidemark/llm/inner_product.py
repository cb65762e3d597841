"""Exact search for the rows with the largest inner product."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read
from tidemark.llm.tiles import top_in_tiles, usable

SCALE = 256
EXACT = 2.0 ** 53
LONGEST = 2 ** 63 - 1


def negated_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Minus the inner products of whole-numbered vectors, exact as 64-bit integers.

    Doubles hold every partial sum exactly unless components are huge; those are
    multiplied as Python integers, and held at the ends of the 64-bit range.
    """
    bound = np.abs(queries).max() * np.abs(rows).max() * queries.shape[1]
    if bound < EXACT:
        return -(queries @ rows.T).astype("int64")
    whole = np.vectorize(int, otypes=[object])
    products = whole(queries) @ whole(rows).T
    return -np.clip(products, -LONGEST, LONGEST).astype("int64")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` rows with the largest integer inner product.

    Both tables have ``id`` and ``vector``; each component x counts as
    floor(256 * x). Vectors that are null or empty, or hold a null or non-finite
    component, take no part; those of different lengths do not meet.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where(usable("vector")).select(
            "id", F.size("vector").alias("cell"),
            F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))

    found = top_in_tiles(keep(whole(vectors), "vectors"), keep(whole(queries), "queries"), k,
                         "bigint", negated_products)
    return found.withColumn("score", -F.col("score"))


def vector_products(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The best matches of every vector whose id is divisible by ``every``."""
    vectors = read(spark, folder, "embeddings").selectExpr("vec_id id", "embedding vector")
    return largest_products(vectors, vectors.where(F.col("id") % every == 0), k)
