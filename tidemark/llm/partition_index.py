"""Approximate nearest neighbours through partitions learned from a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read
from tidemark.llm.tiles import matrix, top_in_tiles, usable

SAMPLE = 8192       # rows the index learns from, chosen by a hash of their ids
NEIGHBOURS = 10     # links of each sampled row in the neighbour graph
PARTITIONS = 32
PROBES = 24         # partitions a query looks into; fewer do for vectors in clear clusters
MOVES = 10          # passes that move rows to the partition of their neighbours
STEPS = 300         # of training the classifier


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of every point."""
    k = min(k, len(points) - 1)
    square = (points ** 2).sum(1)
    near = np.empty((len(points), k), int)
    for at in range(0, len(points), 1024):
        part = slice(at, at + 1024)
        distance = square - 2 * points[part] @ points.T
        distance[np.arange(len(distance)), np.arange(at, at + len(distance))] = np.inf
        near[part] = np.argpartition(distance, k - 1, axis=1)[:, :k]
    return near


def bisect(near: np.ndarray, nodes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Halve a part of the graph so that few links are cut.

    Repeated averaging over neighbours leaves values that vary slowly along
    links (the graph's second eigenvector); the median splits them in half.
    """
    place = np.full(len(near), -1)
    place[nodes] = np.arange(len(nodes))
    a = np.repeat(np.arange(len(nodes)), near.shape[1])
    b = place[near[nodes]].ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    degree = np.bincount(a, minlength=len(nodes)) + 1.0
    value = rng.standard_normal(len(nodes))
    for _ in range(100):
        value -= (value * degree).sum() / degree.sum()
        value = (value + np.bincount(a, value[b], len(nodes))) / degree
        value /= np.linalg.norm(value) or 1.0
    order = np.argsort(value, kind="stable")
    return order[:len(order) // 2]


def partition_graph(near: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Parts of nearly equal size with few links between them.

    The graph is halved again and again; then rows move to the part where most
    of their neighbours are, as long as it has room.
    """
    rng = np.random.default_rng(seed)
    label = np.zeros(len(near), int)
    count = 1
    while count < parts:
        for part in range(count):
            nodes = np.flatnonzero(label == part)
            if len(nodes) > 1:
                half = bisect(near, nodes, rng)
                label[nodes[half]] = part + count
        count *= 2
    room = int(1.1 * len(near) / count) + 1
    sizes = np.bincount(label, minlength=count)
    for _ in range(MOVES):
        for node in rng.permutation(len(near)):
            votes = np.bincount(label[near[node]], minlength=count)
            best = int(np.argmax(np.where(sizes < room, votes, -1)))
            if votes[best] > votes[label[node]]:
                sizes[label[node]] -= 1
                sizes[best] += 1
                label[node] = best
    return label


class Router:
    """Multinomial logistic regression from a vector to its partition."""

    def __init__(self, points: np.ndarray, label: np.ndarray, parts: int):
        self.centre = points.mean(0)
        self.scale = float(np.sqrt(((points - self.centre) ** 2).sum(1).mean())) or 1.0
        x, y = self.inputs(points), np.eye(parts)[label]
        self.weights = np.zeros((x.shape[1], parts))
        speed = np.zeros_like(self.weights)
        for _ in range(STEPS):
            slope = x.T @ (self.chances(x @ self.weights) - y) / len(x) + 1e-4 * self.weights
            speed = 0.9 * speed - 4.0 * slope
            self.weights += speed

    def inputs(self, points: np.ndarray) -> np.ndarray:
        return np.hstack([(points - self.centre) / self.scale, np.ones((len(points), 1))])

    @staticmethod
    def chances(scores: np.ndarray) -> np.ndarray:
        raised = np.exp(scores - scores.max(1, keepdims=True))
        return raised / raised.sum(1, keepdims=True)

    def route(self, points: np.ndarray, probes: int) -> np.ndarray:
        """The most probable partitions of each vector, likeliest first."""
        scores = self.inputs(points) @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :probes]


def learn_router(points: np.ndarray, parts: int = PARTITIONS) -> Router:
    if len(points) <= parts:
        return Router(points, np.zeros(len(points), int), 1)
    return Router(points, partition_graph(neighbour_graph(points, NEIGHBOURS), parts), parts)


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Euclidean distances, from the differences themselves so that none are rounded away."""
    out = np.empty((len(queries), len(rows)))
    for i, query in enumerate(queries):
        gap = rows - query
        out[i] = np.sqrt((gap * gap).sum(1))
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int, partitions: int = PARTITIONS,
            probes: int = PROBES, sample: int = SAMPLE) -> DataFrame:
    """About the ``k`` nearest rows of each query, by Euclidean distance.

    Both tables have ``id`` and ``vector``. A sample's neighbour graph is cut
    into equal parts with few links between them, and a small classifier learns
    which part a vector belongs to. It assigns every row to one partition, and
    sends a query to the ``probes`` likeliest, where all rows are compared.

    Vectors that are null, empty or all 0, or hold a null or non-finite
    component, take no part. The index covers the commonest vector length;
    others are compared in full with vectors of their own length. Rows equal in
    id and vector count once.
    """
    spark = vectors.sparkSession
    valid = lambda df: df.where(usable("vector") & F.exists("vector", lambda x: x != 0)).select(
        "id", F.col("vector").cast("array<double>").alias("vector"))
    vectors, queries = valid(vectors), valid(queries)
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    chosen = (vectors.where(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(sample)
              .select("vector").toPandas()["vector"])
    router = learn_router(matrix(chosen), partitions) if len(chosen) else None

    def assign(df: DataFrame, most: int) -> DataFrame:
        def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                usual = batch["vector"].map(len) == length
                found = pd.Series([[-n] for n in batch["vector"].map(len)], batch.index, dtype=object)
                if usual.any():
                    found[usual] = pd.Series(list(router.route(matrix(batch["vector"][usual]), most)),
                                             batch.index[usual], dtype=object)
                yield batch.assign(cell=found).explode("cell").astype({"cell": "int32"})
        return df.mapInPandas(cells, "id bigint, vector array<double>, cell int")

    return top_in_tiles(keep(assign(vectors, 1), "index"), keep(assign(queries, probes), "probes"), k,
                        "double", distances)


def vector_neighbours(spark: SparkSession, folder: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest vectors of every vector whose id is divisible by ``every``."""
    vectors = read(spark, folder, "embeddings").selectExpr("vec_id id", "embedding vector")
    return nearest(vectors, vectors.where(F.col("id") % every == 0), k)
