"""Vector searches against brute force."""

import numpy as np
import pytest

from tidemark.llm import inner_product, partition_index, tiles

SCHEMA = "id bigint, vector array<double>"


def rows_of(n, rng):
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(20)]  # copies, so that ties occur
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8]
    return rows, [(1000 + i, v) for i, v in enumerate(odd)] + [(2000, [1.0, 2.0]), (2001, [3.0, 1.0])]


def lists(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


@pytest.mark.parametrize("block", [8192, 7])
def test_largest_products_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(tiles, "ROW_BLOCK", block)
    rows, odd = rows_of(150, np.random.default_rng(0))
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = lists(inner_product.largest_products(vectors, vectors.where("id % 10 = 0"), 5))
    usable = rows + [odd[5]]
    whole = {i: np.floor(np.asarray(v) * 256).astype(int) for i, v in usable}
    for query in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert found.pop(query) == [(i, -s) for s, i in best]
    assert list(found) == [2000] and found[2000] == [(2001, 256 * 256 * 5)]


def test_best_vector_of_a_repeated_id_counts(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0]), (1, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [0.0, 5.0]), (2, [2.0, 0.0]),
            (3, [0.0, 1.0]), (3, [9.0, 0.0]), (3, [9.0, 0.0]), (4, [1.0, 0.0]), (4, [7.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = lists(inner_product.largest_products(vectors, vectors.where("id = 0"), 3))
    assert found == {0: [(3, 9 << 16), (4, 7 << 16), (1, 3 << 16)]}


def test_huge_components_stay_exact():
    big = np.asarray([[2.0 ** 40, 1.0]])
    assert inner_product.negated_products(big, np.asarray([[2.0 ** 20, 3.0]])).tolist() == [[-(2 ** 60 + 3)]]
    assert inner_product.negated_products(big, big).tolist() == [[-(2 ** 63 - 1)]]


def test_nearest_with_all_partitions_is_exact(spark):
    rows, odd = rows_of(300, np.random.default_rng(1))
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = lists(partition_index.nearest(vectors, vectors.where("id % 20 = 0"), 10, 8, 8))
    table = {i: np.asarray(v) for i, v in rows}
    for query in [i for i in table if i % 20 == 0]:
        best = sorted((float(np.sqrt(((table[query] - v) ** 2).sum())), i) for i, v in table.items() if i != query)
        assert found[query] == [(i, pytest.approx(d)) for d, i in best[:10]]
    assert found[2000] == [(2001, pytest.approx(5 ** 0.5))]
    assert not lists(partition_index.nearest(vectors.limit(0), vectors, 10))


def test_recall_on_whole_table(spark, medium):
    found = lists(partition_index.vector_neighbours(spark, medium))
    table = {r["vec_id"]: np.asarray(r["embedding"], float) for r in
             spark.read.parquet(f"{medium}/embeddings.parquet").collect()}
    hits = 0
    for query, near in found.items():
        best = sorted((float(((table[query] - v) ** 2).sum()), i) for i, v in table.items() if i != query)[:10]
        hits += len({i for _, i in best} & {i for i, _ in near})
    assert len(found) == sum(i % 100 == 0 for i in table)
    assert hits >= 0.9 * 10 * len(found)


def test_graph_parts_are_balanced():
    points = np.random.default_rng(2).standard_normal((500, 6))
    label = partition_index.partition_graph(partition_index.neighbour_graph(points, 8), 8)
    assert np.bincount(label).max() <= 1.1 * 500 / 8 + 2
