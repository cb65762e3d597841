"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import vector_codes
from tidemark.llm.entry_tree import EntryTree
from tidemark.llm.tables import keep


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Code and error by id, and the codebooks, for (id, vector) with whole vectors."""
    width = len(rows[0][1]) // parts
    cut = lambda v: [v[i * width:(i + 1) * width] for i in range(parts)]
    books = [[cut(v)[p] for _, v in sorted(rows)[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda book, part: min((gap(part, entry), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in rows:
                groups.setdefault(nearest(book, cut(v)[p])[1], []).append(cut(v)[p])
            for i, group in groups.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
    out = {}
    for i, v in rows:
        found = [nearest(book, part) for book, part in zip(books, cut(v))]
        out[i] = "".join(f"{entry:02x}" for _, entry in found), sum(square for square, _ in found)
    return out, books


@pytest.mark.parametrize("spread", [2, 40, 5000])
@pytest.mark.parametrize("entries", [1, 3, 16, 60])
def test_tree_finds_the_first_nearest_entry(spread, entries):
    rng = np.random.default_rng(spread + entries)
    book = rng.integers(-spread, spread + 1, (entries, 4))
    points = np.vstack([rng.integers(-2 * spread, 2 * spread + 1, (2000, 4)), book])
    squares = ((points[:, None] - book) ** 2).sum(2)
    found, best = EntryTree(book).nearest(points)
    assert np.array_equal(found, squares.argmin(1)) and np.array_equal(best, squares.min(1))


def test_tree_leaves_out_far_entries(monkeypatch):
    from tidemark.llm import entry_tree
    rng = np.random.default_rng(0)
    centres = rng.integers(-10_000, 10_000, (16, 8))
    points = (centres[rng.integers(0, 16, 5000)] + rng.integers(-50, 50, (5000, 8)))
    tree, compared, squares = EntryTree(centres), [], entry_tree.squares
    monkeypatch.setattr(entry_tree, "squares", lambda p, e: compared.append(len(p)) or squares(p, e))
    tree.nearest(points)
    assert sum(compared) < 0.7 * 16 * len(points)


def test_whole_table_equals_the_plain_version(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = [r for r in table if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected, books = plain_codes([(r["vec_id"], [math.floor(4096 * x) for x in r["embedding"]]) for r in usable])
    by_label = Counter()
    for r in usable:
        by_label[r["label"]] += expected[r["vec_id"]][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = vector_codes.embedding_codes(spark, odd).collect()
    assert sorted(map(tuple, found)) == sorted(
        (r["vec_id"], *expected[r["vec_id"]], by_label[r["label"]], digest) for r in usable)


def test_odd_vectors_ties_and_few_rows(spark, scratch):
    rows = [(5, [0.5] * 8, 1), (5, [0.5] * 8, None), (6, [0.25] * 8, 1), (7, None, 1), (8, [], 1),
            (9, [None] * 8, 1), (10, [float("nan")] * 8, 1), (11, [float("inf")] * 8, 2), (None, [-0.1] * 8, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(
        f"{scratch}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, scratch).collect()
    assert sorted((r["vec_id"] or -1, r["code"], r["error"], r["label_error"]) for r in found) == [
        (-1, "03" * 8, 0, 0), (5, "00" * 8, 0, 0), (5, "00" * 8, 0, 0), (6, "02" * 8, 0, 0)]
    vectors = spark.createDataFrame([(1, [1] * 8, "old")], "id bigint, v array<bigint>, Code string")
    books = vector_codes.learn_codebooks(vectors, "id", "v")
    assert vector_codes.encode(vectors, "v", books).columns == ["id", "code", "error"]
    empty = vector_codes.learn_codebooks(vectors.limit(0), "id", "v")
    assert vector_codes.encode(vectors.limit(0), "v", empty).count() == 0


def test_vectors_that_cannot_be_coded_are_named(spark):
    mixed = spark.createDataFrame([(1, [1] * 8), (2, [1] * 16)], "id bigint, v array<bigint>")
    with pytest.raises(ValueError, match="one length"):
        vector_codes.learn_codebooks(mixed, "id", "v")
    huge = spark.createDataFrame([(1, [1e9] * 8)], "id bigint, v array<double>")
    with pytest.raises(Exception, match="beyond"):
        vector_codes.whole_vectors(huge, "v").collect()


def test_totals_of_hot_and_rare_keys(spark):
    rows = [(i, None if i % 3 == 0 else i if i % 3 == 1 else -1, i) for i in range(900)]
    df = keep(spark.createDataFrame(rows, "id bigint, key bigint, value bigint"), "rows")
    totals = Counter()
    for _, key, value in rows:
        totals[key] += value
    found = vector_codes.add_group_total(df, "key", "value", "total").collect()
    assert sorted((r["id"], r["total"]) for r in found) == [(i, totals[key]) for i, key, _ in rows]
