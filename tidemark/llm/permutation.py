"""Pseudorandom permutations of row numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def permute(number: Column, size: Column | int, *key: Column | int) -> Column:
    """Where ``number`` goes under a permutation of 0 .. size - 1.

    A Feistel network over a grid of ``rows * columns`` cells, a near-square
    grid just holding ``size`` numbers: each round shifts one coordinate by a
    hash of the other, which can be undone, so no two numbers meet. A number
    that lands in one of the few cells past ``size`` walks on through the same
    network until it is back inside (cycle walking). A walk visits each outside
    cell at most once, so as many steps as there are outside cells always
    suffice. Different ``key`` values give unrelated permutations.
    """
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    size = as_column(size).cast("bigint")
    keys = [as_column(k) for k in key]
    rows = F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("bigint")
    columns = F.greatest(F.ceil(size / rows), F.lit(1)).cast("bigint")

    def shifted(at: Column, by: Column, round_: Column, width: Column) -> Column:
        return F.pmod(at + F.pmod(F.xxhash64(by, round_, *keys), width), width)

    def network(cell: Column) -> Column:
        column = F.pmod(cell, columns)
        row = ((cell - column) / columns).cast("bigint")
        end = F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(row.alias("row"), column.alias("column")),
            lambda at, i: F.when(i % 2 == 0, F.struct(
                shifted(at["row"], at["column"], i, rows).alias("row"),
                at["column"].alias("column"))).otherwise(F.struct(
                    at["row"].alias("row"),
                    shifted(at["column"], at["row"], i, columns).alias("column"))))
        return end["row"] * columns + end["column"]

    outside = F.sequence(F.lit(1).cast("bigint"), rows * columns - size)
    landed = F.array(network(number.cast("bigint")))
    return F.transform(landed, lambda first: F.when(first < size, first).otherwise(F.aggregate(
        outside, first, lambda at, _: F.when(at < size, at).otherwise(network(at)))))[0]
