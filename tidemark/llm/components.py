"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keep


def stars(links: DataFrame) -> DataFrame:
    """Turn links (``a``, ``b``) into one row per node and its component's least node.

    Alternates two steps until nothing changes: tie each node's larger
    neighbours to its least one, then each node and its smaller neighbours to
    the least of them. Long chains shrink by about half each time. A node with
    very many neighbours is only ever the key of an aggregate or a join that
    adaptive execution can split. Nodes without links do not appear.
    """
    links = keep(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(),
                 "links")
    before = None
    while True:
        both = links.unionByName(links.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a k", "least(a, m) m")
        large = both.where("b > a").join(least, F.col("a") == F.col("k")).selectExpr("b a", "m b")
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        small = large.join(least, F.col("a") == F.col("k"))
        links = keep(small.selectExpr("b a", "m b").unionByName(small.selectExpr("a", "m b"))
                     .where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.selectExpr("a node", "b root")
        before = now
