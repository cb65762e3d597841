"""Reproducible shuffle of a table into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.permutation import permute
from tidemark.llm.positions import add_start
from tidemark.llm.tables import keep, read


def assign_shards(rows: DataFrame, ids: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered over the whole table in an order fixed by ``ids``; a
    Feistel permutation of those numbers shuffles them. Shuffled place p is slot
    p div shards of shard p mod shards, so shard sizes differ by one at most,
    slots have no gaps, and a row's place follows from its number, the row count
    and the seed alone. Null and repeated ids are numbered like others; fully
    equal rows may trade places. An empty table gives an empty table.
    """
    total = rows.count()
    place = permute(F.col("row_number"), total, seed)
    return (add_start(rows, ids, F.lit(1), "row_number")
            .withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", ((F.col("_place") - F.col("shard")) / shards).cast("bigint"))
            .drop("_place"))


def document_shards(spark, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and checksum.

    A null text has no bytes: size 1 (the separator) and checksum 0.
    """
    text = F.coalesce("text", F.lit(""))
    digests = keep(read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32")), "document-digests")
    placed = assign_shards(digests, ["doc_id", "size", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")
