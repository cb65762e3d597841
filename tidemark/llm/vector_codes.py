"""Vectors compressed to one small number for each of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.entry_tree import EntryTree
from tidemark.llm.tables import keep, read
from tidemark.llm.tiles import usable

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Components beyond this would take squared distances out of 64-bit numbers.
LARGEST = 1 << 15
ADDED = ["code", "error"]
# A key with at least this share of the rows is joined apart from the others.
HOT_SHARE = 0.01


def whole_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a usable vector, each component x turned into floor(4096 * x)."""
    too_large = F.raise_error(F.lit(f"a vector component lies beyond {LARGEST}"))
    return vectors.where(usable(vector_col)).withColumn(vector_col, F.transform(
        vector_col, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x.cast("double") * SCALE)).otherwise(too_large)))


def part_rows(column: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """A batch's vectors, cut into parts: part, row, place in the part."""
    parts, _, width = codebooks.shape
    if set(np.diff(column.offsets.to_numpy())) - {parts * width}:
        raise ValueError(f"vectors must all have {parts * width} components")
    return column.flatten().to_numpy().reshape(-1, parts, width).transpose(1, 0, 2)


def part_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and counts of the parts nearest to each entry, one table for a whole task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        parts, entries, width = codebooks.shape
        totals = np.zeros((parts, entries, width + 1), "int64")  # the last place counts
        for batch in batches:
            for part, rows in enumerate(part_rows(batch.column(0), codebooks)):
                nearest, _ = trees[part].nearest(rows)
                for entry in range(entries):
                    own = rows[nearest == entry]
                    totals[part, entry] += [*own.sum(axis=0), len(own)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())],
                                         ["cell", "total"])
    return add_up


def learn_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each part position: part, entry, place in the part.

    ``vectors`` holds whole numbers. Codebooks start from the rows with the
    smallest ids (null ids last, rows with one id by their vectors), fewer if
    there are fewer rows. Each round assigns every row's parts to their nearest
    entries, then moves each entry to the rounded-down mean of its parts;
    entries without parts stay. Only the small tables of sums are collected.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(entries).collect()
    lengths = {len(r[0]) for r in first}
    if len(lengths) > 1 or any(n % parts for n in lengths):
        raise ValueError(f"vectors must have one length, a multiple of {parts}, not {sorted(lengths)}")
    start = np.asarray([r[0] for r in first], "int64").reshape(len(first), parts, -1 if first else 0)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        sums = (vectors.select(vector_col).mapInArrow(part_sums(codebooks), "cell bigint, total bigint")
                .groupBy("cell").agg(F.sum("total").alias("total")).collect())
        totals = np.zeros(parts * len(first) * (codebooks.shape[2] + 1), "int64")
        for row in sums:
            totals[row["cell"]] = row["total"]
        totals = totals.reshape(parts, len(first), -1)
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, vector_col: str, codebooks: np.ndarray) -> DataFrame:
    """Replace whole-numbered vectors by ``code`` and ``error``.

    ``code`` holds two hexadecimal digits for each part, the number of its
    nearest entry; ``error`` is the squared distance between the vector and the
    one that its code stands for. Columns with one of these names are replaced.
    """
    @F.arrow_udf(T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    def nearest(column: pa.Array) -> pa.Array:
        found = [EntryTree(book).nearest(rows) for book, rows in zip(codebooks, part_rows(column, codebooks))]
        codes = np.asarray([entry for entry, _ in found], "uint8").T
        errors = np.sum([square for _, square in found], axis=0, dtype="int64")
        return pa.StructArray.from_arrays([pa.array([bytes(code).hex() for code in codes], pa.string()),
                                           pa.array(errors)], names=["code", "error"])

    kept = [c for c in vectors.columns if c != vector_col and c.lower() not in ADDED]
    return (vectors.select(F.struct(*kept).alias("row"), nearest(vector_col).alias("found"))
            .select("row.*", "found.code", "found.error"))


def add_group_total(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``key``, null being a key too.

    ``rows`` is read several times, so it should be stored. Keys that hold a
    hundredth of the rows or more are at most a hundred; their totals are sent
    to the rows. The others are shuffled to theirs.
    """
    totals = keep(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("_rows")),
                  "group-totals")
    hot_from = HOT_SHARE * rows.count()
    hot = F.broadcast(totals.where(F.col("_rows") >= hot_from).drop("_rows"))
    usual = totals.where(F.col("_rows") < hot_from).drop("_rows")
    same = rows[key].eqNullSafe(F.col("_key"))
    return (rows.join(hot, same).unionByName(rows.join(hot, same, "left_anti").join(usual, same))
            .select(*rows.columns, out))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, also summed by label, and a hash of the codebooks."""
    vectors = keep(whole_vectors(read(spark, folder, "embeddings").select("vec_id", "label", "embedding"),
                                 "embedding"), "whole-vectors")
    codebooks = learn_codebooks(vectors, "vec_id", "embedding")
    coded = keep(encode(vectors, "embedding", codebooks), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return add_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
