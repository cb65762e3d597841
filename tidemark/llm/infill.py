"""Rearranging texts so that a model learns to fill in a missing middle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.boundary_set import BoundarySet
from tidemark.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others: those that show the suffix before the prefix
ADDED = ["n", "form", "prefix_chars", "middle_chars", "output"]

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def token_boundaries(text: np.ndarray) -> BoundarySet:
    """Where tokens of a UTF-8 text begin or end, in code points from its start.

    A token is a run of letters A-Z and a-z, or any other single code point.
    """
    letter = LETTER[text[text & 0xC0 != 0x80]]  # first bytes of the code points
    mask = np.ones(len(letter) + 1, bool)
    mask[1:-1] = ~(letter[1:] & letter[:-1])
    return BoundarySet(mask)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def cut_offsets(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Number of tokens, and both cuts in code points, drawn by two numbers."""
    rows = np.zeros((3, len(texts)), "int64")
    for i, (text, *draws) in enumerate(zip(texts, one.to_pylist(), two.to_pylist())):
        data = text.as_buffer()
        boundaries = token_boundaries(np.frombuffer(data, "uint8") if data else np.zeros(0, "uint8"))
        cuts = sorted(draw % len(boundaries) for draw in draws)
        rows[:, i] = len(boundaries) - 1, *map(boundaries.select, cuts)
    return pa.StructArray.from_arrays(list(map(pa.array, rows)), names=["n", "first", "second"])


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    part = "(.*?)"
    return (F.when(form == "psm", F.regexp_replace(
                output, f"(?s)^{PREFIX}{part}{SUFFIX}{part}{MIDDLE}(.*)", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(
                output, f"(?s)^{SUFFIX}{part}{PREFIX}{part}{MIDDLE}(.*)", "$2$3$1"))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Cut each text at two token boundaries and move its middle to the end.

    Adds ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. Form ``psm`` gives prefix, suffix, middle; ``spm`` suffix,
    prefix, middle, each part after its mark. Cuts and form follow from the id
    and ``seed`` alone, so reruns agree and rows with one id share their draws.

    ``plain`` texts stay as they are and have null lengths: a share of all, and
    those that are empty or hold a mark already, which could not be restored.
    Null texts count as empty, null ids as an empty id. Columns of the input
    with one of the new names are replaced. Texts are cut whole, at any length.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("bigint")
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    cut = docs.select(F.struct(*kept).alias("row"), text.alias("text"), draw(2).alias("plain"), draw(3).alias("order"),
                      cut_offsets(text, draw(0), draw(1)).alias("cut"))
    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(mark)
    form = (F.when((text == "") | marked | (F.col("plain") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    part = lambda start, end: text.substr((start + 1).cast("int"), (end - start).cast("int"))
    prefix, middle = part(F.lit(0), first), part(first, second)
    suffix = part(second, F.length(text))
    first_part, second_part = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), suffix)
    last_part = F.concat(F.lit(MIDDLE), middle)
    output = (F.when(F.col("form") == "psm", F.concat(first_part, second_part, last_part))
              .when(F.col("form") == "spm", F.concat(second_part, first_part, last_part))
              .otherwise(text))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "row.*", F.col("cut.n").alias("n"), "form", F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second - first).alias("middle_chars"), output.alias("output"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with hashes of the output and of the text restored from it."""
    done = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
