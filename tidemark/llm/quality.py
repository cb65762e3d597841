"""Scoring document quality from the shape of the text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.additive_model import fit_additive_model
from tidemark.llm.tables import read

# The model learns from this many labelled texts at most, chosen by a hash of
# their ids. Its tables have a few hundred entries, which more rows hardly move.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.7

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
SPACE = b" \t\n\r\x0b\x0c"
STOPS = b".,;:?"
SYMBOLS = bytes(b for b in range(33, 127) if b not in UPPER + LOWER + DIGITS + STOPS)
CLASSES = [UPPER, LOWER, DIGITS, SPACE, STOPS, SYMBOLS, b"!", b"|"]


def text_features(text: str) -> list[float]:
    """Length, character classes, word and line statistics of a whole text."""
    data = text.encode("utf-8", "replace")
    size = max(len(data), 1)
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    counts = Counter(words)
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    return [
        math.log1p(len(data)),
        *[(len(data) - len(data.translate(None, c))) / size for c in CLASSES],
        len(data) / n_words,
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        math.log1p(max(map(len, counts), default=0)),
        len(set(lines)) / n_lines,
        math.log1p(len(data) / n_lines),
        sum(map(str.isalpha, words)) / n_words,
        sum(map(str.isupper, words)) / n_words,
    ]


FEATURES = len(text_features(""))


def feature_rows(column: pa.Array) -> np.ndarray:
    rows = [text_features(t.as_py() or "") for t in column]
    return np.asarray(rows, "float64").reshape(len(rows), FEATURES)


def score_quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text",
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Replace the text column by ``score``, the chance that a text is good.

    ``labelled`` has ``text`` and ``label`` (1 good, 0 not); rows with another
    label are left out. It may hold ``training_rows`` rows at most. Null texts
    are scored as empty ones. Equal texts get equal scores.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(feature_rows(batch.column(0)).tolist(), pa.list_(pa.float64())),
                 batch.column(1)], ["features", "label"])

    rows = (labelled.where("label in (0, 1)").selectExpr("text", "int(label) label")
            .mapInArrow(features, "features array<double>, label int").limit(training_rows).collect())
    rows.sort()  # the order of arrival must not move sums of floats
    model = fit_additive_model(np.asarray([r["features"] for r in rows]).reshape(-1, FEATURES),
                               np.asarray([r["label"] for r in rows], "float64"))
    kept = [c for c in docs.columns if c not in (text_col, "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.probability(feature_rows(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(chance)],
                                             [*kept, "score"])

    schema = T.StructType([*docs.select(*kept).schema, T.StructField("score", T.DoubleType())])
    return docs.select(*kept, text_col).mapInArrow(score, schema)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, to judge the model by."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4 == 2


def labelled_documents(spark: SparkSession, folder: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and quality labels to learn from: none held out, ``rows`` at most."""
    chosen = (read(spark, folder, "labels").where(~held_out("doc_id")).where("quality in (0, 1)")
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (read(spark, folder, "documents").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, labelled_documents(spark, folder)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
