"""Telling a text's language by comparing its letter sequences with language prototypes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.letter_profiles import DIMENSIONS, bundle, sequences
from tidemark.llm.tables import read

UNKNOWN = "und"
ADDED = ["lang_pred", "score"]
BUFFERED = 1 << 20  # sequences held for a language before they are added up


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One vector for each language in ``labelled`` (text, lang): the sum over all its texts.

    Every task adds up its own texts, so what is shuffled and collected is
    ``DIMENSIONS`` numbers for each language, however many texts there are.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(DIMENSIONS))
        waiting, size = defaultdict(list), defaultdict(int)

        def flush(lang: str) -> None:
            codes, counts = map(np.concatenate, zip(*waiting.pop(lang)))
            codes, at = np.unique(codes, return_inverse=True)
            totals[lang] += bundle(codes, np.bincount(at, counts))
            size[lang] = 0

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                found = sequences(text.as_py())
                waiting[lang].append(found)
                size[lang] += len(found[0])
                if size[lang] > BUFFERED:
                    flush(lang)
        for lang in list(waiting):
            flush(lang)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS), "value": total.astype("int64")})

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(add_up, "lang string, place bigint, value bigint")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    prototypes = defaultdict(lambda: np.zeros(DIMENSIONS))
    for row in rows:
        prototypes[row["lang"]][row["place"]] = row["value"]
    return {lang: prototypes[lang] for lang in sorted(prototypes)}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add the language whose prototype is nearest to each text by cosine.

    Adds ``lang_pred`` and ``score``, that cosine (0 where it is negative);
    columns with one of these names are replaced. Texts that are null or hold no
    letter are ``und`` with score 0, as all are without prototypes. Equal cosines
    go to the first language by name. Texts are read whole, at any length.
    """
    names = [lang for lang, vector in prototypes.items() if vector.any()]
    table = np.asarray([prototypes[lang] / np.linalg.norm(prototypes[lang]) for lang in names])

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def compare(texts: pa.Array) -> pa.Array:
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            codes, counts = sequences(text.as_py() or "")
            if names and codes.any():
                vector = bundle(codes, counts)
                cosines = table @ vector / max(np.linalg.norm(vector), 1.0)
                best = int(np.argmax(cosines))
                langs[i], scores[i] = names[best], min(max(cosines[best], 0.0), 1.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    kept = [c for c in docs.columns if c.lower() not in ADDED]
    return (docs.select(F.struct(*kept).alias("row"), compare(text_col).alias("found"))
            .select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning, to judge the prototypes by."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, folder, "documents")
    prototypes = learn_prototypes(docs.where(~held_out("doc_id")).select("text", "lang"))
    return predict_language(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
