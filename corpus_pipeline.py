"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents its predecessor kept and the folder
of input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, near_duplicates, packing, quality
from tidemark.llm.tables import keep, read


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null texts are judged as empty ones. Rows that stay keep all their columns,
    whatever these are called, and repeated rows stay or go together.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scored = quality.score_quality(rows, quality.labelled_documents(spark, sf_dir))
    return scored.where(F.col("score") >= quality.KEEP_FROM).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the least id.

    Ids may be null or repeated, so rows are told apart by a stored number. Texts
    that are null or have no words are like no other, so all of them stay.
    """
    rows = keep(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("_row")),
                "numbered-documents")
    groups = near_duplicates.near_duplicates(rows.select("_row", "row.text"), "_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = (rows.select("_row", "row.doc_id").join(groups, "_row").groupBy("component_id")
              .agg(F.min_by("_row", order).alias("_row")).select("_row"))
    return rows.join(firsts, "_row", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's text to meet its share of the mix.

    Texts that are null or have no words take no part in a mix of words, and go.
    A null source is a source of its own. ``n_chars`` is set anew.
    """
    mixed = mixing.mix_texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in as few sequences as possible.

    A null or empty text is its end mark alone. Only ids and places are returned.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
