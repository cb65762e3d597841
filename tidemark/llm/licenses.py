"""Finding license notices in texts by set similarity with known notices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license; their words must stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Lines that name a license in other ways. Their words must stand in a row too:
# so few common words are close together in many texts.
LINES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
}

# Passages of license texts; most of their words must stand close together, in any
# order.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
}
CONTAINMENT = 0.9

# Blocks are twice this many words long and start every so many words, so any
# run of up to this many words lies whole within one. Longer notices are found by
# their pieces of this length; a longer phrase makes all blocks longer.
STEP = 32

FINDINGS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def pieces(words: list[str]) -> list[list[str]]:
    """A notice as a whole, or pieces of equal length of at most ``STEP`` words."""
    count = -(-len(words) // STEP)
    return [words[i * len(words) // count:(i + 1) * len(words) // count] for i in range(count)]


def template_index(spark: SparkSession, templates: list[tuple], order: dict[str, int]) -> DataFrame:
    """One row for each prefix token of each template.

    A template's tokens are sorted from rare to common. A block that shares
    ``least`` of its ``n`` tokens must hold one of the first n - least + 1.
    """
    rows = []
    for words, label, phrase, base, share in templates:
        tokens = sorted(set(words), key=order.__getitem__)
        least = math.ceil(share * len(tokens) - 1e-9)
        for at in range(len(tokens) - least + 1):
            rows.append((order[tokens[at]], at, [order[t] for t in tokens], least, label,
                         words if phrase else None, base))
    return spark.createDataFrame(rows, "_token int, _at int, _template array<int>, _least int, "
                                       "_label string, _phrase array<string>, _counts boolean")


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, containment: float = CONTAINMENT,
                  lines: dict[str, str] | None = None) -> DataFrame:
    """Add license findings to every row; the text column goes.

    An exact set-similarity join of text blocks with license templates: tokens
    are ordered by how many texts hold them; only blocks with one of a
    template's rarest tokens meet it, and only if the number of tokens (length
    filter) and what is left after the first common token (position filter)
    still allow enough overlap. Phrases and lines need all tokens and their words
    in a row; notices the share ``containment`` of their tokens. A notice may have
    any length: any piece of ``STEP`` words of it will do. When notices are given,
    lines are only those given too.

    Adds ``n_words``; ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null);
    ``base_labels`` (of phrases) and ``labels`` (of all), sorted and
    comma-joined, empty if none; ``score``, the largest containment found, else
    0. Null and empty texts have no words. Repeated rows are scanned one by one;
    columns with one of these names are replaced.
    """
    spark = docs.sparkSession
    phrases = PHRASES if phrases is None else phrases
    lines = LINES if lines is None and notices is None else lines or {}
    notices = NOTICES if notices is None else notices
    templates = [(p.split(), label, True, True, 1.0) for p, label in phrases.items()]
    templates += [(p.split(), label, True, False, 1.0) for p, label in lines.items()]
    templates += [(piece, label, False, False, containment) for p, label in notices.items() for piece in pieces(p.split())]
    step = max([STEP, *[len(words) for words, *_ in templates]])
    vocabulary = sorted({w for words, *_ in templates for w in words})

    known = F.array(*[F.lit(w) for w in vocabulary]).cast("array<string>")
    counted = (docs.select(F.explode(F.array_intersect(words_of(F.col(text_col)), known)).alias("w"))
               .groupBy("w").count().collect())  # a row per template word at most
    texts = {r["w"]: r["count"] for r in counted}
    by_rarity = sorted(vocabulary, key=lambda w: (texts.get(w, 0), w))
    order = {w: i for i, w in enumerate(by_rarity)}
    index = template_index(spark, templates, order)
    prefix = sorted({by_rarity[r["_token"]] for r in index.select("_token").distinct().collect()})

    kept = [c for c in docs.columns if c not in (text_col, *FINDINGS)]
    rows = docs.select(F.struct(*kept).alias("_kept"), F.monotonically_increasing_id().alias("_row"),
                       words_of(F.col(text_col)).alias("_words"))
    hits = F.array_distinct(F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(prefix), F.floor(i / step).cast("int"))),
        lambda b: b.isNotNull()))
    # A word lies in the block that starts in its own step and in the one before.
    blocks = F.filter(F.array_distinct(F.concat(hits, F.transform(hits, lambda b: b - 1))),
                      lambda b: b >= 0)
    block = F.slice("_words", F.col("_block") * step + 1, F.lit(2 * step))
    ranked = F.array(*[F.lit(w) for w in by_rarity]).cast("array<string>")
    cut = (rows.withColumn("_blocks", blocks)
           .select("_kept", "_row", F.size("_words").cast("bigint").alias("n_words"),
                   F.when(F.size("_blocks") > 0, F.col("_words")).alias("_words"),
                   F.explode_outer("_blocks").alias("_block"))
           .select("_kept", "_row", "n_words", "_block", block.alias("_words"))
           .withColumn("_set", F.array_sort(F.transform(
               F.array_intersect("_words", ranked),
               lambda w: (F.array_position(ranked, w) - 1).cast("int")))))
    met = (cut.withColumn("_token", F.explode_outer("_set"))
           .join(F.broadcast(index), "_token", "left"))
    place = F.array_position("_set", F.col("_token"))  # from 1
    possible = ((F.size("_set") >= F.col("_least"))
                & (1 + F.least(F.size("_template") - F.col("_at") - 1, F.size("_set") - place)
                   + F.least(F.col("_at"), place - 1) >= F.col("_least")))
    shared = F.when(possible, F.size(F.array_intersect("_set", "_template"))).otherwise(0)
    starts = F.transform(F.filter(
        F.sequence(F.lit(0), F.lit(step - 1)),
        lambda i: F.slice("_words", i + 1, F.size("_phrase")) == F.col("_phrase")),
        lambda i: (F.col("_block") * step + i).cast("bigint"))
    verified = (met.withColumn("_shared", shared)
                .withColumn("_fits", F.coalesce(F.col("_shared") >= F.col("_least"), F.lit(False)))
                .withColumn("_starts", F.when(F.col("_fits") & F.col("_phrase").isNotNull(), starts))
                .withColumn("_stands", F.coalesce(F.size("_starts") > 0, F.lit(False)))
                .withColumn("_base", F.col("_stands") & F.col("_counts"))
                .withColumn("_found", F.col("_stands") | (F.col("_fits") & F.col("_phrase").isNull())))
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (verified.groupBy("_row").agg(
        F.first("_kept").alias("_kept"), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("_base"), F.size("_starts"))), F.lit(0)).alias("n_base"),
        F.min(F.when(F.col("_base"), F.array_min("_starts"))).alias("first_word"),
        F.max(F.when(F.col("_base"), F.array_max("_starts"))).alias("last_word"),
        listed(F.collect_set(F.when(F.col("_base"), F.col("_label")))).alias("base_labels"),
        listed(F.collect_set(F.when(F.col("_found"), F.col("_label")))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("_found"), F.col("_shared") / F.size("_template"))),
                   F.lit(0.0)).alias("score"))
        .select("_kept.*", *FINDINGS))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License findings of every document."""
    return scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
