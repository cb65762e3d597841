"""Mixing sources so that each supplies a chosen share of the words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.permutation import permute
from tidemark.llm.positions import add_start
from tidemark.llm.tables import keep, read

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5       # words in the mix, as a share of all words
REPEATS = 2       # how often one word may be taken
BLOCK_WORDS = 256
SHARD_BLOCKS = 1024


def source_targets(sizes: list[int], weights: list[float], total: float,
                   repeats: int = REPEATS) -> list[float]:
    """Split ``total`` words by weight, none above ``repeats`` times its size.

    What a full source cannot take goes to the others by weight, until none is
    above its limit.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] > repeats * sizes[i] * weight}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def source_table(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                 block: int = BLOCK_WORDS) -> list[dict]:
    """Size, target and block counts of every source, by code point, null last.

    The list of sources is small (a row per source), so it is worked out on the
    driver. A source supplies whole passes over its blocks and then some of them.
    """
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [int(r["size"]) for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))],
                             share * sum(sizes))
    table, first = [], 0
    for i, (row, size, target) in enumerate(zip(found, sizes, targets)):
        blocks = -(-size // block)
        passes = min(REPEATS, int(target // size)) if size else 0
        draws = passes * blocks + round((target - passes * size) / block) if size else 0
        draws = min(draws, REPEATS * blocks)
        table.append({"source_no": i, "source": row["source"], "source_size": size,
                      "target": target, "blocks": blocks, "draws": draws, "first_draw": first})
        first += draws
    return table


SOURCE_SCHEMA = ("source_no int, source string, source_size bigint, target double, "
                 "blocks bigint, draws bigint, first_draw bigint")


def mix_plan(spark: SparkSession, sources: list[dict], seed: int = 0,
             shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Which block fills each slot of each output shard.

    A permutation of all slots deals every source's draws over the shards: a
    shard's source counts are a multinomial draw given the sources' totals, so
    the totals are met exactly. A source's draws run through its blocks in a
    pseudorandom order, a new one for each pass.
    """
    total = sum(s["draws"] for s in sources)
    known = spark.createDataFrame([tuple(s.values()) for s in sources if s["draws"]], SOURCE_SCHEMA)
    slots = spark.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        F.pmod("id", F.lit(shard_blocks)).alias("slot"),
        permute(F.col("id"), total, seed).alias("_draw"))
    edges = [s["first_draw"] for s in sources if s["draws"]]
    numbers = [s["source_no"] for s in sources if s["draws"]]
    # How many sources start at or before the draw tells whose it is.
    owner = F.element_at(F.lit(numbers or [0]), F.greatest(F.lit(1), F.size(
        F.filter(F.lit(edges or [0]), lambda e: e <= F.col("_draw")))))
    drawn = (slots.withColumn("source_no", owner.cast("int"))
             .join(F.broadcast(known), "source_no")
             .withColumn("_turn", F.col("_draw") - F.col("first_draw"))
             .withColumn("pass", F.floor(F.col("_turn") / F.col("blocks")).cast("int"))
             .withColumn("_turn", F.pmod("_turn", "blocks")))
    block = permute(F.col("_turn"), F.col("blocks"), seed, F.col("source_no"), F.col("pass"))
    return drawn.select("shard", "slot", "source_no", "pass", block.alias("block"))


def draw_spans(docs: DataFrame, ids: list[str], seed: int = 0,
               block: int = BLOCK_WORDS) -> tuple[DataFrame, list[dict]]:
    """Which word spans of each document the mix takes, and the sources' table.

    ``docs`` has ``ids``, ``source`` and ``size`` (words). Each source's
    documents, laid end to end, are cut into blocks of ``block`` words, and a
    document gets a row for each block that holds words of it: ``from`` (word
    in the document), ``words`` and ``passes`` (those that draw the block, null
    if none). A document without words gets one row without a span. Null is a
    source of its own. Fully equal rows are laid out side by side.
    """
    spark = docs.sparkSession
    sources = source_table(docs, block=block)
    laid = add_start(docs, ids, F.col("size"), "_start", ["source"])
    if sources:
        names = spark.createDataFrame([(s["source"], s["source_no"], s["source_size"], s["target"])
                                       for s in sources],
                                      "_name string, source_no int, source_size bigint, target double")
        laid = laid.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    else:
        laid = laid.selectExpr("*", "0 source_no", "0L source_size", "0D target")
    end = F.col("_start") + F.col("size")
    first = F.floor(F.col("_start") / block)
    spans = laid.withColumn("_block", F.explode_outer(F.when(
        F.col("size") > 0, F.sequence(first, F.floor((end - 1) / block)))))
    begin = F.greatest("_start", F.col("_block") * block)
    spans = (spans.withColumn("from", begin - F.col("_start"))
             .withColumn("words", F.least(end, (F.col("_block") + 1) * block) - begin))
    drawn = (mix_plan(spark, sources, seed).groupBy("source_no", F.col("block").alias("_block"))
             .agg(F.collect_set("pass").alias("passes")))
    return spans.join(drawn, ["source_no", "_block"], "left").drop("_block", "source_no"), sources


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``size``, the text's number of words; a null text has none."""
    return docs.withColumn("size", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Every row of the documents gets one, repeated rows included.
    """
    docs = keep(with_words(read(spark, folder, "documents")).select(
        "doc_id", "source", "size", F.monotonically_increasing_id().alias("_row")), "document-words")
    spans, _ = draw_spans(docs, ["doc_id", "size"])
    taken = F.coalesce(F.sum(F.col("words") * F.size("passes")), F.lit(0))
    return (spans.groupBy("_row", "doc_id", "size", "source", "source_size", "target")
            .agg(taken.cast("bigint").alias("taken")).drop("_row"))


def mix_texts(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each document and pass that takes of it.

    Rows keep their columns; ``text`` holds the words that the pass takes, in
    order and with the white space after them, or the whole text if it takes
    all. Documents that no pass draws from, and those without words, go. What is
    taken follows from the rows' values alone, not from files or partitions
    (columns that hold maps don't count).
    """
    values = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind]
    rows = keep(docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*values).alias("_key"),
                            F.monotonically_increasing_id().alias("_row")), "mixed-rows")
    words = with_words(rows.select("_row", "_key", "row.source", "row.text")).drop("text")
    spans, _ = draw_spans(keep(words, "document-words"), ["_key"])
    parts = (spans.select("_row", F.col("size").alias("_size"), "from", "words",
                          F.explode("passes").alias("_pass"))
             .groupBy("_row", "_pass", "_size")
             .agg(F.sum("words").alias("_words"),
                  F.sort_array(F.collect_list(F.struct("from", "words"))).alias("_spans")))
    text = F.col("row.text")
    pieces = F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform(F.col("_spans"), lambda s: F.slice(
        F.col("_pieces"), (s["from"] + 1).cast("int"), s["words"].cast("int")))), "")
    whole = F.col("_words") == F.col("_size")
    return (rows.select("_row", "row").join(parts, "_row")
            .withColumn("_pieces", F.when(~whole, pieces))
            .withColumn("row", F.col("row").withField("text", F.when(whole, text).otherwise(cut)))
            .select("row.*"))
