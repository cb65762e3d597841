"""Groups of near-duplicate documents, by an exact parity-sketch join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import stars
from tidemark.llm.shingles import mix, text_sets
from tidemark.llm.tables import keep, read

# Texts are linked from this similarity on: shared shingles * 4 >= all shingles * 3.
# So the sets of linked texts differ in at most a third as many shingles as
# either holds.
SHARED, ALL = 4, 3

# Set sizes band[k] <= n < band[k + 1] share a sketch of the same length.
BANDS = [1] + [3 ** k * 8 for k in range(40)]

# Sketch segments for each shingle of a band's largest sets: few, to keep the
# shuffle of all texts' segments small.
DENSITY = 0.4

# Words of 64 bits in the short sketch that two candidates are compared by.
SHORT_WORDS = 8

# Bits of the filter that tells which texts are worth comparing.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15

# Times that each segment's texts are compared with one of them only.
STAR_ROUNDS = 3


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit number that stands for a whole shingle set."""
    total = mix(hashes).sum(dtype="uint64") + np.uint64(len(hashes))
    return int(mix(np.asarray([total], "uint64")).view("int64")[0])


def sketches(hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """A set's parity sketches: band, how many segments must agree, and segments.

    A sketch has a long row of bits, all 0 at first; each shingle flips the bit
    its hash names. So two sketches differ in at most as many bits, and in at
    most as many segments, as the sets differ in shingles. Nearly all bits are
    0, so a segment is written as the XOR of its shingles' hashes, and empty
    ones are left out.

    Linked sets differ in at most n / 3 shingles; of m segments that are not
    empty, m - n / 3 or more must then agree. Should a set have too few, one
    more segment stands for all such sets of its band. A set whose partner may
    lie in the next band gets a sketch of that band, too.
    """
    n = len(hashes)
    changed = n // ALL
    band = int(np.searchsorted(BANDS, n, side="right")) - 1
    for k in range(band, band + 2):
        if k > band and n * SHARED < BANDS[k] * ALL:
            return
        segments = int(DENSITY * BANDS[k + 1]) + 24
        place = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        salt = np.uint64(segments << 32) + place[starts]
        found = mix(np.bitwise_xor.reduceat(hashes, starts) ^ mix(salt))
        agree = len(found) - changed
        if agree < 1:
            found, agree = np.append(found, mix(np.asarray([segments], "uint64"))), 1
        yield k, agree, found.view("int64")


def each_batch(rows_of: Callable, names: list[str]) -> Callable:
    """An Arrow map that gives ``rows_of`` each batch and a set that lasts a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for columns in rows_of(batch, seen):
                yield pa.RecordBatch.from_arrays(list(columns), names)
    return run


def set_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``set_id`` and ``n_shingles`` of every document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batch, _seen):
        sets = [(set_key(s), len(s)) for s in text_sets(batch.column(1))]
        keys, sizes = np.asarray(sets, "int64").reshape(-1, 2).T
        yield batch.column(0), pa.array(keys), pa.array(sizes)

    return docs.select(id_col, text_col).mapInArrow(
        each_batch(rows, [id_col, "set_id", "n_shingles"]),
        f"`{id_col}` {kind}, set_id bigint, n_shingles bigint")


def promising(docs: DataFrame, text_col: str) -> DataFrame:
    """``set_id`` of the texts whose sketches agree with others in enough segments.

    A segment found in one text only agrees with nothing. A task skips texts it
    has seen, so a group of copies shrinks before it is shuffled.
    """
    def rows(batch, seen):
        segments, keys, needs, size = [], [], [], 0

        def flush():
            counts = [len(s) for s in segments]
            return [pa.array(x) for x in (np.concatenate(segments), np.repeat(keys, counts),
                                          np.repeat(needs, counts))]

        for hashes in text_sets(batch.column(0)):
            key = set_key(hashes)
            if not len(hashes) or key in seen:
                continue
            seen.add(key)
            for band, agree, found in sketches(hashes):
                segments.append(found)
                keys.append(key)
                needs.append(band << 40 | agree)
                size += len(found)
            if size > 200_000:
                yield flush()
                segments, keys, needs, size = [], [], [], 0
        if segments:
            yield flush()

    found = docs.select(text_col).mapInArrow(each_batch(rows, ["segment", "set_id", "need"]),
                                             "segment bigint, set_id bigint, need bigint")
    return (found.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("segment")))
            .where("texts > 1").groupBy("set_id", "need").count()
            .where(F.col("count") >= F.col("need").bitwiseAND(F.lit((1 << 40) - 1)))
            .select("set_id").distinct())


def candidates(sets: DataFrame) -> DataFrame:
    """Texts under those of their shingles that lead to every possible partner.

    Linked texts share three quarters of either's shingles. Of a text's shingles
    that others have too, sorted from rare to common, the two have one in common
    among the first ``common - least + 1`` of each. So a passage that very many
    texts share is hardly ever needed. ``own`` counts the shingles that no other
    text here has, ``common`` the rest; ``bits`` is a short parity sketch of those.
    """
    def rows(batch, _seen):
        for key, data in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = np.frombuffer(data, "int64")
            yield [pa.array(x) for x in (hashes, np.full(len(hashes), key), np.full(len(hashes), len(hashes)))]

    found = sets.select("set_id", "hashes").mapInArrow(each_batch(rows, ["segment", "set_id", "size"]),
                                                       "segment bigint, set_id bigint, size bigint")
    common = F.size("found")
    word = F.pmod(F.shiftright("segment", 6), F.lit(SHORT_WORDS))
    flipped = F.expr("shiftleft(1L, int(segment & 63))")
    least = F.ceil(F.col("size") * ALL / SHARED).cast("int")
    return (found.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("segment")))
            .where("texts > 1").groupBy("set_id", "size")
            .agg(F.sort_array(F.collect_list(F.struct("texts", "segment"))).alias("found"),
                 F.array(*[F.bit_xor(F.when(word == i, flipped).otherwise(F.lit(0))) for i in
                           range(SHORT_WORDS)]).alias("bits"))
            .where(common >= least)
            .select("set_id", "bits", (F.col("size") - common).alias("own"), common.alias("common"),
                    F.explode(F.slice("found", F.lit(1), common - least + 1)).alias("s"))
            .select(F.col("s.segment").alias("segment"), "set_id", "own", "common", "bits"))


def may_link(a: str, b: str) -> Column:
    """Whether what is known of two texts allows a link.

    They differ in both texts' own shingles. Of the others, they differ in at
    least as many as one has more than the other, and as their sketches have
    different bits.
    """
    own, common = (F.col(f"{a}.{c}") + F.col(f"{b}.{c}") for c in ("own", "common"))
    more = F.abs(F.col(f"{a}.common") - F.col(f"{b}.common"))
    bits = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
               for i in range(SHORT_WORDS))
    return (own + F.greatest(more, bits)) * (SHARED + ALL) <= (own + common) * (SHARED - ALL)


def candidate_sets(docs: DataFrame, text_col: str, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the texts in ``wanted``, once each.

    Which texts to look at is told by a fixed number of bits; a text let through
    by mistake only costs space.
    """
    spark = docs.sparkSession
    bit = F.pmod("set_id", F.lit(FILTER_BITS))
    maps = wanted.groupBy(F.floor(bit / BITMAP_BITS).alias("block")).agg(
        F.expr(f"bitmap_construct_agg(pmod(set_id, {BITMAP_BITS}))").alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), "uint8")
    for m in maps:
        bits[m["block"]] = np.frombuffer(m["bits"], "uint8")
    shared = spark.sparkContext.broadcast(bits.ravel())

    def rows(batch, seen):
        keys, sets = [], []
        for hashes in text_sets(batch.column(0)):
            key = set_key(hashes)
            at = key % FILTER_BITS
            if key not in seen and shared.value[at >> 3] >> (at & 7) & 1:
                seen.add(key)
                keys.append(key)
                sets.append(hashes.tobytes())
        yield pa.array(keys, pa.int64()), pa.array(sets, pa.binary())

    return (docs.select(text_col).mapInArrow(each_batch(rows, ["set_id", "hashes"]),
                                             "set_id bigint, hashes binary")
            .dropDuplicates(["set_id"]))


@F.pandas_udf(T.BooleanType())
def linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two shingle sets are similar enough."""
    def similar(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")
        if min(len(x), len(y)) * SHARED < max(len(x), len(y)) * ALL:
            return False
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both * SHARED >= (len(x) + len(y) - both) * ALL
    return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)


def links_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are linked."""
    return (pairs.join(sets.selectExpr("set_id a", "hashes x"), "a")
            .join(sets.selectExpr("set_id b", "hashes y"), "b")
            .where(linked("x", "y")).select("a", "b"))


def set_links(docs: DataFrame, text_col: str) -> DataFrame:
    """Links (``a``, ``b``) between texts that join the same groups as all links do.

    The texts under one segment are first compared with one of them, another in
    each round. Groups of many copies come together that way, without a pair for
    every two. Then every pair that shares a segment and is still apart is
    compared, so no group stays split.
    """
    sets = keep(candidate_sets(docs, text_col, keep(promising(docs, text_col), "promising")),
                "shingle-sets")
    under = keep(candidates(sets), "segments")
    text = F.struct("set_id", "own", "common", "bits", "root")
    links = None
    for turn in range(STAR_ROUNDS + 1):
        groups = under.withColumn("root", F.col("set_id"))
        if links is not None:
            groups = (under.join(stars(links).withColumnRenamed("node", "set_id"), "set_id", "left")
                      .withColumn("root", F.coalesce("root", "set_id")))
        groups = groups.select("segment", text.alias("x"))
        # The text with the fewest shingles of its own is nearest to the others.
        central = F.struct(F.col("x.own") if turn == 0 else F.lit(0), F.xxhash64("x.set_id", F.lit(turn)))
        apart = (groups.groupBy("segment").agg(F.min("x.root").alias("r"), F.max("x.root").alias("s"),
                                               F.min_by("x", central).alias("y")).where("r <> s"))
        if turn == STAR_ROUNDS:
            groups = keep(groups.join(apart.select("segment"), "segment"), "apart")
            pairs = groups.join(groups.select("segment", F.col("x").alias("y")),
                                "segment").where(F.col("x.root") < F.col("y.root"))
        else:
            pairs = groups.join(apart.select("segment", "y"), "segment").where("x.root <> y.root")
        pairs = (pairs.where(may_link("x", "y"))
                 .selectExpr("least(x.set_id, y.set_id) a", "greatest(x.set_id, y.set_id) b").distinct())
        found = keep(links_of(pairs, sets), "links")
        links = found if links is None else links.unionByName(found)
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``.

    Texts whose sets of distinct five-word shingles share three quarters of all
    their shingles are linked; ``component_id`` is the least id reachable by
    links. A text of fewer words is one shingle. Null texts and those without
    words have none, and are linked with nothing, not even each other. Repeated
    rows are copies of each other. Shingles are compared by 64-bit hashes.
    """
    table = keep(set_table(docs, id_col, text_col), "sets")
    filled = table.where("n_shingles > 0")
    groups = stars(set_links(docs, text_col)).withColumnRenamed("node", "set_id")
    firsts = filled.groupBy("set_id").agg(F.min(id_col).alias("first"))
    rooted = (firsts.join(groups, "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_set = rooted.join(least, "root").select("set_id", "component_id")
    return (table.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id")))
            .join(by_set, "set_id", "left")
            .select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
