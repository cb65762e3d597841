"""Scoring documents by how much more a target model expects them than a background one.

Both models share one vocabulary: the words, and pairs of neighbouring words, that
the target's texts hold at least twice. What a model saw of other words goes to
their spelling, and what it saw of other pairs to the two words on their own. So
every word has a chance, each model's chances add up to 1, and a text gains
nothing from rare words that only it and one of the models have seen. Counts come
from all texts, and the vocabulary grows with them.

Texts are handled in chunks of about half a million words, stored as numbers into a
list of the chunk's words. Its distinct words and pairs are counted before they
are shuffled, packed by ranges of their hashes, and the counts over all texts come
back in the same order. So neither model ever stands in one place, texts are never
shuffled, and what is shuffled is a few bytes for each word of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shingles import PLACES, WHITE, mix, word_hashes
from tidemark.llm.tables import keep, keep_by, read

BYTES = 256
SPACE = 32
SLICE_BYTES = 1 << 20
CHUNK_WORDS = 1 << 19
# Words of text for each range of hashes; a range is counted in one task.
RANGE_WORDS = 1 << 20
# How many observations a coarser estimate counts for.
SMOOTHING = 8.0
KNOWN_FROM = 2

ADDED = ["n_tokens", "target_loss", "background_loss", "score"]
CHUNK_FIELDS = [
    ("chunk", T.LongType()), ("bytes", T.ArrayType(T.LongType())), ("lengths", T.ArrayType(T.LongType())),
    ("tokens", T.ArrayType(T.IntegerType())), ("words", T.BinaryType())]

ONE = np.uint64(1)
KEY_SHIFT = np.uint64(8)  # keys of 56 bits are distinct enough, and take less room
PLAIN = np.arange(BYTES, dtype="uint8")
PLAIN[ord("A"):ord("Z") + 1] += 32
PLAIN[WHITE] = SPACE


def plain_bytes(text: pa.Scalar) -> np.ndarray:
    """A text's words, A-Z taken as a-z, each followed by one space."""
    data = text.as_buffer() if text.is_valid else None
    data = PLAIN[np.frombuffer(data, "uint8")] if data else PLAIN[:0]
    data = np.concatenate([[SPACE], data, [SPACE]]).astype("uint8")
    return data[1:][(data[1:] != SPACE) | (data[:-1] != SPACE)]


def spelling_codes(data: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of each byte with the two before it, of which none lies in another word."""
    before = np.full(2, SPACE, "uint8")
    for at in range(0, len(data), SLICE_BYTES):
        part = np.concatenate([before, data[at:at + SLICE_BYTES]]).astype("int32")
        first = np.where(part[1:-1] == SPACE, SPACE, part[:-2])
        yield first << 16 | part[1:-1] << 8 | part[2:]
        before = part[-2:].astype("uint8")


def count_spellings(chunks: DataFrame) -> DataFrame:
    """How often each such code occurs in all texts, and in those of the target.

    ``chunks`` comes from ``chunked`` and has ``places`` besides. A word is looked at
    once for each chunk, and counts as often as it occurs. There are at most 256 ** 3
    codes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (Chunk(batch, i) for batch in batches for i in range(batch.num_rows)):
            data, word = chunk.words, np.repeat(np.arange(1, len(chunk.hashes)), np.diff(
                np.flatnonzero(chunk.words == SPACE), prepend=-1))
            many = [np.bincount(t, minlength=len(chunk.hashes)) for t in (chunk.tokens, chunk.tokens[chunk.wanted])]
            for at, codes in enumerate(spelling_codes(data)):
                own = word[at * SLICE_BYTES:at * SLICE_BYTES + len(codes)]
                found, place = np.unique(codes, return_inverse=True)
                totals = [np.bincount(place, counts[own], len(found)).astype("int64") for counts in many]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.astype("int64"), *totals)],
                                                 ["code", "background", "target"])

    return (chunks.select("lengths", "tokens", "words", "places")
            .mapInArrow(count, "code bigint, background bigint, target bigint")
            .groupBy("code").agg(F.sum("background").alias("background"), F.sum("target").alias("target")))


def spelling_bits(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The loss in bits of the last byte of each code, given the two before.

    Estimates from two bytes of context lean on those from one, these on the
    byte's own share, and that on an even spread.
    """
    share = np.full(len(codes), 1.0 / BYTES)
    for kept in (1, BYTES, BYTES ** 2):
        group, at = np.unique(codes % (kept * BYTES), return_inverse=True)
        seen = np.bincount(at, counts, len(group))[at]
        context, at = np.unique(codes % (kept * BYTES) // BYTES, return_inverse=True)
        total = np.bincount(at, counts, len(context))[at]
        share = (seen + SMOOTHING * share) / (total + SMOOTHING)
    return -np.log2(share)


def distinct_keys(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted keys of the words and word pairs of texts that stand in a row.

    ``words`` holds hashes, 0 for the end of a text, which also stands before the
    next one's first word. Also returns how often each key occurs, and the places
    among the keys of every word and of every pair.
    """
    pairs = mix(np.roll(words, 1) * PLACES[0] + words * PLACES[1] + ONE) >> KEY_SHIFT | ONE
    words = words >> KEY_SHIFT & ~ONE  # the last bit tells words and pairs apart
    keys, at, counts = np.unique(np.concatenate([words, pairs]), return_inverse=True, return_counts=True)
    return keys, counts, at[:len(words)], at[len(words):]


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes of equal weight side by side, which compress well if sorted or small."""
    return np.ascontiguousarray(values).view("uint8").reshape(len(values), -1 if len(values) else 1).T.tobytes()


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(data, "uint8").reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


RANGE_SCHEMA = "range bigint, chunk bigint, keys binary, target binary, background binary"


def chunk_ranges(chunks: DataFrame, ranges: int) -> DataFrame:
    """Each chunk's keys with their counts in the target's texts and in all, one row
    for each of so many equal ranges of hashes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = Chunk(batch, i)
                if not len(chunk.tokens):
                    continue
                keys, counts, word, pair = distinct_keys(chunk.hashes[chunk.tokens])
                wanted = np.bincount(np.concatenate([word[chunk.wanted], pair[chunk.wanted]]), minlength=len(keys))
                numbers = (keys >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(32)
                found, starts = np.unique(numbers, return_index=True)
                cut = lambda values: pa.array([packed(part) for part in np.split(values, starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype("int64")), pa.array([batch["chunk"][i].as_py()] * len(found), pa.int64()),
                     cut(keys), cut(wanted.astype("int64")), cut(counts.astype("int64"))],
                    ["range", "chunk", "keys", "target", "background"])

    return chunks.select("chunk", "lengths", "tokens", "words", "places").mapInArrow(rows, RANGE_SCHEMA)


def count_keys(rows: pa.Table) -> pa.Table:
    """One range's counts over all texts, for each chunk.

    Keys outside the vocabulary have count 0. One more row holds ``sums``: for the
    target and the background, all words, and the occurrences of known words and of
    known pairs.
    """
    keys = [unpacked(k, "uint64") for k in rows["keys"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.stack([np.bincount(at, np.concatenate([unpacked(c, "int64") for c in rows[name].to_pylist()]))
                       for name in ("target", "background")]).astype("int64")
    known, pair = totals[0] >= KNOWN_FROM, (distinct & ONE).astype(bool)
    sums = [int(t[which].sum()) for t in totals for which in (~pair, known & ~pair, known & pair)]
    totals = (totals * known)[:, at]
    edges = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({
        "range": pa.array([rows["range"][0].as_py()] * (len(keys) + 1), pa.int64()),
        "chunk": pa.array([*rows["chunk"].to_pylist(), None], pa.int64()),
        **{name: pa.array([*map(packed, np.split(total, edges)), None], pa.binary())
           for name, total in zip(("target", "background"), totals)},
        "sums": pa.array([*[None] * len(keys), sums], pa.list_(pa.int64()))})


COUNT_SCHEMA = "range bigint, chunk bigint, target binary, background binary, sums array<bigint>"


def token_bits(keyed: tuple[np.ndarray, ...], counts: np.ndarray, spelled: np.ndarray, sums: list[int],
               target: list[int]) -> np.ndarray:
    """Half the loss in bits of every pair of neighbouring tokens, which all stand in two pairs.

    ``counts`` belongs to the keys of ``distinct_keys`` and ``sums`` to the model,
    see ``count_keys``; ``spelled`` holds each token's loss by spelling. Counts are
    scaled to the target's: those of words to its known words, so that a word
    outside the vocabulary tells by its spelling alone, and those of pairs to all
    its words.
    """
    *_, word, pair = keyed
    (every, known_words, known_pairs), (size, size_known, _) = sums, target
    whole = np.log2(size + SMOOTHING)
    with np.errstate(divide="ignore"):
        seen = np.log2(counts)
        word_scale, pair_scale = np.log2([size_known / max(known_words, 1), size / max(every, 1)])
    alone = np.logaddexp2(seen[word] + word_scale, np.log2(size - size_known + SMOOTHING) - spelled) - whole
    both = alone + np.roll(alone, 1)
    other = np.log2((every - known_pairs) * 2.0 ** pair_scale + SMOOTHING)
    return (whole - np.logaddexp2(seen[pair] + pair_scale, other + both)) / 2


class Spellings:
    """Both models' losses by spelling, for the codes that occur in any text."""

    def __init__(self, counted: pa.Table) -> None:
        # A text's end is spelled as a word without letters, which no text holds.
        end = SPACE << 16 | SPACE << 8 | SPACE
        codes = np.append(counted["code"].to_numpy(), end)
        order = np.argsort(codes)
        wanted, usual = (np.append(counted[c].to_numpy(), 0)[order].astype("float64") for c in ("target", "background"))
        self.codes = codes[order].astype("int32")
        self.words = int(usual[self.codes % BYTES == SPACE].sum())
        usual *= wanted.sum() / max(usual.sum(), 1.0)
        self.bits = np.stack([spelling_bits(self.codes, x) for x in (wanted, usual)])
        self.end = self.bits[:, np.searchsorted(self.codes, end)]

    def places(self) -> np.ndarray:
        """By code, where its losses stand."""
        place = np.zeros(BYTES ** 3, "int32")
        place[self.codes] = np.arange(len(self.codes), dtype="int32")
        return place

    def word_bits(self, data: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Losses of the end of a text and of the words in ``data``, by model."""
        space = data == SPACE
        word = np.cumsum(space) - space + 1
        total = np.zeros((2, np.count_nonzero(space) + 1))
        total[:, 0] = self.end
        for at, codes in enumerate(spelling_codes(data)):
            inside = word[at * SLICE_BYTES:at * SLICE_BYTES + len(codes)]
            for model, bits in enumerate(self.bits):
                found = np.bincount(inside - inside[0], bits[place[codes]])
                total[model, inside[0]:inside[0] + len(found)] += found
        return total


class Chunk:
    """A stored chunk: its words, number 0 being the end of a text, and its tokens."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        array = lambda name: batch[name][row].values.to_numpy()
        self.tokens, self.lengths = array("tokens"), array("lengths")
        self.words = np.frombuffer(batch["words"][row].as_buffer() or b"", "uint8")
        self.hashes = np.append(np.uint64(0), word_hashes(self.words))
        places = batch["places"][row] if "places" in batch.schema.names else None
        wanted = np.zeros(len(self.lengths), bool)
        if places is not None and places.is_valid:
            wanted[places.values.to_numpy()] = True
        self.wanted = np.repeat(wanted, self.lengths)


def chunked(docs: DataFrame, kept: list[str], text_col: str) -> DataFrame:
    """Rows of up to about half a million words: texts as numbers into a list of distinct words.

    ``docs`` holds the kept columns of those texts, ``bytes`` and ``lengths`` their
    sizes in bytes and tokens, ``words`` each distinct word followed by a space. A
    text's tokens are its words and its end; a text without words has none.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        pieces, sizes, texts, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
            rows = pa.Table.from_batches(pieces).combine_chunks().to_struct_array().combine_chunks()
            data = np.concatenate(texts)
            ends = np.flatnonzero(data == SPACE)
            _, first, tokens = np.unique(word_hashes(data), return_index=True, return_inverse=True)
            counts = np.asarray([np.count_nonzero(t == SPACE) for t in texts], "int64")
            tokens = np.insert(tokens + 1, np.cumsum(counts)[counts > 0], 0).astype("int32")
            long = np.diff(ends, prepend=-1)[first]
            starts = ends[first] + 1 - long
            spans = np.arange(long.sum()) + np.repeat(starts - np.cumsum(long) + long, long)
            return pa.RecordBatch.from_arrays(
                [one(rows), pa.array([number]), one(pa.array(sizes, pa.int64())), one(pa.array(counts + (counts > 0))),
                 one(pa.array(tokens)), pa.array([data[spans].tobytes()])], ["docs", *[name for name, _ in CHUNK_FIELDS]])

        for batch in batches:
            rows, start = batch.select(range(len(kept))), 0
            for i, text in enumerate(batch.column(len(kept))):
                texts.append(plain_bytes(text))
                sizes.append(text.as_buffer().size if text.is_valid and text.as_buffer() else 0)
                held += 1 + np.count_nonzero(texts[-1] == SPACE)
                if held >= CHUNK_WORDS:
                    pieces.append(rows.slice(start, i + 1 - start))
                    yield flush()
                    start, number = i + 1, number + 1
                    pieces, sizes, texts, held = [], [], [], 0
            if start < batch.num_rows:
                pieces.append(rows.slice(start))
        if sizes:
            yield flush()

    own = T.StructType([docs.schema[c] for c in kept])
    schema = T.StructType([T.StructField("docs", T.ArrayType(own)), *[T.StructField(*f) for f in CHUNK_FIELDS]])
    return docs.select(*kept, text_col).mapInArrow(chunks, schema)


def target_places(chunks: DataFrame, target: DataFrame, id_col: str) -> DataFrame:
    """Where in each chunk the target's texts stand. Only ids are shuffled."""
    ids = chunks.select("chunk", F.posexplode(F.col(f"docs.{id_col}")).alias("place", "id"))
    return (ids.join(target.select(F.col(id_col).alias("id")), "id", "left_semi")
            .groupBy("chunk").agg(F.collect_list("place").alias("places")))


def score_by_cross_entropy(docs: DataFrame, target: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Score every row by the difference of two language models' losses.

    The target model learns from the rows whose id is in ``target``, the background
    model from all of ``docs``. Both have the same smoothing, and background counts
    are scaled to the target's number of words, so neither gains from having seen
    more text.

    The text column is replaced by ``n_tokens`` (the text's bytes),
    ``target_loss``, ``background_loss`` (mean bits a byte, over all its words and
    its end) and ``score``, background less target: above 0, the text is more like
    the target's. Texts that are null or have no words score 0, as all do when
    there is no target. Repeated rows count each time, and null ids are no targets;
    columns with one of these names are replaced. A text longer than a chunk is a
    chunk of its own.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c != text_col and c.lower() not in ADDED]
    chunks = keep_by(chunked(docs, kept, text_col), "chunk", "text-chunks")
    places = keep(target_places(chunks, target, id_col), "target-places")
    marked = chunks.join(places, "chunk", "left")
    known = Spellings(count_spellings(marked).toArrow())
    ranges = 1 + known.words // RANGE_WORDS
    counted = keep(chunk_ranges(marked, ranges).groupBy("range").applyInArrow(count_keys, COUNT_SCHEMA), "word-counts")
    sums = counted.agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(6)]).first()
    models = [(list(sums[:3]), "target"), (list(sums[3:]), "background")]
    counts = counted.where("chunk is not null").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("range", "target", "background"))).alias("counts"))
    shared = spark.sparkContext.broadcast(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        place = known.places()
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, sizes = Chunk(batch, row), batch["bytes"][row].values.to_numpy()
                losses = np.zeros((2, len(sizes)))
                if len(chunk.tokens):
                    keyed = distinct_keys(chunk.hashes[chunk.tokens])
                    found = batch["counts"][row].as_py()
                    has = chunk.lengths > 0
                    starts = (np.cumsum(chunk.lengths) - chunk.lengths)[has]
                    for i, spelled in enumerate(known.word_bits(chunk.words, place)):
                        own, name = models[i]
                        totals = np.concatenate([unpacked(part[name], "int64") for part in found])
                        bits = token_bits(keyed, totals, spelled[chunk.tokens], own, models[0][0])
                        losses[i, has] = np.add.reduceat(bits, starts) / sizes[has]
                yield pa.RecordBatch.from_arrays(
                    [*batch["docs"][row].values.flatten(), pa.array(sizes), *map(pa.array, losses),
                     pa.array(losses[1] - losses[0])], [*kept, *ADDED])

    schema = T.StructType([*docs.select(*kept).schema, T.StructField("n_tokens", T.LongType()),
                           *[T.StructField(name, T.DoubleType()) for name in ADDED[1:]]])
    return chunks.join(counts, "chunk", "left").mapInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by likeness to those labelled as good.

    Labels grow with the documents, so they are never broadcast to join them.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_by_cross_entropy(docs, read(spark, folder, "labels").where("quality = 1"), "doc_id")
