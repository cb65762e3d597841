"""Packing tokenized documents into as few fixed-capacity sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read

CAPACITY = 4096
END_ID = 1

# A worker process remembers the ids of this many words, none longer than that.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 48

# A stop or comma between a letter and white space: a token of its own.
WORD_END = re.compile(r"(?<=[a-z])([.,])(?=[ \n])")
# Letters whose lower case depends on their surroundings or takes two characters.
SPECIAL_CASE = re.compile("[\u03a3\u0130]")


class Run(NamedTuple):
    """``count`` pieces of one length: ``each`` per sequence, from ``offset`` on."""

    length: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go, given how many there are of each.

    Pieces above a third of the capacity fit at most two to a sequence: from the
    longest down, each is matched with the longest other one that still fits.
    Shorter pieces, again from the longest down, go where they leave the
    smallest gap, and into new sequences when nothing has room. Equal cases are
    planned together, so the work depends on the capacity, not on the data.
    """
    runs: list[Run] = []
    gaps: list[tuple[int, int, int]] = []  # room left, first sequence, how many
    used = 0
    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        while at >= 0 and large[at] == longest and left[longest] < 2:
            at -= 1
        if at < 0:
            count, each, rest = left[longest], 1, capacity - longest
            runs.append(Run(longest, count, 1, used, 0))
            left[longest] = 0
        elif large[at] == longest:
            count, rest = left[longest] // 2, capacity - 2 * longest
            runs.append(Run(longest, 2 * count, 2, used, 0))
            left[longest] -= 2 * count
        else:
            partner = large[at]
            count, rest = min(left[longest], left[partner]), capacity - longest - partner
            runs += [Run(longest, count, 1, used, 0), Run(partner, count, 1, used, longest)]
            left[longest] -= count
            left[partner] -= count
        if rest:
            insort(gaps, (rest, used, count))
        used += count
        large = [n for n in large if left[n]] if at >= 0 else large[:-1]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        waiting = left[length]
        while waiting:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                each = capacity // length
                gaps.append((capacity, used, -(-waiting // each)))
                used += gaps[-1][2]
            room, first, many = gaps.pop(at)
            each = min(room // length, waiting)
            filled = min(many, waiting // each)
            runs.append(Run(length, filled * each, each, first, capacity - room))
            waiting -= filled * each
            if room > each * length:
                insort(gaps, (room - each * length, first, filled))
            if many > filled:
                insort(gaps, (room, first + filled, many - filled))
    return runs


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words.

    The vocabulary lower-cases texts, and its split pattern never joins
    characters across white space or a letter with a full stop or comma. So a
    text's ids are those of its words, one after another.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        lower = text.lower()
        # Small letters can join with a mark after them where capitals did not.
        if text.isascii() or (is_normalized("NFC", text) and not SPECIAL_CASE.search(text)
                              and is_normalized("NFC", lower)):
            text = lower
        words = WORD_END.sub(r" \1", text).replace("\n", " ").split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            new = list({w for w, part in zip(words, parts) if part is None})
            found = dict(zip(new, self.encode(new)))
            parts = [found[w] if part is None else part for w, part in zip(words, parts)]
            if len(self.known) < CACHED_WORDS:
                self.known.update((w, i) for w, i in found.items() if len(w) <= CACHED_LENGTH)
        return b"".join(parts)


TOKENIZERS: dict[int, WordTokenizer] = {}


def pieces_of(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, capacity: int,
              end_id: int) -> DataFrame:
    """Documents as token pieces, each numbered among its task's pieces of equal length."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType
    names = ["piece", "start", "length", "ids_crc32", "task", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(definition.value[:4096].encode()), len(definition.value)
        if key not in TOKENIZERS:
            TOKENIZERS[key] = WordTokenizer(definition.value)
        tokenizer = TOKENIZERS[key]
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, take = [], []
            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    take.append(i)
                    rows.append((piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = np.asarray(rows, "int64").reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(take, pa.int64())), *map(pa.array, columns)],
                [id_col, *names])

    schema = f"`{id_col}` {id_type.simpleString()}, " + ", ".join(f"{n} bigint" for n in names)
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut, into full
    pieces and a rest. One row per piece: the id, ``piece``, ``start`` (tokens
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` there.
    Repeated rows are packed each; an empty table gives an empty result.

    Only the number of pieces of each length (``capacity`` numbers at most)
    reaches the driver. The plan made from it places the n-th piece of a length
    wherever it lies, so every piece finds its own place.
    """
    pieces = keep(pieces_of(docs, tokenizer_path, id_col, text_col, capacity, end_id), "pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_many"))
    counts = {r["length"]: r["n"] for r in
              tasks.groupBy("length").agg(F.sum("_many").alias("n")).collect()}
    runs = sorted(plan_sequences(counts, capacity), key=lambda r: r.length)
    # Number the pieces of a length across tasks, then look their run up.
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = tasks.select("length", "task",
                           F.coalesce(F.sum("_many").over(before), F.lit(0)).alias("_before"))
    lengths, many = (np.asarray([r[i] for r in runs], "int64") for i in (0, 1))
    ends = np.cumsum(many)
    first = {n: int(ends[i] - many[i]) for i, n in reversed(list(enumerate(lengths.tolist())))}
    table = np.asarray(runs, "int64").reshape(-1, len(Run._fields))
    shared = docs.sparkSession.sparkContext.broadcast((first, ends, table))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        first, ends, table = shared.value
        number = length.map(first).to_numpy("int64") + nth.to_numpy("int64")
        run = np.searchsorted(ends, number, side="right")
        size, count, each, sequence, offset = table[run].T
        inside = number - (ends[run] - count)
        return pd.DataFrame({"sequence_id": sequence + inside // each,
                             "offset": offset + inside % each * size})

    return (pieces.join(offsets, ["length", "task"])
            .withColumn("_place", place("length", F.col("nth") + F.col("_before")))
            .select(id_col, F.col("piece").cast("int").alias("piece"), "start", "length",
                    "ids_crc32", "_place.sequence_id", "_place.offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the vocabulary in the folder TOKENIZER_DIR names."""
    return pack_documents(read(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
