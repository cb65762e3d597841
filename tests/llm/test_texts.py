"""Packing, near duplicates, quality and language-model scores."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import language_model, near_duplicates, packing, quality, shingles
from tidemark.llm.components import stars

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(40))
def test_packing_plan_fills_without_gaps_and_beats_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 4096])
    items = [rng.randint(1, capacity) if seed % 2 else min(capacity, 1 + int(rng.expovariate(4 / capacity)))
             for _ in range(rng.choice([1, 20, 300]))]
    placed, sequences = Counter(), defaultdict(list)
    for run in packing.plan_sequences(Counter(items), capacity):
        placed[run.length] += run.count
        for j in range(run.count):
            sequences[run.sequence + j // run.each].append(
                (run.offset + j % run.each * run.length, run.length))
    assert placed == Counter(items)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    bins = []
    for item in sorted(items, reverse=True):
        fitting = [i for i, room in enumerate(bins) if room >= item]
        if fitting:
            bins[min(fitting, key=bins.__getitem__)] -= item
        else:
            bins.append(capacity - item)
    assert math.ceil(sum(items) / capacity) <= len(sequences) <= len(bins)


def test_packed_pieces_are_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [None, "", " ", "Hello, world. It's 3.14!", "a.,b ., c.\nD,", "ΣΑΣ. İx, étÉ.",
             "\x1cA\x85b c.　d", "word, " * 9000, "x" * 5000, "Hello, world. It's 3.14!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.asarray(ids[start:start + 4096], "<u4")
            r = pieces.pop((i, piece))
            assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def plain_groups(docs):
    """Links between all pairs, by definition."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    near = [(a, b) for a in sets for b in sets
            if a < b and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs, passage = [], " ".join(rng.choices(words, k=30))
    for size in [1, 2, 4, 5, 6, 7, 8, 9, 12, 20, 24, 40, 71, 75, 100, 215, 220, 300]:
        base = rng.choices(words, k=size)
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + size // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy[:max(1, len(copy) - rng.randrange(0, 1 + size // 8))]))
        docs.append(passage + " " + " ".join(rng.choices(words, k=size)))
    docs += [None, "", " \n", docs[9].upper(), docs[9], "É a b c d e", "é a b c d e", "x" * 3000]
    rows = list(enumerate(docs, 100))
    found = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain_groups(rows)


def test_groups_of_no_rows_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (4, "A  b"), (None, "c")], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    found = Counter(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    assert found == Counter({(5, 1, 4): 2, (4, 1, 4): 1, (None, 1, None): 1})


def test_linked_sets_always_share_enough_segments():
    rng = np.random.default_rng(1)
    for n in [1, 3, 4, 5, 7, 8, 9, 23, 24, 30, 71, 72, 100, 640, 700]:
        for _ in range(20):
            a = np.unique(shingles.mix(rng.integers(0, 1 << 62, n, dtype="uint64")))
            gone = rng.integers(0, n // 4 + 1)
            b = np.unique(np.concatenate([a[rng.permutation(n)[gone:]], shingles.mix(
                rng.integers(0, 1 << 62, max(0, n // 7 - gone), dtype="uint64"))]))
            both = len(np.intersect1d(a, b))
            if 4 * both < 3 * (len(a) + len(b) - both):
                continue
            first, second = ({k: (need, set(s.tolist())) for k, need, s in near_duplicates.sketches(x)}
                             for x in (a, b))
            assert any(len(first[k][1] & second[k][1]) >= max(first[k][0], second[k][0])
                       for k in first.keys() & second.keys())


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    text = np.frombuffer(b" ab  cdefgh i\tjk" * 9 + b"lmnopqrstuvwxyz" * 3, "uint8")
    whole = shingles.word_hashes(text)
    assert len(whole) == len(text.tobytes().split())
    for size in (1, 2, 3, 7, 16):
        monkeypatch.setattr(shingles, "SLICE_BYTES", size)
        assert (shingles.word_hashes(text) == whole).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199)]
    found = {r["node"]: r["root"] for r in stars(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {200: 199}
    assert {n: r for n, r in found.items() if n != r} == expected


def test_quality_of_held_out_documents(spark, medium):
    scores = {r["doc_id"]: r for r in quality.document_quality(spark, medium).collect()}
    labels = [r for r in spark.read.parquet(f"{medium}/labels.parquet").collect()
              if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert all(scores[r["doc_id"]]["held_out"] for r in labels)
    right = sum(scores[r["doc_id"]]["predicted"] == r["quality"] for r in labels)
    assert right >= 0.95 * len(labels)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9.0), (2, "", 9.0), (3, "a" * 100_000, None), (3, "a b", None)],
                                 "id int, text string, score double")
    some = spark.createDataFrame([("a b c d", 1), ("!!! $$$", 0), (None, 0), ("x", None)] * 30,
                                 "text string, label int")
    for labelled in (some, some.limit(0), some.where("label = 1")):
        rows = quality.score_quality(docs, labelled).collect()
        assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
        by_id = {r["id"]: r["score"] for r in rows}
        assert by_id[1] == by_id[2]
    assert quality.score_quality(docs.limit(0), some).count() == 0


def test_token_ids_with_marks_equal_the_tokenizers():
    from tokenizers import Tokenizer
    with open(VOCABULARY, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, ours = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    rng = random.Random(11)
    letters = "aAeEoO.\u0391\u03a9\u1fbc\u1fcc\u1ffc\u00c5\u0130\u1e9e ,\n" + "".join(map(chr, [*range(0x300, 0x346), 0x345]))
    texts = ["\u1fbc\u0342", *("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(5000))]
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == encoded.ids, ascii(text)


def test_language_model_prefers_the_target(spark):
    rng = random.Random(2)
    make = lambda letters: "".join(rng.choices(letters, k=200))
    rows = [(i, make("abc " if i % 2 else "xyz "), True if i % 4 == 1 else None, "s") for i in range(60)]
    rows += [(100, None, None, ""), (101, "", True, ""), (102, "中" * 50, None, "")]
    docs = spark.createDataFrame(rows, "id int, text string, good boolean, score string")
    found = {r["id"]: r for r in language_model.score_by_cross_entropy(docs, docs.where("good")).collect()}
    assert all((found[i]["score"] > 0) == bool(i % 2) for i in range(60))
    assert found[100]["score"] == found[101]["score"] == found[100]["n_tokens"] == 0
    assert found[102]["n_tokens"] == 150
    none = language_model.score_by_cross_entropy(docs, docs.limit(0)).collect()
    assert all(r["score"] == 0 for r in none)
    assert language_model.score_by_cross_entropy(docs.limit(0), docs).count() == 0


def test_language_model_tells_word_order_apart(spark):
    """All texts have the same words, so only phrases differ."""
    rng = random.Random(3)
    phrases = ["red fox runs", "old man sits", "big dog eats", "new car stops"]
    mixed = ["red man eats", "old dog stops", "big car runs", "new fox sits"]
    make = lambda own: " ".join(own[j] for _ in range(10) for j in rng.sample(range(4), 4))
    docs = spark.createDataFrame([(i, make(phrases if i % 2 else mixed)) for i in range(40)], "id int, text string")
    scored = language_model.score_by_cross_entropy(docs, docs.where("id % 4 = 1")).collect()
    found = {r["id"]: r["score"] for r in scored}
    assert min(found[i] for i in found if i % 2) > max(found[i] for i in found if i % 2 == 0)


def plain_scores(texts, target):
    """Both models' losses in bits a byte, from dictionaries of counts."""
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    spelled = lambda w: [(" ", " ", " ", *w.encode().decode("latin1"), " ")[i + 1:i + 4] for i in range(len(w.encode()) + 1)]
    sides = [[words(t) for t in side if words(t)] for side in (target, texts)]
    size = [sum(len(w) + 1 for w in side) for side in sides]
    spellings = [Counter(g for text in side for w in text for g in spelled(w)) for side in sides]
    letters = [sum(c.values()) for c in spellings]
    known = Counter(w for text in sides[0] for w in [*text, None])
    known_pairs = Counter(p for text in sides[0] for p in zip([None, *text], [*text, None]))
    out = []
    for side, grams, scale, letter_scale in zip(sides, spellings, (1, size[0] / size[1]), (1, letters[0] / letters[1])):
        alone = Counter(w for text in side for w in [*text, None] if known[w] > 1)
        pairs = Counter(p for text in side for p in zip([None, *text], [*text, None]) if known_pairs[p] > 1)
        spread = {}
        for n in (1, 2, 3):
            for g, c in grams.items():
                spread[g[3 - n:]] = spread.get(g[3 - n:], 0) + c * letter_scale
                spread["of", g[3 - n:2]] = spread.get(("of", g[3 - n:2]), 0) + c * letter_scale

        def spelling(w):
            chance = 1.0
            for g in spelled(w or ""):
                share = 1 / 256
                for n in (1, 2, 3):
                    share = (spread.get(g[3 - n:], 0) + 8 * share) / (spread.get(("of", g[3 - n:2]), 0) + 8)
                chance *= share
            return chance

        held = [sum(n for w, n in Counter(w for t in x for w in [*t, None]).items() if known[w] > 1) for x in (sides[0], side)]

        def share(w):
            return (alone[w] * held[0] / max(held[1], 1) + (size[0] - held[0] + 8) * spelling(w)) / (size[0] + 8)

        def loss(text):
            rest = size[0] - sum(pairs.values()) * scale + 8
            chances = [(pairs[u, w] * scale + rest * share(u) * share(w)) / (size[0] + 8)
                       for u, w in zip([None, *words(text)], [*words(text), None])]
            return -sum(map(math.log2, chances)) / 2 / len(text.encode())

        out.append({t: loss(t) if words(t) else 0.0 for t in texts})
    return out


@pytest.mark.parametrize("words_a_chunk", [1 << 20, 30])
def test_language_model_scores_equal_a_plain_version(spark, monkeypatch, words_a_chunk):
    monkeypatch.setattr(language_model, "CHUNK_WORDS", words_a_chunk)
    monkeypatch.setattr(language_model, "RANGE_WORDS", words_a_chunk)
    rng = random.Random(5)
    known = ["The", "the", "fox", "ÉTÉ", "runs,", "x" * 40, "a", "日本", "b-c"]
    texts = [rng.choice([" ", "\n\t"]).join(rng.choices(known[i % 3:], k=rng.randint(1, 25))) + " " * (i % 2)
             for i in range(60)] + [None, "", "  \n", "only once"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    target, background = plain_scores(texts, texts[:20])
    found = language_model.score_by_cross_entropy(docs.repartition(3), docs.where("id < 20")).collect()
    assert sorted(r["id"] for r in found) == list(range(len(texts)))
    for r in found:
        text = texts[r["id"]]
        assert r["target_loss"] == pytest.approx(target[text], rel=1e-5)
        assert r["background_loss"] == pytest.approx(background[text], rel=1e-5)
        assert r["score"] == pytest.approx(background[text] - target[text], abs=1e-5)


def test_language_model_takes_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "id int, text string")
    assert language_model.score_by_cross_entropy(docs, docs).columns == ["id", *language_model.ADDED]
