"""Language prediction: held-out accuracy, and vectors against a plain version."""

from collections import Counter

import numpy as np

from tidemark.llm import languages, letter_profiles


def plain_vector(text):
    blank = "".join(c if c.isalpha() else " " for c in text.lower())
    padded = f" {' '.join(blank.split())} "
    vectors = letter_profiles.letter_vectors()
    number = lambda c: 0 if c == " " else 1 + ord(c) % letter_profiles.LETTERS
    total = np.zeros(letter_profiles.DIMENSIONS)
    for sequence, many in Counter(zip(padded, padded[1:], padded[2:])).items():
        product = np.ones(letter_profiles.DIMENSIONS)
        for table, letter in zip(vectors, sequence):
            product = product * table[number(letter)]
        total += many * product
    return total


def test_vectors_equal_a_plain_version():
    for text in ["Ein Käfer, ein  Käfer!", "a", "日本語 and ½ x2y", "one\ntwo -- THREE"]:
        assert np.array_equal(letter_profiles.bundle(*letter_profiles.sequences(text)), plain_vector(text))


def test_held_out_documents_get_their_language(spark, medium, odd):
    for folder in (medium, odd):
        docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = languages.document_languages(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        judged = [(r["lang_pred"], docs[r["doc_id"]]["lang"]) for r in rows
                  if r["held_out"] and docs[r["doc_id"]]["lang"] and docs[r["doc_id"]]["text"]]
        assert len(judged) > 200 and sum(a == b for a, b in judged) >= 0.98 * len(judged)
        assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts_and_tables(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("der hund", "de"), (None, "en"),
         ("le chat", None), ("123", "xx"), ("", "xx")], "text string, lang string")
    prototypes = languages.learn_prototypes(labelled.repartition(3))
    again = languages.learn_prototypes(labelled.coalesce(1))
    assert list(prototypes) == ["de", "en", "xx"]
    assert all(np.array_equal(prototypes[lang], again[lang]) for lang in prototypes)
    texts = [None, "", "12 ½ !?", "the dog", "und die " * 100_000, "DER HUND", "the dog"]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, Score string")
    found = languages.predict_language(docs, prototypes)
    assert found.columns == ["text", "lang_pred", "score"]
    assert [r["lang_pred"] for r in found.collect()] == ["und"] * 3 + ["en", "de", "de", "en"]
    assert {r["lang_pred"] for r in languages.predict_language(docs, {}).collect()} == {"und"}
    assert languages.learn_prototypes(labelled.limit(0)) == {}
    assert languages.predict_language(docs.limit(0), prototypes).count() == 0
