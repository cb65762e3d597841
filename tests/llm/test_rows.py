"""Sharding, mixing, url rules and license notices, on small rows with odd cases."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import licenses, mixing, sharding, urls
from tidemark.llm.permutation import permute


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_meets_every_number_once(spark, size):
    places = [r[0] for r in spark.range(size).select(permute(F.col("id"), size, 7)).collect()]
    assert sorted(places) == list(range(size))
    other = [r[0] for r in spark.range(size).select(permute(F.col("id"), size, 8)).collect()]
    assert size < 10 or places != other


def test_shards_are_even_gapless_and_do_not_depend_on_partitions(spark):
    rows = [(i, "x" * (i % 5)) for i in range(203)] + [(None, None), (7, "xx"), (7, "xx")]
    df = spark.createDataFrame(rows, "id bigint, shard string")
    one = sharding.assign_shards(df, ["id"], 16).collect()
    two = sharding.assign_shards(df.repartition(5), ["id"], 16).collect()
    place = lambda out: sorted((r["id"] is None, r["id"] or 0, r["shard"], r["slot"]) for r in out)
    assert place(one) == place(two)
    slots = defaultdict(list)
    for r in one:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(df.limit(0), ["id"], 16).count() == 0


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert mixing.source_targets([100, 100], [3, 1], 200) == [150, 50]
    assert mixing.source_targets([10, 100, 100], [3, 1, 2], 150) == [20, pytest.approx(130 / 3),
                                                                    pytest.approx(260 / 3)]
    assert mixing.source_targets([10], [1], 100) == [20]
    assert mixing.source_targets([], [], 0) == []


def mix_rows(spark):
    word = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    rows = [(i, word(i, 40 + i * 7 % 300), ("a", "b", "c", None)[i % 4], "extra") for i in range(200)]
    rows += [(900, None, "a", ""), (901, "  ", "b", None), (902, "", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")


def test_mix_meets_targets_and_takes_no_word_more_than_twice(spark, scratch):
    docs = mix_rows(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    shares = mixing.document_shares(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in shares) == sorted(r["doc_id"] for r in docs.collect())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in shares)
    taken, target = Counter(), {}
    for r in shares:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS for s, t in target.items())
    again = mixing.document_shares(spark, scratch).collect()
    assert sorted(map(str, shares)) == sorted(map(str, again))


def test_repeated_rows_all_get_their_share(spark, scratch):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "a"), (2, "", "a"), (3, "x y", "a"), (3, "x y", "a")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    shares = mixing.document_shares(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in shares) == [1, 1, 2, 2, 3, 3]


def test_mixed_texts_hold_only_words_of_their_document(spark):
    docs = mix_rows(spark)
    mixed = mixing.mix_texts(docs)
    assert mixed.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = mixed.collect()
    assert rows and max(Counter(r["doc_id"] for r in rows).values()) <= 2
    for r in rows:
        whole = texts[r["doc_id"]].split()
        places = [whole.index(w) for w in r["text"].split()]
        assert places and places == sorted(set(places))
    assert mixing.mix_texts(docs.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.org": ("a.org", "", None, "allow"),
        "http://A.ORG/x?y": ("a.org", "/x", "org/", "allow"),
        "https://www.example.org/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://spam-farm.net/a": ("spam-farm.net", "/a", None, "block"),
        "http://spamfarm.net/a": ("spamfarm.net", "/a", None, "allow"),
        "http://x.net?u=http://y.org/": ("x.net", "", None, "allow"),
        "x.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in cases] * 2, "url string, rank int")
    rules = urls.rule_table(spark)
    found = urls.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]], r
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    unindexed = spark.createDataFrame([("any", "net", [], "block", 1)], rules.schema)
    assert urls.judge_urls(pages, unindexed).where("rule = 'any'").count() == 6


def test_host_words_judge_hosts_that_no_rule_names(spark):
    """The hosts are made up for the test."""
    block = """lucky-poker-nights.net megacasinoclub.com bet4you.net m.adult-zone.example.com sexy77.net
        eu.ads.shop.com x.mytracker.tracking9.io buyviagranow.biz cheap.meds-4u.com get-payday-cash.com""".split()
    allow = """alphabet.com essex.ac.uk specialist.com downloads.net soundtrack.com adulthood.net
        adult-education.com anti-spam.net www.casino-night.org""".split()
    pages = spark.createDataFrame([(f"https://{h}/casino/ads",) for h in allow]
                                  + [(f"http://{h}",) for h in block], "url string")
    found = {r["host"]: r["verdict"] for r in urls.judge_urls(pages, urls.rule_table(spark)).collect()}
    assert found == dict.fromkeys(block, "block") | dict.fromkeys(allow, "allow")


def test_ordinary_hosts_with_such_words_are_allowed(spark):
    """Hosts as parcel services, hospitals and shops have them, and made-up ones that
    give themselves away."""
    allow = """tracking.fedex.com issue-tracker.example.com pharmacy.example.edu rx.health.gov national-lottery.co.uk
        ford-escort-parts.co.uk track.parcels.example.net bingo-hall.example.org prescriptions.clinic.example.com
        telemetry.satellites.example.org advertising-museum.example.com""".split()
    block = """free-bingo-bonus.biz hot-escort-girls.biz cheap-pharmacy.biz click-tracking.biz lotto-win.example.biz
        buy-steroids-online.biz pixel.tracker.example.biz""".split()
    pages = spark.createDataFrame([(f"https://{h}/a",) for h in allow + block], "url string")
    found = {r["host"]: r["verdict"] for r in urls.judge_urls(pages, urls.rule_table(spark)).collect()}
    assert found == dict.fromkeys(block, "block") | dict.fromkeys(allow, "allow")


def test_unrelated_texts_get_no_license(spark):
    texts = {
        "The general public has no license to enter. A gnu is a lesser antelope.": "",
        "GNU General Public License version 3. Built with version 2 of the tool.": "gpl-3",
        "Public domain; the creative team of the commons gives attribution, noncommercial or not.": "",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License, or (at your option) any later version": "gpl-2",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "text as own")
    assert {r["own"]: r["labels"] for r in licenses.scan_licenses(docs).collect()} == texts


def test_notices_and_phrases_of_any_length(spark):
    long = [f"w{i}" for i in range(200)]
    texts = [" ".join(["x"] * 50 + long + ["y"] * 40), " ".join(long[90:150]), " ".join(long[::7]), "x y z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scan = lambda **given: {r["id"]: (r["labels"], r["n_base"], r["first_word"]) for r in
                            licenses.scan_licenses(docs, **given).collect()}
    none = ("", 0, None)
    assert scan(phrases={}, notices={" ".join(long): "long"}) == {
        0: ("long", 0, None), 1: ("long", 0, None), 2: none, 3: none}
    assert scan(phrases={" ".join(long): "long"}, notices={}) == {0: ("long", 1, 50), 1: none, 2: none, 3: none}


def test_license_findings(spark):
    far = "word " * 500
    texts = {
        1: (far + "Released under the\nMIT license. Under the MIT License", 509, 2, 501, 505, "mit", "mit"),
        2: ("Apache License, Version 2.0", 5, 1, 0, 0, "apache-2", "apache-2"),
        3: ("CC BY-NC 4.0; under the MIT license", 9, 2, 0, 5, "cc-by-nc,mit", "cc-by-nc,mit"),
        4: ("GNU General Public License, version 3", 6, 0, None, None, "", "gpl-3"),
        5: ("license the under mit", 4, 0, None, None, "", ""),
        6: ("mit " + far + " license under the", 504, 0, None, None, "", ""),
        7: (None, 0, 0, None, None, "", ""), 8: ("", 0, 0, None, None, "", ""),
        9: ("lïcense 中文 a_b", 4, 0, None, None, "", ""),
    }
    docs = spark.createDataFrame([(i, t[0], "old") for i, t in texts.items()] * 2,
                                 "id int, text string, labels string")
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        got = (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
        assert got == texts[r["id"]][1:], r
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_no_block_above_the_containment_is_missed(spark):
    """Against every window of every text, for random words of one notice."""
    import random
    rng = random.Random(5)
    notice = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    pool = notice.split() + ["x", "y", "z"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(1, 150))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["id"]: r["score"] for r in
             licenses.scan_licenses(docs, phrases={}, notices={notice: "greek"}, containment=0.8).collect()}
    step = licenses.STEP
    for i, text in enumerate(texts):
        words = text.split()
        best = max(len(set(words[a:a + 2 * step]) & set(notice.split())) for a in range(0, len(words), step))
        assert found[i] == (best / 10 if best >= 8 else 0)
