"""The corpus pipeline on a small copy of the tables with odd rows."""

from collections import Counter

import corpus_pipeline
from tidemark.llm.tables import keep


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, odd), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2]
    packed = keep(corpus_pipeline.STAGES[-1][1](spark, docs, odd), "stage")
    assert packed.where("piece = 0").count() == counts[3]
    tokens, sequences = packed.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert tokens > 0.9 * 4096 * sequences


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("c")),
            (5, text("d")), (3, text("e")), (2, text("e")), (None, text("e")), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted(
        [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("d")), (2, text("e")),
         (None, None), (7, "")], key=str)


def test_all_columns_survive_whatever_their_names(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    extra = docs.selectExpr("*", "'mine' score", "'x' `a b`", "1 _row", "2 _text", "3 size", "4 _key", "5 component_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = keep(stage(spark, extra, odd), "stage")
        assert out.columns == extra.columns, name
        assert {tuple(r)[-7:] for r in out.collect()} == {("mine", "x", 1, 2, 3, 4, 5)}, name


def test_the_mix_does_not_depend_on_partitions(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    mixes = [Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mix_sources(spark, rows, odd).collect())
             for rows in (docs, docs.repartition(7), docs.orderBy("text").coalesce(2))]
    assert mixes[0] == mixes[1] == mixes[2]
