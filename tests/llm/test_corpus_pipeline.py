"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence_text(seed, words):
    return " ".join(random.Random(seed).choices(words, k=80))


def test_one_document_of_each_group_stays_whatever_its_doc_id(spark):
    a, b, c, d = (sentence_text(seed, [f"w{seed}x{i}" for i in range(60)]) for seed in range(4))
    rows = [(3, b), (5, a), (5, b), (7, b), (8, c), (9, c), (None, c), (None, None), (3, b), (None, d), (None, d)]
    docs = spark.createDataFrame([(key, text, "en", "made") for key, text in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    assert got == sorted([(3, b), (5, a), (8, c), (0, ""), (0, d)])


def test_leaks_go_and_clean_texts_stay_whatever_their_doc_id(spark, tmp_path):
    clean, item = (sentence_text(seed, [f"w{seed}x{i}" for i in range(60)]) for seed in range(2))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, clean), (1, item), (None, item), (None, clean), (2, item)]
    docs = spark.createDataFrame([(key, text, "en", "made") for key, text in rows], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, clean), (1, clean)]


def test_all_stages_on_odd_and_on_no_rows(spark, tmp_path):
    english = "the river was high and boats stayed at quay until rain had stopped in evening while people waited".split()
    german = "der fluss war hoch und die boote blieben am ufer bis regen abend endlich aufgehört hatte leute warteten".split()
    texts = [(sentence_text(i, words), lang) for i in range(60) for words, lang in ((english, "en"), (german, "de"))]
    rows = [(i, text, lang, "made") for i, (text, lang) in enumerate(texts)]
    copy = (500, rows[0][1], "en", "made")
    odd = [copy, (501, None, None, None), (502, "", "en", None), (503, "| | |", None, "made")]
    benchmark = spark.createDataFrame([(1, "a question that no document of this test repeats"), (2, None)], "item_id long, text string")
    for name, part in (("some", rows + odd), ("none", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(part, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
        assert kept == {row[0] for row in part if row[0] < 500}
