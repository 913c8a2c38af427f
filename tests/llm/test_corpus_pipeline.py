"""Stages of the corpus pipeline on documents with missing labels and ids, all made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm.vocabulary import default_file
from reelhouse.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "good morning", None), (2, "汉字", None), (3, "12 --", None), (4, None, None), (5, "", None)], DOCUMENTS)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_rows_without_an_id_or_with_a_repeated_one(spark, sf001):
    item = max((r.text for r in read_table(spark, sf001, "benchmark").collect() if r.text), key=len)
    one, two, three, four = ("alpha beta gamma delta epsilon zeta", "one two three four five six", "red green blue black white grey", "north east south west up down")
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, four), (None, two), (None, item), (4, item), (4, "left and right and left again")]
    docs = spark.createDataFrame([(*row, "en") for row in rows], DOCUMENTS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf001).checkpoint()
    clean = {(1, one), (2, two), (3, three), (None, four), (4, rows[-1][1])}
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, clean | {(4, item)}))
    found = {(r.doc_id, r.text) for r in corpus_pipeline.drop_leaked_benchmarks(spark, docs, sf001).collect()}
    assert found == set(rows) - {(None, item), (4, item)}


def test_a_column_named_like_the_key_is_kept(spark, sf001):
    docs = spark.createDataFrame([(1, "some words here", "en", "mine"), (2, "some words here", "en", "too")], DOCUMENTS + ", row_key string")
    kept = corpus_pipeline.drop_leaked_benchmarks(spark, corpus_pipeline.drop_near_copies(spark, docs, sf001), sf001)
    assert [tuple(r) for r in kept.collect()] == [(1, "some words here", "en", "mine")]


def test_all_stages_in_a_row(spark, scratch_dir):
    """Made-up documents, of which one each leaves with the first three stages; the rest are encoded."""
    item = "which of the seven wizards brewed the strongest tea at noon on the longest day of the year"
    text = "call +1 (643) 555-5742 about the boat that lies in the harbour since spring"
    rows = [(1, text, "en"), (2, text + " now", "en"), (3, f"so {item} then", "en"), (4, "12 34", None), (5, None, "en"), (6, "le bateau est dans le port depuis hier", "fr")]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("source", F.lit("web")).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == {1, 6}
    library = Tokenizer.from_file(default_file("byte_bpe_50k.json"))
    assert found[6].ids == library.encode(rows[5][1], add_special_tokens=False).ids and found[6].n_tokens == len(found[6].ids)
    assert "555-5742" not in library.decode(found[1].ids) and library.decode(found[1].ids).endswith("since spring")


def test_an_empty_corpus(spark, sf001, scratch_dir):
    for name, schema in (("documents", DOCUMENTS + ", source string, n_chars long"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
