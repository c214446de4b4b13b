"""Stages of the corpus pipeline on rows without doc_id and rows that share one, made up for these tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def words(name: str, n: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_mix_keeps_chosen_rows_without_id(spark):
    rows = [(None, words("a", 10), "en", "src0")] + [(i, words("b", 1), "en", "src0") for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert [r["text"] for r in kept if r["doc_id"] is None] == [words("a", 10)]


def test_near_duplicates_are_dropped_row_by_row(spark):
    texts = {
        "copied": [(1, words("a")), (2, words("a")), (2, words("b"))],
        "repeated": [(3, words("c")), (3, words("c")), (4, words("c") + " more")],
        "without id": [(None, words("d")), (None, words("d")), (None, words("e")), (None, words("b"))],
    }
    docs = spark.createDataFrame([(i, t, "en", "src0") for rows in texts.values() for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["text"].split()[0] for r in rows) == ["a0", "b0", "c0", "d0", "e0"]
    assert (1, words("a")) in [(r["doc_id"], r["text"]) for r in rows]
