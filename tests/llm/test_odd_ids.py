"""Rows with missing and repeated ids have defined results; all rows are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from bronzeline.llm import embedding_dedup, substring_dedup, warc


def test_vectors_without_an_id_stay_alone(spark):
    rows = [(1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (3, [1.0, 0.01], 0), (None, None, None)]
    got = embedding_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 1, 1, True), (3, 1, 1, False), (None, 0, None, True), (None, 0, None, True)]))


def test_documents_that_share_an_id_lose_nothing_to_each_other(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words), (2, "short"), (2, f"{words} own end"), (2, f"start {words}"), (None, words)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 60, 0), (1, 60, 0), (2, 1, 0), (2, 61, 60), (2, 62, 60)]


def test_pages_that_share_an_id_or_lack_one_are_archived_once_each(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c")]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    got = warc.archived_pages(warc.read_archives(spark, f"{tmp_path}/archives")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (0, "response", None), (1, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "response", None)]


def test_the_mix_keeps_documents_with_odd_ids_and_columns(spark):
    rows = [(i, "one two three", "a", -1) for i in range(20)] + [(None, "one two", "a", -1), (7, "one two three", "a", -1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, repeats int")
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(got) == len(rows) and {r.repeats for r in got} == {1}
