"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    """A ``documents`` table of (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], COLUMNS)


def words(name, n):
    return [f"{name}{k}" for k in range(n)]


def test_similarity_of_four_fifths_is_a_near_duplicate(spark):
    base = words("w", 104)  # 100 shingles
    near = " ".join(base[:94] + words("x", 10))  # 90 in common of 110: 0.82
    other = " ".join(base[:84] + words("y", 20))  # 80 in common of 120: 0.67
    docs = table(spark, [(1, " ".join(base), "en"), (2, near, "en"), (3, other, "en")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_repeated_rows_and_ids(spark):
    first, second, third = (" ".join(words(name, 50)) for name in "abc")
    rows = [(1, first, "en"), (2, first + " end", "en"), (2, second, "en"), (3, third, "en"), (3, third, "en"), (4, None, "en")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, first), (2, second), (3, third), (4, "")]


def test_texts_stay_without_any_language_label(spark):
    docs = table(spark, [(1, "some text", None), (2, "été", None), (3, "12 .. !", None), (4, None, None)])
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]
