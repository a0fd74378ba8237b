"""Language identification on held-out texts."""

from __future__ import annotations

import resource

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.llm import language
from clickweave.llm.language import fit, identify


def test_held_out_accuracy_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where("doc_id % 4 != 2"))
    held_out = identify(docs.where("doc_id % 4 = 2"), model).where("lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.98 * len(held_out) > 100
    assert all(0 <= r.score <= 1 for r in held_out)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 .. !", 5)], "doc_id long, text string, score int")
    assert [(r.lang_pred, r.score) for r in identify(odd, model).collect()] == [("und", 0.0)] * 3


def test_no_labels(spark):
    rows = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert fit(rows) is None
    assert identify(rows, None).first().lang_pred == "und"
    assert identify(rows.limit(0), None).count() == 0


def test_fit_reads_whole_texts(spark):
    rows = [("12 " * 1000 + letters * 200, label) for letters, label in (("abc ", "x"), ("def ", "y"))]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    found = identify(spark.createDataFrame([("abc abc",), ("def def",)], "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["x", "y"]


def test_small_samples_of_many_rows(spark):
    """A bound far below the number of rows still gives a model, and copies of one text don't exceed it."""
    n = F.col("id")
    text = F.when(n % 3 == 0, "the same text").otherwise(F.concat(F.lit("text "), n.cast("string")))
    rows = spark.range(3_000_000).select(text.alias("text"), F.lit("x").alias("lang"))
    assert fit(rows, rows=1).languages == ["x"]
    assert fit(rows.where("text = 'the same text'")).languages == ["x"]


@pytest.mark.parametrize("portion", [7, 100, 1 << 20])
def test_long_texts_score_alike_in_portions(texts, monkeypatch, portion):
    rng = np.random.default_rng(4)
    model = language.Model(["x", "y"], rng.integers(0, 9, (2, 3 * language.BUCKETS)).astype(float), np.ones(2))
    model.weights[:-1] = rng.integers(-9, 9, (3 * language.BUCKETS, 2)) / 1024
    column = pa.array([t for _, t in texts])
    want = model.scores(column)
    monkeypatch.setattr(language, "PORTION", portion)
    np.testing.assert_allclose(model.scores(column), want, rtol=1e-9)
    alone = np.concatenate([model.scores(column.slice(i, 1)) for i in range(len(column))])
    np.testing.assert_allclose(alone, want, rtol=1e-9)


def test_memory_of_a_very_long_text():
    model = language.Model(["a", "b", "c", "d"], np.ones((4, 3 * language.BUCKETS)), np.ones(4))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert model.scores(pa.array(["some words " * 2_000_000])).shape == (1, 4)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000  # KB; the text alone takes 100 MB in some steps
