"""Passage removal against a plain version that compares every window."""

from __future__ import annotations

import re

import pytest

from clickweave.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, size=13):
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in rows}
    for i, w in sorted(words.items()):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 24, 4000])
def test_matches_plain_version(spark, texts, block_bytes):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = remove_repeats(docs, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == plain(texts)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_words string")
    assert remove_repeats(docs).collect() == []
    rows = spark.createDataFrame([(1, "a b", None, 7)], "doc_id long, text string, n_words string, block int")
    assert remove_repeats(rows).first().n_words == 2
