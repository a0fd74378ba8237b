"""Near-duplicate groups against a plain version that compares all pairs of sets."""

from __future__ import annotations

import re

import pytest

from clickweave.llm import clusters
from clickweave.llm.near_duplicates import REGISTERS, banding, near_duplicates


def plain(rows):
    sets = {}
    for i, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1024, 8])
def test_matches_plain_version(spark, texts, monkeypatch, block):
    monkeypatch.setattr(clusters, "BLOCK", block)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain(texts)


def test_table_with_every_row_twice(spark):
    texts = [" ".join(f"{pair}w{k}" for k in range(60)) for pair in range(20)]
    rows = [(2 * pair + copy, text + " end" * copy) for pair, text in enumerate(texts) for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs.union(docs)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == sorted([(i, i - i % 2, i % 2 == 0) for i, _ in rows] * 2)


def test_different_texts_with_one_id(spark):
    first, second = (" ".join(f"{name}{k}" for k in range(50)) for name in "ab")
    rows = [(1, first), (2, first + " end"), (2, second), (3, second + " end"), (3, second.upper())]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.component_id, r.kept) for r in got)
    assert found == [(1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False), (3, 2, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in clusters.components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.85, 0.95, 1.0])
def test_bands_miss_hardly_any_pair(similarity):
    rows, bands = banding(similarity)
    assert rows * bands <= REGISTERS
    assert (1 - similarity**rows) ** bands < 1 / 3_000_000


def test_similarity_too_low_for_the_sketches():
    with pytest.raises(ValueError, match="0.01"):
        banding(0.01)
