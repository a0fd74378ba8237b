"""Vector codes and clusters against plain versions in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import centroids, queries, vector_codes
from clickweave.llm.integer_vectors import add_group_sum, products


def made_up(count: int, length: int = 8, seed: int = 1) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties and unusable ones: (vec_id, embedding, label)."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, length))
    rows = [[float(np.float32(x)) for x in centres[i % 7] + rng.normal(size=length) * 0.1 * (i % 5)] for i in range(count)]
    rows += [rows[3], rows[3], [0.0] * length, [-0.5] * length, [0.5] * length]
    out = [(5 * i % 997, v, i % 3 or None) for i, v in enumerate(rows)]
    bad = [None, [], [None] * length, [math.nan] * length, [math.inf] + [1.0] * (length - 1), [1.0] * (length - 1)]
    return out + [(2000 + i, v, 1) for i, v in enumerate(bad)]


SCHEMA = "vec_id long, embedding array<float>, label int"


def good(rows: list[tuple], length: int, scale: int) -> dict[int, list[int]]:
    usable = [r for r in rows if r[1] and len(r[1]) == length and all(x is not None and math.isfinite(x) for x in r[1])]
    return {i: [math.floor(scale * x) for x in v] for i, v, _ in usable}


def apart(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def lloyd(points: list, centres: list, rounds: int) -> tuple[list, list]:
    """Each point's (distance, centre) after the rounds, and the centres."""
    for step in range(rounds + 1):
        found = [min((apart(p, c), k) for k, c in enumerate(centres)) for p in points]
        if step == rounds:
            return found, centres
        for k in range(len(centres)):
            own = [p for p, (_, at) in zip(points, found) if at == k]
            if own:
                centres = [*centres[:k], [sum(x) // len(own) for x in zip(*own)], *centres[k + 1 :]]


@pytest.mark.parametrize("entries, leaf", [(16, 64), (5, 2), (1, 1), (4000, 64)])
def test_codes_match_plain_version(spark, monkeypatch, entries, leaf):
    monkeypatch.setattr(vector_codes, "LEAF", leaf)
    rows = made_up(300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books = vector_codes.fit(df, parts=4, entries=min(entries, 256), rounds=3, scale=64)
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(df, books, scale=64).collect()}

    ints = good(rows, 8, 64)
    ids = sorted(ints)
    want, codes = dict.fromkeys(ids, 0), dict.fromkeys(ids, "")
    for part in range(4):
        points = [ints[i][2 * part : 2 * part + 2] for i in ids]
        found, centres = lloyd(points, points[: min(entries, 256)], 3)
        assert books[part].tolist() == centres
        for i, (distance, k) in zip(ids, found):
            want[i] += distance
            codes[i] += f"{k:02x}"
    assert got == {i: (codes[i], want[i]) for i in ids}


def test_decoded_vectors_are_near(spark):
    df = spark.createDataFrame(made_up(100), SCHEMA)
    books = vector_codes.fit(df)
    for r in vector_codes.decode(vector_codes.encode(df, books), books).collect():
        assert 1024**2 * apart(r.embedding, r.decoded) <= r.error + 8 + 4 * math.sqrt(8 * r.error)


@pytest.mark.parametrize("length", [8, 7])
def test_clusters_match_plain_version(spark, length):
    rows = made_up(300, length)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("Cluster", F.lit("a column with the name of an added one"))
    middles = centroids.fit(df, length, clusters=9, rounds=3, seed="x", scale=16)
    found = centroids.assign(df, middles, scale=16)
    assert found.columns == ["vec_id", "embedding", "label", "cluster", "distance"]
    got = {r.vec_id: (r.distance, r.cluster) for r in found.collect()}
    ints = good(rows, length, 16)
    first = sorted(ints, key=lambda i: hashlib.sha256(f"x{i}".encode()).hexdigest())[:9]
    ids = list(ints)
    want, centres = lloyd([ints[i] for i in ids], [ints[i] for i in first], 3)
    assert middles.tolist() == centres
    assert got == dict(zip(ids, want))


def test_queries_on_whole_tables(spark, scratch):
    rows = made_up(400, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    ints = good(rows, 64, 1024)
    label = {i: x for i, _, x in rows}
    got = queries.compress_vectors(spark, scratch).collect()
    assert sorted(r.vec_id for r in got) == sorted(ints)
    sums: dict = {}
    for r in got:
        sums[label[r.vec_id]] = sums.get(label[r.vec_id], 0) + r.error
    assert all(r.label_error == sums[label[r.vec_id]] for r in got)
    starts = sorted(ints)[:256]
    final = [lloyd([ints[i][p : p + 16] for i in sorted(ints)], [ints[i][p : p + 16] for i in starts], 4)[1] for p in range(0, 64, 16)]
    text = ",".join(str(x) for book in final for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}

    found = queries.cluster_vectors(spark, scratch).collect()
    assert sorted(r.vec_id for r in found) == sorted(ints)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for k in {r.cluster for r in found}:
        own = [r for r in found if r.cluster == k]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}


def test_empty_tables(spark, scratch):
    spark.createDataFrame([(1, None, 2)], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.compress_vectors(spark, scratch).count() == 0
    assert queries.cluster_vectors(spark, scratch).count() == 0


def test_group_sums_of_large_and_small_groups(spark):
    rows = [(None, 1)] * 1500 + [("a", 2)] * 900 + [(f"k{i // 2}", i) for i in range(4000)]
    got = add_group_sum(spark.createDataFrame(rows, "k string, v long"), "k", "v", "total").collect()
    sums: dict = {}
    for k, v in rows:
        sums[k] = sums.get(k, 0) + v
    assert len(got) == len(rows) and all(r.total == sums[r.k] for r in got)


def test_products_are_exact():
    a = np.array([[(1 << 25) - 1] * 16, [-7] * 16])
    assert products(a, a).tolist() == [[sum(x * y for x, y in zip(p, q)) for q in a.tolist()] for p in a.tolist()]
