"""Vector links and text search against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from clickweave.llm import search
from clickweave.llm.vectors import similar_vectors
from clickweave.session import store


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    rows = [centres[i % 12] + rng.normal(size=32) * 0.04 * (i % 9) for i in range(400)] + list(rng.normal(size=(300, 32)))
    rows += [rows[5], rows[5] * 7, np.zeros(32), np.full(32, np.nan), np.full(32, np.inf)]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(900, None), (901, []), (902, [1.0, None])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(df).collect()}
    m = np.array(rows, np.float32).astype(np.float64)
    with np.errstate(all="ignore"):
        m /= np.sqrt((m * m).sum(axis=1))[:, None]
        linked = m @ m.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(m))
    for _ in range(len(m)):
        new = np.array([min([root[i], *root[linked[i]]]) for i in range(len(m))])
        if (new == root).all():
            break
        root = new
    want = {i: (int(linked[i].sum()), int(root[i]), int(root[i]) == i) for i in range(len(m))}
    want |= {i: (0, i, True) for i in (900, 901, 902)}
    assert got == want


@pytest.mark.parametrize("size", [8 << 20, 3000])
def test_search_matches_brute_force(spark, texts, monkeypatch, size):
    """Ids and ranks too: copies of a text have equal scores, which rank by id."""
    monkeypatch.setattr(search, "SHARD_BYTES", size)
    monkeypatch.setattr(search, "PORTION_BYTES", size)
    docs = spark.createDataFrame(texts, "id long, text string")
    got = {}
    for r in search.top_k(docs.where("id % 2 = 0"), docs, k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.id, round(r.score, 9))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts}
    mean = sum(map(len, words.values())) / len(words)
    found_in = Counter(w for ws in words.values() for w in set(ws))
    weight = {w: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for w, n in found_in.items()}
    counted = {i: Counter(ws) for i, ws in words.items()}

    def score(query, doc):
        norm = 1.2 * (0.25 + 0.75 * len(words[doc]) / mean)
        return sum(weight[w] * counted[doc][w] * 2.2 / (counted[doc][w] + norm) for w in set(words[query]) if w in counted[doc])

    ties = 0
    for query in (i for i in words if i % 2 == 0):
        best = sorted((-round(score(query, d), 9), d) for d in words if score(query, d) > 0)[:5]
        assert got.get(query, {}) == {n + 1: (d, -s) for n, (s, d) in enumerate(best)}
        ties += len(best) - len({s for s, _ in best})
    assert ties > 10


def test_an_index_holds_no_more_copies_of_a_text_than_it_can_return():
    words, counts = np.arange(3).tobytes(), np.ones(3, np.int32).tobytes()
    copied = search.Index([(i, 3, words, counts) for i in range(500)], 3.0, k=5)
    assert copied.ids.tolist() == [0, 1, 2, 3, 4]
    ids, scores = copied.top(np.array([0, 3]), np.arange(3), np.ones(3), np.zeros(1))
    assert ids.tolist() == [[0, 1, 2, 3, 4]] and len(set(scores[0])) == 1


def test_a_query_gets_few_rows_from_many_shards(spark, monkeypatch):
    """Documents of invented words; each holds the query's word once, and the shortest score best."""
    docs = spark.range(1000).selectExpr("id", "concat('w ', repeat('x ', int(id * 7919 % 1009))) as text")
    answers = []

    def counted(df, label):
        kept = store(df, label)
        answers.append(kept.count() if label == "answers" else 0)
        return kept

    monkeypatch.setattr(search, "store", counted)
    monkeypatch.setattr(search, "SHARD_BYTES", 16_000)
    packed = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # a task for each file of shards
    try:
        found = search.top_k(spark.createDataFrame([(-1, "w")], "id long, text string"), docs, k=5).orderBy("rank").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", packed)
    assert [r.id for r in found] == sorted(range(1000), key=lambda i: i * 7919 % 1009)[:5]
    assert sum(answers) < 5 * 25


def test_empty_tables(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    none = spark.createDataFrame([], "id long, text string")
    assert search.top_k(none, none).count() == 0
