"""Exact top-k search by BM25: an inverted index per shard with block-max pruning.

Documents are dealt into shards.  Queries are taken in portions of a fixed size,
each sent to every machine once; a task indexes one shard after another and answers
the portion from it.  So neither all documents nor all queries are ever in one place.
Many queries are answered at once.  Rare terms are summed from their postings.  For
common terms the index knows the most that each can add to a score in a block of
documents; blocks that can't reach the k-th best score of an earlier shard of the task
are skipped, and the others scored by one matrix product.  Scores use the statistics of
the whole collection, so the tasks' results merge exactly.

One shard is asked first, then several times as many in each step.  The k-th best score
of the steps before is known to all tasks of a step, which return no document below it.
So a query gets about as many rows in each step, however many shards the step has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.words import by_size, ranges, words_of
from clickweave.session import store

#: The usual parameters of BM25, and documents in a block.
K1, B = 1.2, 0.75
BLOCK = 64

#: Bytes of text in a shard, and of term hashes in a portion of the queries, about.
SHARD_BYTES, PORTION_BYTES = 8 << 20, 16 << 20

#: How many times the shards asked so far the next step ends with.
STEP = 8

#: Share of a shard's documents from which on a term is common.
COMMON = 1 / 16

#: Queries answered at once and their terms, bytes of the table of their terms, and terms of documents scored exactly at once.
TOGETHER, TOGETHER_TERMS, ASKED_BYTES, ENTRIES = 64, 32_768, 16 << 20, 1 << 19

_ROW = "id long, length long, terms binary, counts binary"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, as sorted hashes with their counts."""
    for batch in by_size(batches, "text"):
        words = words_of(batch.column("text"), lower=True)
        found = [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.offsets, words.offsets[1:])]
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch.column("id"),
                "length": pa.array(np.diff(words.offsets), pa.int64()),
                "terms": pa.array([t.tobytes() for t, _ in found], pa.binary()),
                "counts": pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary()),
            }
        )


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each term stands."""
    for batch in by_size(batches, "terms"):
        terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int64)
        found, counts = np.unique(terms, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts, pa.int64())], names=["term", "n"])


class Index:
    """One shard: postings of rare terms, a matrix of common ones with their highest impact per block, and each document's own terms.

    Of documents with the same words only the first ``k`` are kept, since the others can't be among the best ``k``.
    """

    def __init__(self, rows: list[tuple[int, int, bytes, bytes]], mean_length: float, k: int) -> None:
        rows.sort()
        copies: Counter = Counter()
        kept = []
        for row in rows:
            copies[row[2:]] += 1
            if row[2] and copies[row[2:]] <= k:
                kept.append(row)
        self.k, self.ids = k, np.array([r[0] for r in kept], np.int64)
        n = len(kept)
        terms = np.frombuffer(b"".join(r[2] for r in kept), np.int64)
        counts = np.frombuffer(b"".join(r[3] for r in kept), np.int32).astype(np.float64)
        sizes = np.array([len(r[2]) // 8 for r in kept], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        doc = np.repeat(np.arange(n, dtype=np.int32), sizes)
        length = np.array([r[1] for r in kept], np.float64)[doc]
        self.own_impact = counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(terms)
        new = np.ones(len(terms), bool)
        new[1:] = terms[order[1:]] != terms[order[:-1]]
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(terms))[: len(self.first)]
        self.terms = terms[order[self.first]]
        self.own_term = np.empty(len(terms), np.int32)
        self.own_term[order] = np.cumsum(new, dtype=np.int32) - 1
        self.doc, self.impact = doc[order], self.own_impact[order]
        common = np.flatnonzero(self.last - self.first > n * COMMON)
        self.column = np.full(len(self.terms), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), n), np.float32)
        posts = ranges(self.first[common], self.last[common])
        self.common[np.repeat(np.arange(len(common)), (self.last - self.first)[common]), self.doc[posts]] = self.impact[posts]
        self.blocks = np.arange(0, n, BLOCK)
        self.highest = np.maximum.reduceat(self.common, self.blocks, axis=1) if n else self.common
        self.weight = np.zeros(len(self.terms))

    def top(self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` documents of each query, one row per query, ties by id; a score of 0 is none.

        Query ``i`` has the terms ``offsets[i]`` to ``offsets[i + 1]``; documents below ``least[i]`` may be left out.
        Scores are first summed in single precision, whose error ``slack`` bounds.  Those that may be
        among the best are summed again exactly, always in the order of the terms, so equal texts tie.
        """
        n, size = len(offsets) - 1, len(self.ids)
        ids, scores = np.zeros((n, self.k), np.int64), np.zeros((n, self.k))
        if not size:
            return ids, scores
        slack = (np.diff(offsets)[:, None] + 16) * 2.0**-22
        query = np.repeat(np.arange(n), np.diff(offsets))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        query, at, weights = query[known], at[known], weights[known]
        self.weight[at] = weights
        asked = np.zeros((n, len(self.terms)), bool)
        asked[query, at] = True

        column = self.column[at]
        rare = column < 0
        begin, end = self.first[at[rare]], self.last[at[rare]]
        posts = ranges(begin, end)
        key = np.repeat(query[rare] * size, end - begin) + self.doc[posts]
        sums = np.bincount(key, np.repeat(weights[rare], end - begin) * self.impact[posts], n * size).reshape(n, size)
        common = np.zeros((n, len(self.common)), np.float32)
        common[query[~rare], column[~rare]] = weights[~rare]
        bound = np.maximum.reduceat(sums, self.blocks, axis=1) + common @ self.highest
        reached = (bound * (1 + slack) >= least[:, None]).any(axis=0)
        docs = np.flatnonzero(np.repeat(reached, BLOCK)[:size])
        if len(docs) == size:
            sums = sums + common @ self.common
        else:  # no query needs the other blocks
            sums = sums[:, docs] + common @ self.common[:, docs]

        enough = least[:, None]
        if len(docs) > self.k:
            enough = np.maximum(enough, np.partition(sums, len(docs) - self.k, axis=1)[:, [-self.k]] * (1 - slack))
        query, found = np.nonzero((sums >= enough * (1 - slack)) & (sums > 0))
        found = docs[found]
        exact = np.zeros(len(found))
        sizes = self.ends[found] - self.starts[found]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // ENTRIES, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(found)]):
            entries = ranges(self.starts[found[a:b]], self.ends[found[a:b]])
            row = np.repeat(np.arange(a, b), sizes[a:b])
            hit = np.flatnonzero(asked[query[row], self.own_term[entries]])
            entries, row = entries[hit], row[hit]
            exact[a:b] = np.bincount(row - a, self.weight[self.own_term[entries]] * self.own_impact[entries], b - a)
        order = np.lexsort((found, -exact, query))
        query, found, exact = query[order], found[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        ids[query[best], rank[best]], scores[query[best], rank[best]] = self.ids[found[best]], exact[best]
        return ids, scores


@dataclass
class Portion:
    """Some of the queries: query ``i`` has the terms ``offsets[i]`` to ``offsets[i + 1]`` and their weights."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Portion:
        q = rows["q"].combine_chunks()
        if isinstance(q, pa.ChunkedArray):
            q = pa.concat_arrays(q.chunks) if q.num_chunks else pa.array([], q.type)
        values = q.flatten()
        return cls(
            rows["id"].to_numpy(), q.offsets.to_numpy() - q.offsets[0].as_py() if len(q) else np.zeros(1, np.int64),
            values.field("term").to_numpy(), values.field("w").to_numpy(),
        )

    def ask(self, index: Index, ids: np.ndarray, scores: np.ndarray, least: np.ndarray) -> None:
        """Merge the index's best documents into ``ids`` and ``scores``, which have a row per query.

        Documents that score below the query's ``least`` may be left out.
        """
        together = max(1, min(TOGETHER, ASKED_BYTES // max(1, len(index.terms))))
        a = 0
        while a < len(self.ids):
            # Many queries at once, but not many long ones.
            b = int(np.searchsorted(self.offsets, self.offsets[a] + TOGETHER_TERMS, "right")) - 1
            b = min(max(b, a + 1), a + together, len(self.ids))
            own = slice(self.offsets[a], self.offsets[b])
            more = index.top(self.offsets[a : b + 1] - self.offsets[a], self.terms[own], self.weights[own], np.maximum(scores[a:b, -1], least[a:b]))
            both = np.concatenate([ids[a:b], more[0]], axis=1), np.concatenate([scores[a:b], more[1]], axis=1)
            order = np.lexsort((both[0], -both[1]), axis=1)[:, : index.k]
            ids[a:b], scores[a:b] = (np.take_along_axis(x, order, 1) for x in both)
            a = b


def top_k(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query, both given as (``id``, ``text``).

    Words are separated by ASCII white space, and A-Z count as a-z; a word
    that a query repeats counts once.  Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; equal scores rank by id.  Documents without a word of the
    query are no results, so null and empty queries have none.
    """
    docs = docs.select("id", "text").where("id is not null")
    shards = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES) + 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = docs.mapInArrow(_terms, _ROW).withColumn("shard", shard).repartition(shards, "shard")
    indexed = store(dealt.sortWithinPartitions("shard"), "shards")
    total, mean_length = indexed.agg(F.count("*"), F.avg("length")).first()
    mean_length = mean_length or 1.0
    frequency = indexed.mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "terms"):
            raw = batch.column("terms").to_pylist()
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) // 8 for x in raw])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.frombuffer(b"".join(raw), np.int64))], names=["id", "term"])

    asked = queries.select("id", "text").where("id is not null").mapInArrow(_terms, _ROW)
    weight = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = asked.mapInArrow(split, "id long, term long").join(frequency, "term").select("id", "term", weight.alias("w"))
    packed = weighed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "w"))).alias("q"))
    packed = store(packed, "queries")
    portions = int((packed.agg(F.sum(F.size("q") * 8)).first()[0] or 0) // PORTION_BYTES) + 1

    def answers(portion: Portion, least: np.ndarray, shards: DataFrame) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((portion, least))

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, least = shared.value
            ids, scores = np.zeros((len(asked.ids), k), np.int64), np.zeros((len(asked.ids), k))
            for rows in _shards(batches):
                asked.ask(Index(rows, mean_length, k), ids, scores, least)
            hit = scores > 0
            query = np.repeat(asked.ids, hit.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[hit]), pa.array(scores[hit])], names=["query_id", "id", "score"])

        found = store(shards.mapInArrow(answer, "query_id long, id long, score double"), "answers")
        shared.unpersist()
        return found

    parts = []
    for n in range(portions):
        portion = Portion.of(packed.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(portions)) == n).toArrow())
        least, begin, own = np.zeros(len(portion.ids)), 0, []
        while begin < shards:
            end = max(1, begin * STEP)
            own.append(answers(portion, least, indexed.where(F.col("shard").between(begin, end - 1))))
            begin = end
            if begin < shards:
                least = _kth_best(reduce(DataFrame.unionByName, own), portion.ids, k)
        parts += own
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _kth_best(found: DataFrame, queries: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th best score of each query, 0 if it has fewer."""
    scores = F.sort_array(F.collect_list("score"), asc=False)
    known = found.groupBy("query_id").agg(F.get(scores, F.lit(k - 1)).alias("least")).where("least is not null").toArrow()
    least, order = np.zeros(len(queries)), np.argsort(queries)
    least[order[np.searchsorted(queries, known["query_id"].to_numpy(), sorter=order)]] = known["least"].to_numpy()
    return least


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of one shard after another."""
    rows: list[tuple] = []
    shard = None
    for batch in by_size((b for b in batches if len(b)), "terms"):
        columns = [batch.column(c).to_pylist() for c in ("shard", "id", "length", "terms", "counts")]
        for own, *row in zip(*columns):
            if own != shard and rows:
                yield rows
                rows = []
            shard = own
            rows.append(tuple(row))
    if rows:
        yield rows
