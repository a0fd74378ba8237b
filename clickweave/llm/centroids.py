"""Clustering of vectors around centroids, by dictionaries of short subvectors.

Components are integers in a narrow range, so pairs of neighbouring dimensions take
few distinct values.  Each batch of rows stores these values once per pair, and for
every vector only their numbers.  In a round a batch computes the distance of each
distinct value to each centroid once; a vector's distance is the sum of what its
numbers point to.  Nothing is rounded, so the clusters are those of full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.integer_vectors import cells, is_usable, moved, scaled, sums_of
from clickweave.llm.words import extended
from clickweave.session import store

#: Dimensions in a subvector.
WIDTH = 2

_BLOCK = "sizes binary, values binary, codes binary"


class Block:
    """Vectors of one batch: the distinct values of each pair of dimensions, and each vector's numbers."""

    def __init__(self, values: list[np.ndarray], codes: list[np.ndarray]) -> None:
        self.values, self.codes = values, codes

    @classmethod
    def of(cls, vectors: np.ndarray) -> Block:
        values, codes = [], []
        for k in range(0, vectors.shape[1], WIDTH):
            first, second = vectors[:, k], vectors[:, k + 1] if k + 1 < vectors.shape[1] else np.zeros(len(vectors), np.int64)
            distinct, code = np.unique((first << 32) + second, return_inverse=True)
            high = (distinct + (1 << 31)) >> 32
            values.append(np.column_stack([high, distinct - (high << 32)]))
            codes.append(code.astype(np.uint32))
        return cls(values, codes)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, ties to the smaller number, and the squared distance."""
        total = np.zeros((len(self.codes[0]), len(centroids)), np.int64)
        for values, codes, own in zip(self.values, self.codes, _pairs(centroids)):
            apart = values[:, None, :] - own[None, :, :]
            total += (apart * apart).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """The sum of each cluster's vectors, and in the last column how many they are."""
        parts = []
        for values, codes in zip(self.values, self.codes):
            held = np.bincount(cluster * len(values) + codes, minlength=clusters * len(values))
            parts.append(held.reshape(clusters, -1) @ values)
        return np.column_stack([*parts, np.bincount(cluster, minlength=clusters)])


def _pairs(centroids: np.ndarray) -> list[np.ndarray]:
    if centroids.shape[1] % WIDTH:
        centroids = np.column_stack([centroids, np.zeros(len(centroids), np.int64)])
    return [centroids[:, k : k + WIDTH] for k in range(0, centroids.shape[1], WIDTH)]


def _usable(vectors: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    return vectors.where(is_usable(vector_col) & (F.size(vector_col) == dimensions))


def fit(
    vectors: DataFrame, dimensions: int, clusters: int, rounds: int, seed: str = "",
    id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256,
) -> np.ndarray:
    """Centroids as rows of integers, floor(``scale`` * x) for a component x.

    They start as the vectors whose ids come first by the SHA-256 of ``seed`` and id,
    and move to the floored means of their clusters; an empty one stays.  Fewer vectors
    than ``clusters`` give fewer centroids.  Equal ids are ordered by their vectors.
    """
    usable = _usable(vectors, vector_col, dimensions).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    rank = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = [r.v for r in usable.orderBy(rank, "v").limit(clusters).select("v").collect()]
    centroids = scaled(pa.array(start, pa.list_(pa.float64())), scale).reshape(len(start), dimensions)
    if not start:
        return centroids

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                block = Block.of(scaled(batch.column("v"), scale))
                sizes = np.array([len(v) for v in block.values], np.int64)
                values = np.concatenate(block.values).astype(np.int32)
                columns = [[x.tobytes()] for x in (sizes, values, np.concatenate(block.codes))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], names=["sizes", "values", "codes"])

    stored = store(usable.select("v").mapInArrow(blocks, _BLOCK), "subvectors")
    width = -(-dimensions // WIDTH) * WIDTH
    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)
            for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
                sizes = np.frombuffer(row["sizes"], np.int64)
                values = np.frombuffer(row["values"], np.int32).astype(np.int64).reshape(-1, WIDTH)
                codes = np.frombuffer(row["codes"], np.uint32).reshape(len(sizes), -1)
                block = Block(np.split(values, np.cumsum(sizes)[:-1]), list(codes))
                total += block.sums(block.nearest(centroids)[0], len(centroids))
            yield cells(total)

        sums = sums_of(stored.mapInArrow(add, "cell long, value long"), (len(centroids), width + 1))
        centroids = moved(centroids, np.delete(sums, range(dimensions, width), axis=1))
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Add ``cluster``, the number of the nearest centroid, and ``distance``, squared, to every row.

    Ties go to the smaller number.  Rows are dropped if their vector is null, holds a
    null or non-finite component or has another length than the centroids.  Existing
    columns with these names are replaced; repeated rows are assigned each on their own.
    """
    usable = _usable(vectors.drop("cluster", "distance"), vector_col, centroids.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = distance = np.zeros(0, np.int64)
            if len(batch):
                cluster, distance = Block.of(scaled(batch.column(vector_col), scale)).nearest(centroids)
            columns = [*batch.columns, pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cluster", "distance"])

    return usable.mapInArrow(run, extended(usable.schema, "cluster int, distance long"))
