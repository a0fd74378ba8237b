"""Vectors as integers, so that distances and means come out the same however the work is divided."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import store

#: Largest integer component; squared distances of up to 2048 of them fit into 64 bits.
LARGEST = (1 << 25) - 1

#: A group holding at least one in so many rows counts as large.
LARGE_SHARE = 1000


def is_usable(vector: str | Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def scaled(values: pa.Array, scale: int) -> np.ndarray:
    """The floors of ``scale`` times each component, a row for each vector; all have the same length."""
    flat = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"a component is {np.abs(flat).max() / scale:g}; {LARGEST / scale:g} is the most")
    return flat.astype(np.int64).reshape(len(values), -1 if len(flat) else 0)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point where that is exact and faster."""
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * products(a, b) + (b * b).sum(axis=1)


def sums_of(partial: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Add up rows (``cell``, ``value``) into an array of the given shape, which bounds what is collected."""
    out = np.zeros(int(np.prod(shape)), object)
    for cell, value in partial.groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(shape)


def cells(sums: np.ndarray) -> pa.RecordBatch:
    """The non-zero entries of an integer array as rows (``cell``, ``value``)."""
    flat = sums.ravel()
    at = np.flatnonzero(flat)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["cell", "value"])


def moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centres replaced by the floored means of their members; ``sums`` ends with the counts, and unused centres stay."""
    counts = sums[..., -1:]
    means = sums[..., :-1] // np.where(counts == 0, 1, counts)
    return np.where(counts == 0, centres, means).astype(np.int64)


def add_group_sum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows with an equal ``key``; nulls are equal.

    Sums of large groups, of which there are ``LARGE_SHARE`` at most, are
    broadcast, so that only rows of small groups are shuffled by key.  ``rows``
    is read several times.
    """
    sums = store(rows.groupBy(F.col(key).alias("__key")).agg(F.sum(value).alias(name), F.count("*").alias("__n")), "sums")
    least = (sums.agg(F.sum("__n")).first()[0] or 0) / LARGE_SHARE
    large = F.broadcast(sums.where(F.col("__n") >= least))
    same = F.col(key).eqNullSafe(F.col("__key"))
    of_large = rows.join(large, same)
    of_small = rows.join(large, same, "left_anti").join(sums.where(F.col("__n") < least), same)
    return of_large.unionByName(of_small).drop("__key", "__n")
