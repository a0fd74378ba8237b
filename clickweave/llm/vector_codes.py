"""Compression of vectors to short codes: Lloyd's algorithm on trees over the vectors' parts and over the entries.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook for its position.  The parts in a batch of rows form a
tree of boxes, built once and stored; so do the entries, in every round.  The trees
are walked together: an entry node that is farther from all points of a part node
than some other entry is dropped for all of them.  A part node with one entry left
joins it whole, by its stored sum.  Only leaves that stay in doubt compare their
points, with the entries left to them.

All arithmetic is on integers: the result depends neither on partitions nor on the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.integer_vectors import cells, is_usable, moved, scaled, squared_distances, sums_of
from clickweave.llm.words import extended, ranges
from clickweave.session import store

#: Points in a leaf, about.
LEAF = 64

_TREE = "position int, points binary, lows binary, highs binary, sums binary"


@dataclass
class Tree:
    """A balanced tree over integer points.

    Node ``i`` of level ``l`` holds the points ``i * n >> l`` to ``(i + 1) * n >> l``.
    ``lows``, ``highs`` and ``sums`` have a row for each node, level by level.
    """

    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @property
    def depth(self) -> int:
        return (len(self.lows) + 1).bit_length() - 2

    def bounds(self, level: int) -> np.ndarray:
        """Where the nodes of a level begin, and the end."""
        return np.arange((1 << level) + 1) * len(self.points) >> level


def grow(points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
    """A tree whose leaves hold at most about ``leaf`` points, and the order of the points in it."""
    order, lows, highs, sums = np.arange(len(points)), [], [], []
    depth = max(0, (len(points) // leaf).bit_length() - 1)
    for level in range(depth + 1):
        starts = np.arange(1 << level) * len(points) >> level
        lows.append(np.minimum.reduceat(points, starts))
        highs.append(np.maximum.reduceat(points, starts))
        sums.append(np.add.reduceat(points, starts))
        if level < depth:  # sort each node by its widest dimension; its halves are the children
            node = np.repeat(np.arange(1 << level), np.diff([*starts, len(points)]))
            widest = (highs[-1] - lows[-1]).argmax(axis=1)
            sequence = np.lexsort((points[np.arange(len(points)), widest[node]], node))
            points, order = points[sequence], order[sequence]
    return Tree(points, np.concatenate(lows), np.concatenate(highs), np.concatenate(sums)), order


def assign(parts: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the lower number, and each entry's sum and number of points."""
    tree, numbers = grow(entries, 1)
    codes = np.empty(len(parts.points), np.int64)
    sums = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs of nodes still to be told apart
    for step in range(1, max(parts.depth, tree.depth) + 1):
        if step <= parts.depth:
            node, other = np.repeat(2 * node, 2) + np.tile([0, 1], len(node)), np.repeat(other, 2)
        if step <= tree.depth:
            node, other = np.repeat(node, 2), np.repeat(2 * other, 2) + np.tile([0, 1], len(other))
        order = np.argsort(node, kind="stable")
        node, other = node[order], other[order]
        level, entry_level = min(step, parts.depth), min(step, tree.depth)
        a, b = node + (1 << level) - 1, other + (1 << entry_level) - 1
        above, below = parts.highs[a] - tree.lows[b], tree.highs[b] - parts.lows[a]
        near = np.maximum(0, np.maximum(-above, -below))
        far = np.maximum(above, below)
        nearest, farthest = (near * near).sum(axis=1), (far * far).sum(axis=1)
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        most = np.repeat(np.minimum.reduceat(farthest, heads), np.diff([*heads, len(node)]))
        left = nearest <= most
        node, other = node[left], other[left]

        # Nodes with a single entry left need no further look.
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        width = np.diff(tree.bounds(entry_level))[other]
        alone = (np.diff([*heads, len(node)]) == 1) & (width[heads] == 1)
        whole, entry = node[heads[alone]], numbers[tree.bounds(entry_level)[other[heads[alone]]]]
        bounds = parts.bounds(level)
        sizes = bounds[whole + 1] - bounds[whole]
        codes[ranges(bounds[whole], bounds[whole + 1])] = np.repeat(entry, sizes)
        np.add.at(sums, entry, np.column_stack([parts.sums[whole + (1 << level) - 1], sizes]))
        rest = np.repeat(~alone, np.diff([*heads, len(node)]))
        node, other = node[rest], other[rest]
        if not len(node):
            return codes, sums

    bounds, entry_bounds = parts.bounds(parts.depth), tree.bounds(tree.depth)
    heads = np.flatnonzero(np.diff(node, prepend=-1))
    for a, b in zip(heads, [*heads[1:], len(node)]):
        points = slice(bounds[node[a]], bounds[node[a] + 1])
        choice = np.sort(numbers[ranges(entry_bounds[other[a:b]], entry_bounds[other[a:b] + 1])])
        codes[points] = choice[squared_distances(parts.points[points], entries[choice]).argmin(axis=1)]
    doubt = ranges(bounds[node[heads]], bounds[node[heads] + 1])
    np.add.at(sums, codes[doubt], np.column_stack([parts.points[doubt], np.ones(len(doubt), np.int64)]))
    return codes, sums


def _same_length(vectors: DataFrame, vector_col: str, length: int) -> DataFrame:
    return vectors.where(is_usable(vector_col) & (F.size(vector_col) == length))


def fit(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> np.ndarray:
    """Codebooks for :func:`encode`: integers by part, entry and component.

    Components count as floor(``scale`` * x).  The entries start as the parts of the
    ``entries`` vectors with the smallest ids; in each round they move to the floored
    means of the parts nearest to them, and unused ones stay.  Fewer vectors give fewer
    entries, none give an array without parts.  Equal ids are ordered by their vectors.
    """
    usable = vectors.where(is_usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    first = usable.orderBy("id", "v").limit(entries).collect()
    length = len(first[0].v) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = [r.v for r in first if len(r.v) == length]
    if not start:
        return np.zeros((0, 0, 0), np.int64)
    books = scaled(pa.array(start, pa.list_(pa.float64())), scale).reshape(len(start), parts, -1).swapaxes(0, 1)
    size = books.shape[2]

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = scaled(batch.column("v"), scale).reshape(len(batch), parts, size)
            grown = [grow(np.ascontiguousarray(values[:, k]), LEAF)[0] for k in range(parts)]
            yield pa.RecordBatch.from_pydict(
                {
                    "position": pa.array(range(parts), pa.int32()),
                    "points": [t.points.astype(np.int32).tobytes() for t in grown],
                    "lows": [t.lows.astype(np.int32).tobytes() for t in grown],
                    "highs": [t.highs.astype(np.int32).tobytes() for t in grown],
                    "sums": [t.sums.tobytes() for t in grown],
                }
            )

    stored = store(_same_length(usable, "v", length).select("v").mapInArrow(trees, _TREE), "part-trees")
    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], size + 1), np.int64)
            for batch in (b.slice(i, 1) for b in batches for i in range(len(b))):
                (row,) = batch.to_pylist()
                points, lows, highs = (
                    np.frombuffer(row[c], np.int32).reshape(-1, size).astype(np.int64) for c in ("points", "lows", "highs")
                )
                tree = Tree(points, lows, highs, np.frombuffer(row["sums"], np.int64).reshape(-1, size))
                total[row["position"]] += assign(tree, books[row["position"]])[1]
            yield cells(total)

        sums = sums_of(stored.mapInArrow(add, "cell long, value long"), (*books.shape[:2], size + 1))
        books = moved(books, sums)
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """Add ``code``, two hexadecimal digits for each part's entry, and ``error``, the squared distance to the entries.

    Rows are dropped if their vector is null, holds a null or non-finite component,
    or is not as long as the codebooks' entries together.  Existing columns with
    these names are replaced; repeated rows and ids are encoded each on their own.
    """
    parts, _, size = books.shape
    usable = _same_length(vectors.drop("code", "error"), vector_col, parts * size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            values = scaled(batch.column(vector_col), scale).reshape(len(batch), parts, size)
            for k in range(parts if len(batch) else 0):
                tree, order = grow(np.ascontiguousarray(values[:, k]), LEAF)
                found, _ = assign(tree, books[k])
                codes[order, k] = found
                apart = tree.points - books[k][found]
                error[order] += (apart * apart).sum(axis=1)
            text = codes.tobytes().hex()
            code = pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(error)], names=[*batch.schema.names, "code", "error"])

    return usable.mapInArrow(run, extended(usable.schema, "code string, error long"))


def decode(codes: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """Add ``decoded``, the vector that each ``code`` stands for; null for a null code."""
    codes = codes.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if c is None else np.frombuffer(bytes.fromhex(c), np.uint8) for c in batch.column("code").to_pylist()]
            # The middle of the step that the floor took away.
            found = [None if r is None else (books[np.arange(len(r)), r].ravel() + 0.5) / scale for r in rows]
            column = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "decoded"])

    return codes.mapInArrow(run, extended(codes.schema, "decoded array<double>"))
