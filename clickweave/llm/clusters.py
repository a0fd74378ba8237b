"""Groups of linked rows: comparison block by block within a key, and connected components.

Rows that may match share a key.  Within a key every row has to be compared
with every other, but no pair ever becomes a row: a task compares two blocks
of at most ``BLOCK`` rows as matrices and returns, for each row, one row that
it is connected with.  Larger groups are dealt over as many tasks as they have
pairs of blocks.  Where only the groups matter, a row that has been reached is
not compared again, so a block of copies takes one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.llm.words import return_memory
from clickweave.session import store

#: Rows of a group that a task compares with as many others.
BLOCK = 1024

#: Reached rows that are compared with the others at once.
STEP = 32

#: Which of the second rows are linked with one of the first.
Linked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def in_blocks(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add ``x`` and ``y``: the pairs of blocks in which a row takes part, and ``side``, its own block.

    Groups of up to ``BLOCK`` rows have the one pair (0, 0).
    """
    large = (
        rows.groupBy(key).agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
        .select(key, F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64(F.lit(7), id_col), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"x": F.least("side", "other"), "y": F.greatest("side", "other")}).drop("other", "blocks")


def compare(
    rows: DataFrame, key: str, id_col: str, link: Callable[[pa.Table], np.ndarray], schema: str = "a long, b long, links long"
) -> DataFrame:
    """Compare the rows of every pair of blocks made by :func:`in_blocks`.

    ``link`` gets the rows of a pair and returns a symmetric boolean matrix.
    Returns for each row that has a link: its id ``a``, ``b``, the smallest id
    it is connected with here, and ``links``, the rows it is linked with directly.
    """

    def find(group: pa.Table) -> tuple[np.ndarray, ...]:
        linked = link(group)
        np.fill_diagonal(linked, False)
        if group["x"][0] != group["y"][0]:  # rows of one block meet in that block's own pair
            side = group["side"].to_numpy()
            linked &= side[:, None] != side[None, :]
        return _connected(group[id_col].to_numpy(), linked)

    return _in_each_pair(rows, key, find, schema)


def connect(rows: DataFrame, key: str, id_col: str, prepare: Callable[[pa.Table], Linked]) -> DataFrame:
    """Connect the rows of every pair of blocks made by :func:`in_blocks`, without counting their links.

    ``prepare`` gets the rows of a pair and returns a function of row numbers
    (``some``, ``others``): which of ``others`` are linked with one of ``some``.
    Returns each row's id ``a`` and a smaller one ``b`` that it is connected with.
    """

    def find(group: pa.Table) -> tuple[np.ndarray, ...]:
        return _reached(group[id_col].to_numpy(), prepare(group))

    return _in_each_pair(rows, key, find, "a long, b long")


def _in_each_pair(
    rows: DataFrame, key: str, find: Callable[[pa.Table], tuple[np.ndarray, ...]], schema: str
) -> DataFrame:
    names = StructType.fromDDL(schema).names

    def gathered(out: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, ...]] = []
        held = 0
        for group in _groups(batches, [key, "x", "y"]):
            if len(group) < 2:
                continue
            found = find(group)
            if len(found[0]):
                out.append(found)
                held += len(found[0])
            if held > 50_000:
                yield gathered(out)
                out, held = [], 0
        yield gathered(out)
        return_memory()

    ready = rows.repartition(key, "x", "y").sortWithinPartitions(key, "x", "y")
    return ready.mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The tables of rows with equal keys, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(len(batch), bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        first, final = (tuple(c[i] for c in columns) for i in (0, -1))
        cuts = [0, *np.flatnonzero(new).tolist(), len(batch)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if held and (k or first != last):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = final
    if held:
        yield pa.Table.from_batches(held)


def _connected(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each linked row's id, the smallest id it is connected with, and its number of links."""
    links = linked.sum(axis=1)
    root = ids.copy()
    left = links > 0
    rows = np.flatnonzero(left)
    while len(rows):
        reached = np.zeros(len(ids), bool)
        edge = rows[:1]
        reached[edge] = True
        while len(edge):
            fresh = linked[edge].any(axis=0) & ~reached
            edge = np.flatnonzero(fresh)
            reached |= fresh
        root[reached] = ids[reached].min()
        left &= ~reached
        rows = np.flatnonzero(left)
    own = links > 0
    return ids[own], root[own], links[own]


def _reached(ids: np.ndarray, linked: Linked) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the rows that are connected with a smaller one, and the smallest such id."""
    root = ids.copy()
    rest = np.arange(len(ids))
    while len(rest) > 1:
        group, at, rest = rest[:1], 0, rest[1:]
        while at < len(group) and len(rest):
            some = group[at : at + STEP]
            at += len(some)
            hit = linked(some, rest)
            group, rest = np.concatenate([group, rest[hit]]), rest[~hit]
        root[group] = ids[group].min()
    larger = root != ids
    return ids[larger], root[larger]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (``a``, ``b``): (``node``, ``component``), its smallest node.

    Nodes without an edge to another one, and smallest nodes themselves, are
    not returned.  Every round points nodes at the smallest neighbour of their
    neighbours, first the larger ones, then the smaller ones, until each
    component is a star; paths shrink by half or more in a round.
    """
    stars = store(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = store(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
