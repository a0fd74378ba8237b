"""Near-duplicate documents by their word shingles: SetSketch registers, then exact comparison.

1. Every document becomes a sketch: for each of ``REGISTERS`` hash functions the
   smallest value over its shingles, rounded to an exponent.  Documents with
   equal shingle sets are one node from here on.
2. Sketches are banded.  Documents that share a band are compared by the
   likelihood of their registers; those that may reach the threshold, with five
   standard errors to spare, form families.
3. Within a family the full shingle sets are intersected, which alone decides
   about a link, and the links' components are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.clusters import Linked, components, connect, in_blocks
from clickweave.llm.words import by_size, mix, ranges, runs, words_of
from clickweave.session import store

#: Registers of a sketch, and how often two sets just similar enough may share no band of them.
REGISTERS, MISSED = 192, 3e-7

#: Base of the registers' exponents.
BASE = 1.1

_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(12).integers(0, 1 << 32, REGISTERS, np.uint32)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin.

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    words = words_of(texts, lower=True)
    first, counts = words.offsets[:-1], np.diff(words.offsets)
    total, kept = runs(words.hashes, words.offsets, size)
    short = (counts > 0) & (counts < size)
    first, length = first[short], counts[short]
    whole = np.zeros(len(first), np.uint64)
    for j in range(size):
        step = words.hashes[np.minimum(first + j, len(total) - 1)] if len(first) else whole
        whole = whole * np.uint64(0x9FB21C651E98DF25) + np.where(j < length, step, np.uint64(j + 1))
    total[first], kept[first] = mix(whole), True
    total = total[kept]
    ends = np.cumsum(np.where(short, 1, np.maximum(0, counts - size + 1)))
    new = np.ones(len(total), bool)
    for a, b in zip([0, *ends.tolist()], ends.tolist()):
        total[a:b].sort()  # much faster than one sort by text and value
    new[1:] = total[1:] != total[:-1]
    new[ends[ends < len(total)]] = True
    return total[new], np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])]


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sketch of each set that isn't empty: a byte for each register.

    The least of n uniform values is turned into that of n exponential ones,
    so registers of united sets are the larger ones of both.
    """
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[filled]
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(filled), REGISTERS), np.uint32)
    # Whole sets at a time, so that a pass stays within the processor's cache.
    cuts = [0, *(np.flatnonzero(np.diff(starts // 50_000)) + 1).tolist(), len(filled)]
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        begin, end = starts[a], starts[b] if b < len(starts) else len(hashes)
        part, at = low[begin:end], starts[a:b] - begin
        for k in range(REGISTERS):
            least[a:b, k] = np.minimum.reduceat(part * _FACTORS[k] + _SHIFTS[k], at)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def banding(similarity: float) -> tuple[int, int]:
    """Registers in a band, as many as ``MISSED`` allows at this similarity, and the number of bands."""

    def bands(rows: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-min(similarity, 1 - 1e-9) ** rows))

    if similarity <= 0 or bands(1) > REGISTERS:
        raise ValueError(f"sketches of {REGISTERS} registers can't find sets of similarity {similarity}")
    rows = 1
    while (rows + 1) * bands(rows + 1) <= REGISTERS:
        rows += 1
    return rows, bands(rows)


def may_reach(
    some: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray], similarity: float
) -> np.ndarray:
    """Which pairs of (sketches, sizes) have a maximum-likelihood similarity of at least ``similarity``.

    The likelihood of the registers has one peak, so it suffices to see whether it
    still rises at ``similarity``.  Sets whose sizes alone rule it out are left out.
    """
    own, size = some[0][:, None], some[1][:, None]
    shrink = (BASE - 1) / BASE
    more = (own > others[0]).sum(axis=2, dtype=np.int32)
    less = (own < others[0]).sum(axis=2, dtype=np.int32)
    u = size / (size + others[1])
    v = 1 - u
    fits = np.minimum(u, v) >= similarity * np.maximum(u, v)
    left, right = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    p, q = (-np.log1p(-x * shrink) / np.log(BASE) for x in (left, right))
    dp, dq = (shrink / np.log(BASE) / (1 - x * shrink) for x in (left, right))
    slope = (REGISTERS - more - less) * (v * dp + u * dq) / (1 - p - q) - more * v * dp / p - less * u * dq / q
    return fits & (slope >= 0)


def _by_sets(table: pa.Table, per_union: int) -> Linked:
    """Links by 100 * intersection >= per_union * union of full shingle sets."""
    raw = table["hashes"].to_pylist()
    sizes = np.array([len(x) // 8 for x in raw])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    values, column = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)
    held = np.zeros(len(values), bool)

    def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), bool)
        for row in some:
            sides = sizes[row], sizes[others]
            near = np.flatnonzero(~hit & (100 * np.minimum(*sides) >= per_union * np.maximum(*sides)))
            if not len(near):
                continue
            rest = others[near]
            held[column[starts[row] : ends[row]]] = True
            both = held[column[ranges(starts[rest], ends[rest])]]
            both = np.add.reduceat(both, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            held[column[starts[row] : ends[row]]] = False
            hit[near] = 100 * both >= per_union * (sizes[row] + sizes[rest] - both)
        return hit

    return linked


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, per_union: int = 85
) -> DataFrame:
    """Find groups of documents linked by similar sets of ``size``-word shingles.

    Words are separated by ASCII white space, and A-Z count as a-z.  Two
    documents are linked if 100 * intersection >= ``per_union`` * union of their
    sets.  Returns for each document ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to) and ``kept``, true for that one document.

    Null texts and texts without words have no shingles and are linked with
    nothing.  Ids must be integers.  A repeated row gets the same values each
    time; of different texts with one id, each is judged by itself.  An empty
    table gives an empty one.
    """
    return _judged(docs, id_col, text_col, size, per_union).select(
        F.col("doc").alias(id_col), "n_shingles", F.col("head.doc").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, per_union: int = 85
) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, one for each id and text.

    Different texts with one id are kept or dropped each by itself.
    """
    texts = _judged(docs, id_col, text_col, size, per_union).groupBy("doc", "version")
    texts = texts.agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    changed = store(texts.where("n > 1 or not kept"), "changed")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"))
    # Most ids have one text that stays; only the others' texts are sorted out one by one.
    same = rows.join(changed.select("doc"), "doc", "left_anti")
    rest = rows.join(changed.select("doc"), "doc", "left_semi")
    rest = rest.join(changed.where("not kept"), ["doc", "version"], "left_anti").dropDuplicates(["doc", "version"])
    return same.select("row.*").unionByName(rest.select("row.*"))


def _judged(docs: DataFrame, id_col: str, text_col: str, size: int, per_union: int) -> DataFrame:
    """``doc``, ``version`` (a hash of the text), ``n_shingles``, ``head`` (the text kept of its group) and ``kept`` of each row."""
    kind = "doc long, version long, n_shingles long, print binary, registers binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            hashes, offsets = shingles(batch.column("text"), size)
            counts = np.diff(offsets)
            filled = counts > 0
            sketches = iter(registers(hashes, offsets))
            # Sums over the set are the same for equal sets, and 128 bits of them for no others.
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mix(hashes + np.uint64(99)))]
            sums = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], axis=1)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc"),
                    "version": batch.column("version"),
                    "n_shingles": pa.array(counts, pa.int64()),
                    "print": pa.array([s.tobytes() if f else None for s, f in zip(sums, filled)], pa.binary()),
                    "registers": pa.array([next(sketches).tobytes() if f else None for f in filled], pa.binary()),
                }
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    texts = texts.where("doc is not null").withColumn("version", F.xxhash64("text"))
    sketched = store(texts.mapInArrow(sketch, kind), "sketches")
    nodes = store(_nodes(sketched), "nodes")
    families = _families(nodes, per_union / 100)

    # Full sets of the families' members only, each from one text.
    members = store(families.join(nodes.select("node", "doc", "version"), "node"), "families")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            hashes, offsets = shingles(batch.column("text"), size)
            raw = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("node"), raw], names=["family", "node", "hashes"])

    # The ids alone are the smaller list to look texts up in, so that fewer texts move.
    full = texts.join(members.select("doc"), "doc", "left_semi")
    full = full.join(members, ["doc", "version"]).dropDuplicates(["doc", "version"])
    full = full.mapInArrow(sets, "family long, node long, hashes binary")
    links = connect(in_blocks(full, "family", "node"), "family", "node", lambda t: _by_sets(t, per_union))

    grouped = nodes.select("node", "print", "doc", "version").join(components(links), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    heads = grouped.groupBy("component").agg(F.min(F.struct("doc", "version")).alias("head"))
    heads = grouped.join(heads, "component").select("print", "head")
    own = F.struct("doc", "version")
    out = sketched.drop("registers").join(heads, "print", "left").withColumn("head", F.coalesce("head", own))
    return out.select("doc", "version", "n_shingles", "head", (own == F.col("head")).alias("kept"))


def _nodes(sketched: DataFrame) -> DataFrame:
    """One row for each distinct shingle set, numbered, with the first text that has it.

    The numbers hold only once the rows are stored.
    """
    found = sketched.where("print is not null").groupBy("print").agg(
        F.min(F.struct("doc", "version")).alias("head"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"),
    )
    return found.select("print", "head.*", "n_shingles", "registers", F.monotonically_increasing_id().alias("node"))


def _families(nodes: DataFrame, similarity: float) -> DataFrame:
    """(``node``, ``family``) for nodes whose sketches may be similar enough to another's."""
    distinct = nodes.select("node", "n_shingles", "registers")
    size, bands = banding(similarity)
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * size + 1, F.lit(size))),
    )
    banded = distinct.select("node", F.explode(pieces).alias("band"))
    # Near copies share many bands; bands with the same nodes are compared once.
    same = [F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"nodes{seed}") for seed in (1, 2)]
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), *same).where("n > 1")
    shared = shared.groupBy("n", "nodes1", "nodes2").agg(F.min("band").alias("band")).select("band")
    rows = banded.join(shared, "band").join(distinct, "node")
    spared = similarity - 5 * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def near(table: pa.Table) -> Linked:
        sketches = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sizes = table["n_shingles"].to_numpy().astype(float)
        return lambda a, b: may_reach((sketches[a], sizes[a]), (sketches[b], sizes[b]), spared).any(axis=0)

    pairs = connect(in_blocks(rows, "band", "node"), "band", "node", near)
    found = components(pairs)
    roots = found.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct()
    return found.select("node", F.col("component").alias("family")).unionByName(roots)
