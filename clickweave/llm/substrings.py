"""Removal of passages that repeat an earlier document, found by winnowed seeds.

A passage counts as repeated when ``size`` consecutive words of a document
also stand in a document with a smaller id.  Any such window contains a seed:
the smallest hash among its runs of ``SEED`` words (winnowing), which both
documents select alike.  So

1. every block of documents names its distinct seeds; a seed that no second
   block names can't begin a match between blocks,
2. the windows around shared seeds are compared by a 128-bit hash, which keeps
   the smallest document id per window,
3. each block removes the words its repeated windows cover; overlapping windows
   join to maximal repeats on the way.

Blocks send each distinct hash once, however many of their documents hold it,
and get one bit back for it.  A passage that a third of all documents share
therefore costs no more than one that two blocks share, and no pairs of
documents are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import extended, return_memory, runs, words_of

#: Words in a seed.  Shorter seeds are fewer but meet by chance more often.
SEED = 7

#: Text bytes in a block: what one Python worker holds at a time.
BLOCK_BYTES = 4 << 20

#: Blocks for each part of the hash range.  Their hashes take less memory than their texts.
BLOCKS_PER_PART = 4

_SENT = "part int, block int, hashes binary, more binary, ids binary"
_BITS = "block int, part int, bits binary"


def _seeds(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The seed of the window that starts at each word, and whether a whole window does."""
    grams, _ = runs(hashes, offsets, SEED)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    whole = np.arange(len(hashes)) + size <= ends
    least = grams.copy()
    for j in range(1, size - SEED + 1):
        np.minimum(least[:-j], grams[j:], out=least[:-j])
    return least, whole


def _by_part(parts: int, hashes: np.ndarray) -> np.ndarray:
    """Where each part of the hash range starts in sorted hashes."""
    bounds = (np.arange(1, parts, dtype=np.float64) / parts * 2.0**64).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


class _Block:
    """One block of documents with its windows, built anew in each pass from the same rows."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, size: int) -> None:
        return_memory()  # what the block before has needed
        # Rows come out of the shuffle in any order.
        ids = table[id_col].to_numpy()
        order = np.argsort(ids, kind="stable")
        self.table = table.take(pa.array(order))
        self.ids = ids[order]
        self.size = size
        hashes, offsets, at = [], [np.zeros(1, np.int64)], 0
        column = self.texts = pa.array([], pa.large_string())
        if len(self.table):
            column = self.texts = pa.concat_arrays(self.table[text_col].cast(pa.large_string()).chunks)
        self.slices = _slices(column)
        for a, b in self.slices:
            w = words_of(column.slice(a, b - a))
            hashes.append(w.hashes)
            offsets.append(w.offsets[1:] + at)
            at += len(w.hashes)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.offsets = np.concatenate(offsets)
        self.seed, self.whole = _seeds(self.hashes, self.offsets, size)
        self.seeds = np.unique(self.seed[self.whole])

    def windows(self) -> tuple[np.ndarray, ...]:
        """Start, 128-bit hash (two columns) and document of each whole window, sorted by hash."""
        starts = np.flatnonzero(self.whole)
        first = runs(self.hashes, self.offsets, self.size)[0][starts]
        order = np.argsort(first)
        starts, first = starts[order], first[order]
        second = runs(self.hashes ^ (self.hashes >> np.uint64(17)), self.offsets, self.size)[0][starts]
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))[starts]
        return starts, first, second, doc

    def groups(self, bits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Equal windows as groups, with each group's first document and whether its seed is shared."""
        starts, first, second, doc = self.windows()
        new = np.ones(len(starts), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        heads = np.flatnonzero(new)
        least = np.minimum.reduceat(doc, heads) if len(heads) else doc
        shared = bits[np.searchsorted(self.seeds, self.seed[starts[heads]])] if len(heads) else new
        return starts, doc, np.cumsum(new) - 1, first[heads], second[heads], least, shared


def _slices(texts: pa.Array, limit: int = 2 << 20) -> list[tuple[int, int]]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _unpack(table: pa.Table, wanted: np.ndarray, parts: int) -> np.ndarray:
    """The bits sent back for a block's sorted hashes, in their order."""
    bits = np.zeros(len(wanted), bool)
    at = _by_part(parts, wanted)
    for part, packed in zip(table["part"].to_pylist(), table["bits"].to_pylist()):
        a, b = at[part], at[part + 1]
        bits[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a).astype(bool)
    return bits


def _send(block: int, parts: int, hashes, more=None, ids=None) -> pa.Table:
    at = _by_part(parts, hashes)
    cut = [k for k in range(parts) if at[k + 1] > at[k]]

    def pieces(values):
        return pa.array([None if values is None else values[at[k] : at[k + 1]].tobytes() for k in cut], pa.binary())

    return pa.table(
        {
            "part": pa.array(cut, pa.int32()),
            "block": pa.array([block] * len(cut), pa.int32()),
            "hashes": pieces(hashes),
            "more": pieces(more),
            "ids": pieces(ids),
        }
    )


def _answer(table: pa.Table) -> pa.Table:
    """One bit for each hash: does another block hold it (of windows: in an earlier document)?"""
    raw = table["hashes"].to_pylist()
    sizes = np.array([len(x) // 8 for x in raw])
    hashes = np.frombuffer(b"".join(raw), np.uint64)
    if table["ids"].null_count:
        order = np.argsort(hashes)
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        yes = np.zeros(len(hashes), bool)
        yes[order[1:]] = same
        yes[order[:-1]] |= same
    else:
        more = np.frombuffer(b"".join(table["more"].to_pylist()), np.uint64)
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        order = np.lexsort((more, hashes))
        new = np.ones(len(order), bool)
        h, m = hashes[order], more[order]
        new[1:] = (h[1:] != h[:-1]) | (m[1:] != m[:-1])
        least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
        yes = np.zeros(len(order), bool)
        yes[order] = ids[order] > least[np.cumsum(new) - 1]
    ends = np.cumsum(sizes)
    return pa.table(
        {
            "block": table["block"],
            "part": table["part"],
            "bits": pa.array([np.packbits(yes[e - n : e]).tobytes() for n, e in zip(sizes, ends)], pa.binary()),
        }
    )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by ``size`` words that an earlier document also holds.

    Returns the rows of ``docs`` with three more columns: ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by one blank.
    Windows are judged on the texts as given.  Null and empty texts have no
    words; ids must be integers, and rows without one are left out.  Repeated
    ids count as one document that removes nothing from itself.  An empty
    table gives an empty table.  Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.where(F.col(id_col).isNotNull()).drop("n_words", "n_removed", "kept_text", "block")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    parts = -(-blocks // BLOCKS_PER_PART)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int"))

    def seeds(key, table):
        return _send(key[0].as_py(), parts, _Block(table, id_col, text_col, size).seeds)

    def windows(key, table, bits):
        block = _Block(table, id_col, text_col, size)
        *_, first, second, least, shared = block.groups(_unpack(bits, block.seeds, parts))
        return _send(
            key[0].as_py(), parts, first[shared], second[shared],
            block.ids[least[shared]].astype(np.int64),
        )

    def finish(key, table, both):
        block = _Block(table, id_col, text_col, size)
        first_pass = both.filter(pc.equal(both["step"], 1))
        second_pass = both.filter(pc.equal(both["step"], 2))
        starts, doc, group, first, _, least, shared = block.groups(_unpack(first_pass, block.seeds, parts))
        earlier = np.zeros(len(first), bool)
        earlier[shared] = _unpack(second_pass, first[shared], parts)
        gone = earlier[group] | (block.ids[doc] > block.ids[least[group]]) if len(group) else group
        change = np.zeros(len(block.hashes) + 1, np.int32)
        hit = starts[gone] if len(group) else starts
        change[hit] += 1  # no two windows start at the same word
        change[hit + size] -= 1
        removed = np.cumsum(change[:-1]) > 0
        counts = np.diff(block.offsets)
        sums = np.concatenate([[0], np.cumsum(removed)])
        out = block.table.drop_columns(["block"])
        out = out.append_column("n_words", pa.array(counts, pa.int64()))
        out = out.append_column("n_removed", pa.array(sums[block.offsets[1:]] - sums[block.offsets[:-1]], pa.int64()))
        kept = [_joined(block.texts.slice(a, b - a), ~removed[block.offsets[a] : block.offsets[b]]) for a, b in block.slices]
        return out.append_column("kept_text", pa.chunked_array(kept, pa.large_string()).cast(pa.string()))

    result = extended(docs.schema, "n_words long, n_removed long, kept_text string")
    grouped = dealt.groupBy("block")
    seed_bits = (
        grouped.applyInArrow(seeds, _SENT).groupBy("part").applyInArrow(_answer, _BITS)
    )
    window_bits = (
        grouped.cogroup(seed_bits.groupBy("block")).applyInArrow(windows, _SENT)
        .groupBy("part").applyInArrow(_answer, _BITS)
    )
    both = seed_bits.withColumn("step", F.lit(1)).unionByName(window_bits.withColumn("step", F.lit(2)))
    return grouped.cogroup(both.groupBy("block")).applyInArrow(finish, result)


def _joined(texts: pa.Array, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    w = words_of(texts)
    inside = np.zeros(len(w.data) + 1, np.int8)
    inside[w.starts[keep]] = 1
    # One byte more than the word: the white space that follows becomes the blank.
    inside[w.ends[keep] + 1] -= 1
    mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    data = np.where((w.data == 32) | ((w.data >= 9) & (w.data <= 13)), 32, w.data).astype(np.uint8)[mask]
    sizes = np.concatenate([[0], np.cumsum((w.ends - w.starts + 1) * keep)])
    at = sizes[w.offsets]
    raw = data.tobytes()
    return pa.array([raw[a : max(a, b - 1)] for a, b in zip(at, at[1:])], pa.binary()).cast(pa.large_string())
