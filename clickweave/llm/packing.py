"""Packing of tokenised documents into fixed-length training sequences.

Each partition keeps a fixed number of open sequences.  A document goes whole
into the one it fits best; if it fits none, the fullest is filled up with its
beginning and leaves.  What is still open in the end is merged within the
partition, and then across partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.encoding import word_level
from clickweave.llm.words import by_size
from clickweave.session import store

#: Open sequences in each partition, and partitions whose leftovers are merged together.
OPEN, MERGED = 32, 1024

_PIECE = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, ids binary, leftover int"
)


class _Packer:
    """Places documents into sequences of ``size`` tokens; a piece is (document, start, ids, tokens)."""

    def __init__(self, size: int, first_id: int) -> None:
        self.size, self.next_id = size, first_id
        self.windows: list[list] = []  # [free tokens, pieces]
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple], leftover: int | None = None) -> None:
        at = 0
        for doc, start, ids, tokens in pieces:
            self.rows.append((doc, start, ids, tokens, self.next_id, at, leftover))
            at += len(ids)
        self.next_id += 1

    def add(self, doc, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        while total - at >= self.size:
            self.close([(doc, at, ids[at : at + self.size], total)])
            at += self.size
        while at < total:
            rest = total - at
            window = min((w for w in self.windows if w[0] >= rest), key=lambda w: w[0], default=None)
            if window is None and len(self.windows) < OPEN:
                window = [self.size, []]
                self.windows.append(window)
            if window is None:
                window = min(self.windows, key=lambda w: w[0])
            taken = min(rest, window[0])
            window[1].append((doc, at, ids[at : at + taken], total))
            window[0] -= taken
            at += taken
            if not window[0]:
                self.close(window[1])
                # Not remove(): that would compare the arrays inside.
                self.windows = [w for w in self.windows if w is not window]

    def merge(self, pieces: list[tuple]) -> list[tuple]:
        """Fill sequences with the pieces one after another; returns those of the last, unfilled one."""
        held, free = [], self.size
        for doc, start, ids, tokens in pieces:
            while len(ids):
                taken = min(free, len(ids))
                held.append((doc, start, ids[:taken], tokens))
                start, ids, free = start + taken, ids[taken:], free - taken
                if not free:
                    self.close(held)
                    held, free = [], self.size
        return held

    def take(self, doc_type: pa.DataType, keep_ids: bool, names: list[str]) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        raw = [r[2].tobytes() for r in rows]
        columns = [
            pa.array([r[0] for r in rows], doc_type),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([len(r[2]) for r in rows], pa.int64()),
            pa.array([zlib.crc32(x) for x in raw], pa.int64()),
            pa.array([r[3] for r in rows], pa.int64()),
            pa.array([r[4] for r in rows], pa.int64()),
            pa.array([r[5] for r in rows], pa.int64()),
            pa.array([x if keep_ids or r[6] is not None else None for r, x in zip(rows, raw)], pa.binary()),
            pa.array([r[6] for r in rows], pa.int32()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and pack all tokens.

    ``size`` is a power of two.  Returns a row for each piece: ``id_col``, ``start``
    (its document's tokens before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (where it begins in its sequence) and ``ids``,
    little-endian 32-bit integers, or null without ``keep_ids``.

    Every sequence is full, except that the last tokens of each ``MERGED``
    partitions fill sequences whose lengths are smaller powers of two; so
    nothing is padded.  Null and empty texts are documents of the end token
    alone.  Repeated ids are packed as separate documents.
    """
    doc_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {doc_type}, {_PIECE}"
    names = [id_col, *(c.split()[0] for c in _PIECE.split(", "))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_level(tokenizer), TaskContext.get().partitionId()
        packer, kind = _Packer(size, part << 36), pa.int64()
        stop = np.array([end_id], np.uint32)
        for batch in by_size(batches, text_col):
            kind = batch.column(id_col).type
            ids, ends = encode(batch.column(text_col))
            for doc, a, b in zip(batch.column(id_col).to_pylist(), ends, ends[1:]):
                packer.add(doc, np.concatenate([ids[a:b], stop]))
            yield packer.take(kind, keep_ids, names)
        encode.forget()
        open_windows = sorted(packer.windows, key=lambda w: w[0])
        held = packer.merge([piece for w in open_windows for piece in w[1]])
        packer.close(held, leftover=part // MERGED)
        yield packer.take(kind, keep_ids, names)

    def merge(key, table):
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        packer = _Packer(size, (1 << 62) + (key[0].as_py() << 36))
        columns = [table[c].to_pylist() for c in (id_col, "start", "ids", "doc_tokens")]
        rest = packer.merge([(d, s, np.frombuffer(i, np.uint32), n) for d, s, i, n in zip(*columns)])
        while rest:  # sequences of smaller powers of two
            total = sum(len(p[2]) for p in rest)
            packer.size = 1 << (total.bit_length() - 1)
            done = packer.next_id
            rest = packer.merge(rest)
            assert packer.next_id > done
        return pa.Table.from_batches([packer.take(table[id_col].type, keep_ids, names)])

    placed = store(docs.select(id_col, text_col).mapInArrow(place, schema), "packed")
    merged = placed.where("leftover is not null").groupBy("leftover").applyInArrow(merge, schema)
    return placed.where("leftover is null").unionByName(merged).drop("leftover")
