"""Compressed token files: static range asymmetric numeral systems in interleaved blocks.

A dataset is a Parquet folder with one row per frame.  A frame holds whole
documents in ascending id order and decodes on its own:

* ``table``: the frame's symbols and their frequencies, which sum to 2**18,
  shared by all of its blocks;
* ``payload``: its blocks, one after another.  A block interleaves ``LANES``
  coders, which start from the states in ``states``;
* ``checkpoints``: where each block's words begin in the payload, so that
  blocks can be decoded side by side; ``checksums``: the CRC-32 of each
  block's ids;
* ``ids`` and ``lengths``: the documents and their numbers of tokens;
* ``shard``, ``first`` and ``tokens``: the frame's place.  Shards follow each
  other in id order, ``first`` counts the tokens before it in its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.encoding import byte_level
from clickweave.llm.words import by_size

#: Bits of the frequency scale, coders in a block, and tokens each of them takes at most.
SCALE, LANES, STEPS = 18, 64, 1024

#: Tokens in a frame, unless one document alone has more.
FRAME = 1_000_000

_LOW = np.uint64(1 << 31)
_FRAME_COLUMNS = (
    "shard int, first long, tokens long, ids binary, lengths binary, table binary, "
    "steps int, states binary, checkpoints binary, checksums binary, payload binary"
)


def _frequencies(symbols: np.ndarray) -> np.ndarray:
    """Frequencies of the present symbols, at least 1 each, that sum to 2**SCALE."""
    counts = np.bincount(symbols)
    present = counts > 0
    total = 1 << SCALE
    scaled = np.where(present, np.maximum(1, counts * ((total - present.sum()) / counts.sum())), 0)
    scaled = scaled.astype(np.int64)
    scaled[counts.argmax()] += total - scaled.sum()
    return scaled


def _blocks(count: int, steps: int) -> int:
    return -(-count // (steps * LANES))


def encode_frame(symbols: np.ndarray) -> dict[str, bytes | int]:
    """Compress token ids below 2**18 (at least one)."""
    freq = _frequencies(symbols)
    ends = np.cumsum(freq)
    steps = int(min(STEPS, -(-len(symbols) // LANES)))
    blocks = _blocks(len(symbols), steps)
    padded = np.full(blocks * steps * LANES, freq.argmax(), np.int64)
    padded[: len(symbols)] = symbols
    padded = np.ascontiguousarray(padded.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    f, c = freq.astype(np.uint64), (ends - freq).astype(np.uint64)
    state = np.full((blocks, LANES), _LOW, np.uint64)
    words = np.zeros(padded.shape, np.uint32)
    sent = np.zeros(padded.shape, bool)
    scale, word = np.uint64(SCALE), np.uint64(32)
    for t in range(steps - 1, -1, -1):
        own = f[padded[t]]
        full = state >= own << np.uint64(31 - SCALE + 32)
        sent[t], words[t] = full, state.astype(np.uint32)
        state = np.where(full, state >> word, state)
        quotient, rest = np.divmod(state, own)
        state = (quotient << scale) + rest + c[padded[t]]
    sent, words = sent.transpose(1, 0, 2), words.transpose(1, 0, 2)
    sizes = sent.reshape(blocks, -1).sum(axis=1)
    per_block = steps * LANES
    used = np.flatnonzero(freq).astype("<u4")
    sums = [zlib.crc32(symbols[i : i + per_block].astype("<u4")) for i in range(0, len(symbols), per_block)]
    return {
        "table": zlib.compress(used.tobytes() + freq[used].astype("<u4").tobytes(), 1),
        "steps": steps,
        "states": state.astype("<u8").tobytes(),
        "checkpoints": np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype("<i8").tobytes(),
        "checksums": np.array(sums, "<u4").tobytes(),
        "payload": words[sent].astype("<u4").tobytes(),
    }


def decode_frame(frame: dict, count: int) -> np.ndarray:
    """The ``count`` token ids of a frame; fails if a block doesn't match its checksum."""
    raw = np.frombuffer(zlib.decompress(frame["table"]), "<u4")
    used, freq = raw[: len(raw) // 2], raw[len(raw) // 2 :].astype(np.uint64)
    slots = np.repeat(np.arange(len(used)), freq.astype(np.int64))
    begins = np.cumsum(freq, dtype=np.uint64) - freq
    steps, blocks = frame["steps"], _blocks(count, frame["steps"])
    state = np.frombuffer(frame["states"], "<u8").reshape(blocks, LANES).astype(np.uint64)
    at = np.frombuffer(frame["checkpoints"], "<i8").copy()
    words = np.append(np.frombuffer(frame["payload"], "<u4"), np.uint32(0)).astype(np.uint64)
    out = np.empty((blocks, steps, LANES), np.uint32)
    low, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    for t in range(steps):
        place = state & low
        slot = slots[place]
        out[:, t] = used[slot]
        state = freq[slot] * (state >> scale) + place - begins[slot]
        short = state < _LOW
        nth = np.cumsum(short, axis=1)
        read = words[np.minimum(at[:, None] + nth - 1, len(words) - 1)]
        state = np.where(short, (state << np.uint64(32)) | read, state)
        at += nth[:, -1]
    ids = out.reshape(-1)[:count]
    per_block = steps * LANES
    sums = [zlib.crc32(ids[i : i + per_block].astype("<u4")) for i in range(0, count, per_block)]
    if sums != np.frombuffer(frame["checksums"], "<u4").tolist():
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, partitions: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Tokenise whole texts, end each with ``end_id`` and write them in ascending id order.

    ``path`` must not exist.  ``id_col`` holds integers; rows without one are
    left out.  Null and empty texts are written as the end token alone.
    """
    names = [c.split()[0] for c in _FRAME_COLUMNS.split(", ")]

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = byte_level(tokenizer), TaskContext.get().partitionId()
        stop, first = np.array([end_id], np.uint32), 0
        held: list[tuple[int, np.ndarray]] = []

        def frame() -> pa.RecordBatch:
            nonlocal first
            symbols = np.concatenate([x for _, x in held])
            row = {"shard": shard, "first": first, "tokens": len(symbols)}
            row["ids"] = np.array([i for i, _ in held], "<i8").tobytes()
            row["lengths"] = np.array([len(x) for _, x in held], "<i8").tobytes()
            row |= encode_frame(symbols)
            first += len(symbols)
            held.clear()
            types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
            kinds = [types[c.split()[1]] for c in _FRAME_COLUMNS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([row[n]], k) for n, k in zip(names, kinds)], names=names)

        waiting = 0
        for batch in by_size(batches, text_col):
            ids, ends = encode(batch.column(text_col))
            for doc, a, b in zip(batch.column(id_col).to_pylist(), ends, ends[1:]):
                if held and waiting + b - a >= FRAME:
                    yield frame()
                    waiting = 0
                held.append((doc, np.concatenate([ids[a:b], stop])))
                waiting += b - a + 1
        if held:
            yield frame()

    ordered = (
        docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
        .repartitionByRange(partitions, id_col).sortWithinPartitions(id_col)
    )
    ordered.mapInArrow(frames, _FRAME_COLUMNS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read token files back: (``id_col``, ``start``, ``tokens``).

    ``start`` counts the ids of all documents before this one, ``tokens`` holds
    its ids as little-endian 32-bit integers.
    """
    frames = spark.read.parquet(path)
    # One row per shard: as many as the files were written by tasks.
    shards = frames.groupBy("shard").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ids = decode_frame(frame, frame["tokens"])
                lengths = np.frombuffer(frame["lengths"], "<i8")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                tokens = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict(
                    {
                        id_col: pa.array(np.frombuffer(frame["ids"], "<i8")),
                        "start": pa.array(starts + frame["base"] + frame["first"]),
                        "tokens": pa.array(tokens, pa.binary()),
                    }
                )

    return frames.join(F.broadcast(shards), "shard").mapInArrow(
        read, f"`{id_col}` long, start long, tokens binary"
    )
