"""Byte-level BPE: whole texts to token ids and back.

Long texts are cut where a pre-token is certain to begin (see
:func:`clickweave.llm.encoding.chunks`) and encoded piece by piece.  Decoding
concatenates the bytes of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickweave.llm.encoding import ranked
from clickweave.llm.words import by_size, extended


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ``ids`` as little-endian 32-bit integers).

    Null counts as an empty text, which has no ids.  Repeated ids give one row each.
    """
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = ranked(ranks)
        for batch in by_size(batches, text_col):
            ids, at = encoder(batch.column(text_col))
            own = pa.array([ids[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), own], names=[id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode_ids(ids: np.ndarray, table: list[bytes]) -> bytes:
    """The raw bytes that the ids stand for."""
    return b"".join(map(table.__getitem__, ids.tolist()))


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's ``ids`` (null: none)."""
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = ranked(ranks)
        for batch in by_size(batches, "ids"):
            raw = [np.frombuffer(x or b"", np.uint32) for x in batch.column("ids").to_pylist()]
            out = pa.array([decode_ids(x, table) for x in raw], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, extended(tokens.schema, "decoded binary"))
