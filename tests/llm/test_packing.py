"""Packing: every token lies in one piece, sequences are gapless, and nothing is padded."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from clickweave.llm.packing import pack


@pytest.mark.parametrize("size", [64, 4096])
def test_pieces_hold_all_tokens(spark, texts, size):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    rows = pack(docs, path, end_id=2, size=size).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32
        assert r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id].append((r.start, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in want.items():
        at = 0
        for start, part in sorted(got[doc]):
            assert start == at and part == ids[at : at + len(part)]
            at += len(part)
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size and at & (at - 1) == 0


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path, end_id=2).count() == 0
