"""Token files and byte-level BPE: exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import ans, byte_bpe
from clickweave.llm.encoding import byte_level


def test_frames_round_trip():
    rng = np.random.default_rng(1)
    for count in (1, 2, 64, 65, 5000, 70_000, 200_000):
        ids = np.minimum(rng.zipf(1.2, count) - 1, 50_256).astype(np.uint32)
        frame = ans.encode_frame(ids)
        assert (ans.decode_frame(frame, count) == ids).all()
    frame["payload"] = b"\1\2\3\4" * (len(frame["payload"]) // 4)
    with pytest.raises(ValueError):
        ans.decode_frame(frame, count)


@pytest.mark.parametrize("frame", [1_000_000, 300])
def test_files_hold_documents_in_order(spark, texts, scratch, monkeypatch, frame):
    from tokenizers import Tokenizer

    monkeypatch.setattr(ans, "FRAME", frame)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(texts[::-1], "doc_id long, text string")
    ans.write_tokens(docs, f"{scratch}/tokens", path, end_id=0, partitions=3)
    got = {r.doc_id: r for r in ans.read_tokens(spark, f"{scratch}/tokens").collect()}
    at = 0
    for doc, text in sorted(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[doc].start == at
        assert np.frombuffer(got[doc].tokens, "<u4").tolist() == want
        at += len(want)


def test_words_are_encoded_once_whatever_follows_them():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), byte_level.__wrapped__(path)

    def matches(texts):
        ids, ends = encoder(pa.array(texts))
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want

    marks = [a + b for a in ".,;:!?#$%&" for b in ".,;:!?#$%&"]
    assert matches([f"some words{m}" for m in marks])
    assert len(encoder.known) == len(marks) + 2
    # Made-up texts of characters that decide where a token may end.
    rng = random.Random(3)
    odd = [*"aZß中ñ'’\"-_[`{~@09²٣ \t\n\r\0\x1c\x85\xa0\u3000\u0301ʰ🙂", "'s", "'ll", "don't", "  ", "\U0001e4d0"]
    assert matches(["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(5000)])


def test_decoding_gives_the_text_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()}
    assert got == {i: (t or "").encode() for i, t in texts}


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ans.write_tokens(none, f"{scratch}/none", path, end_id=0, partitions=1)
    assert ans.read_tokens(spark, f"{scratch}/none").count() == 0
