"""Words and token ids of slices of larger columns."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import encoding
from clickweave.llm.token_counts import Counter
from clickweave.llm.words import by_size, words_of

ODD = ["", None, "  a  b\n\n c ", "x   y \x1c z!\x1c q", "\x01 a b", "it's <|endoftext|> o'clock", "<|ENDOFTEXT|> x", "\n", "a ", "İΣΑΣ ́b"]
ODD += ["see \xa0hello", "\xa0hello", "see \u2003hello", "\u3000hello \u3000 x", "\xa0 \xa0a\xa0b", "▁ 文", "a ▁ b▁ c▁▁ d", "▁", " ▁"]


def test_words_of_slices(texts):
    batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in texts], pa.string())})
    for part in by_size([batch], "text", 500):
        for lower in (False, True):
            words = words_of(part["text"], lower)
            for i, text in enumerate(part["text"].to_pylist()):
                raw = (text or "").encode()
                own = slice(words.offsets[i], words.offsets[i + 1])
                got = [words.data[a:b].tobytes() for a, b in zip(words.starts[own], words.ends[own])]
                assert got == (raw.lower() if lower else raw).split()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"])
def test_ids_match_the_library(texts, name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    monkeypatch.setattr(encoding, "CHUNK", 2000)
    monkeypatch.setattr(encoding.chunks, "__defaults__", (2000, 8))
    column = pa.array([t for _, t in texts] + ODD, pa.string()).slice(3)
    if name.endswith(".model"):
        counter = Counter(path)
        want = [len(counter.model.encode(t or "")) for t in column.to_pylist()]
        assert counter(column).tolist() == want
        assert [counter.long(t or "", 40, 3) for t in column.to_pylist()] == want
        return
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        encoder = (encoding.word_level if name.startswith("word") else encoding.byte_level)(path)
        reference = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    else:
        encoder = encoding.ranked(path)[0]
        reference = lambda text: np.frombuffer(encoder.whole(text), np.uint32).tolist()
    ids, ends = encoder(column)
    for text, a, b in zip(column.to_pylist(), ends, ends[1:]):
        assert ids[a:b].tolist() == reference(text or "")
