"""Token counts of whole texts under a sentence-piece model.

Long texts are encoded in overlapping chunks with the offsets of their tokens.
Two neighbouring chunks are spliced where both start a token at the same blank
after other text: no piece of the model spans such a place, so the tokens
before it don't depend on what follows, nor the tokens after it on what came
before.  If an overlap holds no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickweave.llm.encoding import AS_IT_IS, MARK, ColumnEncoder, packed
from clickweave.llm.words import by_size, extended, plain_strings

#: Characters from which a text counts as long, and how far chunks overlap at first.
CHUNK, OVERLAP = 1 << 16, 128


class Counter:
    """Counts tokens of string columns with the model at ``path``."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = (self.model.id_to_piece(i) for i in range(size))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this model spans a blank after other text")
        # The model writes blanks as this character, so it joins them to one in the text.
        self.column = ColumnEncoder(self._cut, self._encode, self._whole, AS_IT_IS + "|▁")
        self.column.chunked = lambda text: [text]  # long texts are spliced by offsets instead

    def _whole(self, text: str) -> bytes:
        return packed(self.model.encode(text, num_threads=1))

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Segments that start with a run of blanks; the model puts one before every text."""
        blank, none = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(blank, texts, none))
        runs = pc.match_substring(texts, "  ")
        marked = pc.replace_substring(texts, " ", MARK + " ")
        if pc.any(runs).as_py():
            every_run = pc.replace_substring_regex(texts.filter(runs), pattern="( +)", replacement=MARK + r"\1")
            marked = pc.replace_with_mask(marked, runs, every_run)
        return pc.split_pattern(marked, MARK)

    def _encode(self, segments: list[str]) -> list[bytes]:
        ids = self.model.encode([s[1:] for s in segments], num_threads=1)
        blank = packed([self.model.piece_to_id("▁")])
        return [blank if s == " " else packed(x) for s, x in zip(segments, ids)]

    def long(self, text: str, size: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Tokens of one long text, from overlapping chunks."""

        def starts(a: int, b: int) -> np.ndarray:
            """Where each token of text[a:b] begins in the text."""
            pieces = self.model.encode(text[a:b], return_type="proto", num_threads=1).pieces
            raw = np.frombuffer(text[a:b].encode() + b" ", np.uint8)
            character = np.cumsum((raw & 0xC0) != 0x80) - 1  # the offsets count bytes
            return a + character[[p.begin for p in pieces]]

        total = counted = low = 0
        split, end = size, size + overlap
        left = starts(low, end)
        while end < len(text):
            stop = max(split + size + overlap, end)
            right = starts(split, stop)
            common = np.intersect1d(left[left > split], right)
            places = (p for p in common.tolist() if text[p] == " " and text[p - 1] not in " ▁")
            splice = next(places, None)
            if splice is None:  # widen the overlap
                end += 2 * (end - split)
                left = starts(low, end)
                continue
            total += int(((left >= counted) & (left < splice)).sum())
            counted, low, left = splice, split, right
            split, end = stop - overlap, stop
        return total + int((left >= counted).sum())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        texts = plain_strings(texts)
        is_long = pc.greater(pc.utf8_length(texts), CHUNK)
        _, ends = self.column(pc.if_else(is_long, pa.scalar("", texts.type), texts))
        counts = np.diff(ends)
        for i in np.flatnonzero(is_long.to_numpy(zero_copy_only=False)):
            counts[i] = self.long(texts[int(i)].as_py())
        return counts


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The counter of a model, loaded once in each Python worker."""
    return Counter(path)


def count_tokens(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole text without begin and end marks.

    Null and empty texts have 0.  An existing ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model)
        for batch in by_size(batches, text_col):
            found = pa.array(count(batch.column(text_col)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(run, extended(docs.schema, "n_tokens long"))
