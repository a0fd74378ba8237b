"""Subword encoding of whole Arrow columns, one call of the tokenizer per distinct segment.

Texts repeat the same few words, so a column is cut into segments, Arrow
dictionary-encodes the segments, and only segments not met before go through
the tokenizer library.  That is exact as long as every cut is a place that no
token can span:

* byte-level BPE: before a run of white space that follows other text.  The
  split pattern has no look-behind, and none of its alternatives continues
  from a non-space into a space, so matching restarts there on its own.  The
  same holds between a letter and a mark or digit.
* lower-casing word BPE: at ASCII white space, which the tokenizer drops.
* sentence pieces: before a run of blanks, checked against the model's pieces
  when it is loaded.

Texts longer than ``CHUNK`` characters are first cut into chunks
(:func:`chunks`), so the memory a text needs does not grow with its tokens.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.llm.words import plain_strings

#: The pre-token pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Marks cuts while Arrow splits a column.  Texts that hold it, or what may be
#: the string of a special token, are encoded by the library as they are.
MARK = "\x01"
AS_IT_IS = r"\x01|<\|"

#: Segments kept per Python worker, about 200 bytes each.
REMEMBERED = 400_000

#: Segments kept between tasks where others need the memory.
KEPT = 60_000

#: Characters in one chunk of a long text, and in the first search for its end.
CHUNK, OVERLAP = 1 << 20, 256

_BARRIER = re.compile(r"(?<=[^\s\x1c-\x1f]) ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Cut a long text into chunks that are encoded separately.

    A cut is the first blank after other text from ``size`` characters on: a
    pre-token begins there, whatever surrounds it.  The search looks at
    ``overlap`` characters first and at twice as many each time it finds none.
    """
    start = 0
    while len(text) - start > size:
        width = overlap
        while True:
            at = _BARRIER.search(text, start + size, start + size + width)
            if at or start + size + width >= len(text):
                break
            width *= 2
        if not at:
            break
        yield text[start : at.start()]
        start = at.start()
    yield text[start:]


class ColumnEncoder:
    """Encodes string columns to lists of token ids.

    ``cut`` turns a string array into lists of segments, ``encode`` turns
    distinct segments into the bytes of their little-endian 32-bit ids, and
    ``whole`` encodes a text that can't be cut by mark, as those that match
    ``as_it_is``.
    """

    def __init__(
        self,
        cut: Callable[[pa.Array], pa.Array],
        encode: Callable[[list[str]], list[bytes]],
        whole: Callable[[str], bytes],
        as_it_is: str = AS_IT_IS,
    ) -> None:
        self.cut, self.encode, self.whole, self.as_it_is = cut, encode, whole, as_it_is
        self.known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Keep only the first, most common segments after a task; the worker's next one may need the memory."""
        for known in (self.known, getattr(self.encode, "known", {})):
            common = dict(islice(known.items(), KEPT))
            known.clear()
            known.update(common)

    def _lookup(self, keys: list[str]) -> list[bytes]:
        known = self.known
        found = list(map(known.get, keys))
        missing = [i for i, v in enumerate(found) if v is None]
        if missing:
            words = [keys[i] for i in missing]
            for i, ids in zip(missing, self.encode(words)):
                found[i] = ids
            room = REMEMBERED - len(known)
            if room > 0:
                known.update((keys[i], found[i]) for i in missing[:room])
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``; null counts as empty."""
        texts = plain_strings(texts)
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        odd = pc.match_substring_regex(texts, self.as_it_is).to_numpy(zero_copy_only=False)
        if odd.any() or (len(sizes) and sizes.max() > CHUNK):
            return self._piecewise(texts, sizes, odd)
        return self._column(texts)

    def _column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments = self.cut(texts)
        coded = segments.flatten().dictionary_encode()
        each = self._lookup(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(each), np.uint32)
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        ends = np.concatenate([[0], np.cumsum(lengths)])
        indices = coded.indices.to_numpy()
        ids = (
            pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids))
            .take(pa.array(indices))
            .flatten()
            .to_numpy()
        )
        total = np.concatenate([[0], np.cumsum(lengths[indices])])
        bounds = segments.offsets.to_numpy()
        return ids, total[bounds - bounds[0]]

    def _piecewise(self, texts, sizes, odd) -> tuple[np.ndarray, np.ndarray]:
        """Long texts by chunks, texts with special strings by the library itself, the rest as a column."""
        parts: list[np.ndarray] = []
        plain = ~odd & (sizes <= CHUNK)
        ids, ends = self._column(texts.filter(pa.array(plain)))
        row = 0
        for i, simple in enumerate(plain):
            if simple:
                parts.append(ids[ends[row] : ends[row + 1]])
                row += 1
                continue
            text = texts[i].as_py()
            if odd[i]:
                parts.append(np.frombuffer(self.whole(text), np.uint32))
            else:
                own = [self._chunk(c) for c in self.chunked(text)]
                parts.append(np.concatenate(own))
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        return (np.concatenate(parts) if parts else np.zeros(0, np.uint32)), offsets

    def chunked(self, text: str) -> Iterator[str]:
        return chunks(text)

    def _chunk(self, text: str) -> np.ndarray:
        return self._column(pa.array([text], pa.large_string()))[0]


def packed(ids: list[int]) -> bytes:
    """The ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def _cut_before_spaces(texts: pa.Array) -> pa.Array:
    """Segments that start at a run of white space; most texts have only single blanks and line ends."""
    runs = pc.match_substring_regex(texts, pattern=r"[\t-\r \x{85}\p{Z}]{2}|[\t\v\f\r\x{85}]")
    marked = pc.replace_substring(texts, " ", MARK + " ")
    marked = pc.replace_substring(marked, "\n", MARK + "\n")
    if pc.any(runs).as_py():
        every_run = pc.replace_substring_regex(
            texts.filter(runs), pattern=r"([\t-\r \x{85}\p{Z}]+)", replacement=MARK + r"\1"
        )
        marked = pc.replace_with_mask(marked, runs, every_run)
    return pc.split_pattern(marked, MARK)


def _cut_after_words(texts: pa.Array) -> pa.Array:
    """Segments that start at a run of white space, or at an ASCII mark or digit that follows a letter."""
    apart = pc.replace_substring_regex(texts, pattern=r"(\pL)([!-@\[-`{-~])", replacement=rf"\1{MARK}\2")
    return _cut_before_spaces(apart)


def _cut_at_spaces(texts: pa.Array) -> pa.Array:
    """Segments between white space; a word and the marks after it, which no token spans, are two."""
    apart = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=r"([a-z])([.,;:!?])", replacement=r"\1 \2")
    return pc.ascii_split_whitespace(apart)


class _PreTokens:
    """Encodes segments with the model of a ``tokenizers`` file, one call per distinct pre-token."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]
        own = next((s for s in steps.get("pretokenizers", []) if s["type"] == "Split"), None)
        self.find = regex.compile(own["pattern"]["Regex"] if own else SPLIT_PATTERN).findall
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, words: list[str]) -> list[bytes]:
        normal = self.tokenizer.normalizer
        if normal:  # the words are in lower case already, which is all that ASCII needs
            other = [i for i, w in enumerate(words) if not w.isascii()]
            words = list(words)
            for i, w in zip(other, normal.normalize_str(MARK.join(words[i] for i in other)).split(MARK)):
                words[i] = w
        # Letters are a single pre-token.
        known, find = self.known, self.find
        cut = [(w,) if w.isalpha() else find(w) for w in words]
        new = list({p for parts in cut for p in parts}.difference(known))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list({p for parts in cut for p in parts})
        known.update(
            zip(new, (packed(e.ids) for e in self.model.encode_batch_fast(new, add_special_tokens=False)))
        )
        return [known[p[0]] if len(p) == 1 else b"".join(map(known.__getitem__, p)) for p in cut]


def _byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(path: str) -> ColumnEncoder:
    """Byte-level BPE from a ``tokenizers`` file.

    Segments go to the file's model itself, which takes half the time of a
    tokenizer call for each; their bytes are replaced by characters before.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenize, find = tokenizer.model.tokenize, regex.compile(SPLIT_PATTERN).findall
    characters = _byte_characters()

    def encode(words: list[str]) -> list[bytes]:
        # Letters are a single pre-token, also after a blank.
        cut = [(w,) if w.isalpha() or (w[1:].isalpha() and w[0] == " ") else find(w) for w in words]
        joined = MARK.join(chain.from_iterable(cut)).encode().decode("latin-1")
        parts = iter(joined.translate(characters).split(characters[ord(MARK)]))
        return [packed([t.id for part in islice(parts, len(own)) for t in tokenize(part)]) for own in cut]

    def whole(text: str) -> bytes:
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    return ColumnEncoder(_cut_after_words, encode, whole)


@lru_cache(maxsize=2)
def word_level(path: str) -> ColumnEncoder:
    """Lower-casing word BPE from a ``tokenizers`` file; white space carries no tokens."""
    encode = _PreTokens(path)
    return ColumnEncoder(_cut_at_spaces, encode, encode.whole)


@lru_cache(maxsize=2)
def ranked(path: str) -> tuple[ColumnEncoder, list[bytes]]:
    """Byte-level BPE from a rank file, and the bytes of each id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, lines)}
    coder = tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def whole(text: str) -> bytes:
        return packed(coder.encode_ordinary(text))

    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return ColumnEncoder(_cut_before_spaces, lambda words: [whole(w) for w in words], whole), table
