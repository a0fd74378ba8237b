"""The registered text jobs on whole tables, against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from clickweave.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    """A folder with ``documents`` and ``pages`` made from the texts; every fifth language label is missing."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 5 == 0 else "de" if "Ünd" in (t or "") else "en", "web", len(t or "")) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    pages = spark.createDataFrame([(i, f"https://example.com/{i}", t) for i, t in texts], "page_id long, url string, html string")
    pages.repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder


def library_ids(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def raw(ids):
    return np.array(ids, "<u4").tobytes()


def components(texts, per_union):
    """The smallest id of each document's group, by comparing all pairs."""
    sets = {}
    for doc, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    head = {doc: doc for doc in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= per_union * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            if head[a] != head[b]:
                head[a] = head[b] = min(head[a], head[b])
                changed = True
    return head, sets


def without_repeats(texts):
    """Each document's words and those left once windows of 13 words that began in an earlier document are gone."""
    first = {}
    words = {doc: WORD.findall(text or "") for doc, text in texts}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][k : k + 13]), doc)
    left = {}
    for doc, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < doc for j in range(k, k + 13)}
        left[doc] = [w for j, w in enumerate(own) if j not in gone]
    return words, left


def test_near_duplicates(spark, tables, texts):
    head, sets = components(texts, 85)
    got = {tuple(r)[:4] for r in queries.find_near_duplicates(spark, tables).collect()}
    assert got == {(d, len(sets[d]), head[d], head[d] == d) for d in head}
    assert len(set(head.values())) < len(head)


def test_repeated_passages(spark, tables, texts):
    words, left = without_repeats(texts)
    got = {tuple(r) for r in queries.remove_repeated_passages(spark, tables).collect()}
    digest = {d: hashlib.sha256(" ".join(w).encode()).hexdigest() for d, w in left.items()}
    assert got == {(d, len(words[d]), len(words[d]) - len(left[d]), digest[d]) for d in words}


def test_packed_pieces(spark, tables, texts):
    ids_of = library_ids("word_bpe_49k.json")
    want = {d: [*ids_of(t), 2] for d, t in texts}
    covered = defaultdict(int)
    for r in queries.pack_documents(spark, tables).collect():
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(raw(ids)) and r.doc_tokens == len(want[r.doc_id])
        covered[r.doc_id] += r.length
    assert covered == {d: len(ids) for d, ids in want.items()}


def test_token_files(spark, tables, texts):
    ids_of = library_ids("byte_bpe_50k.json")
    want, at = set(), 0
    for doc, text in sorted(texts):
        ids = [*ids_of(text), 0]
        want.add((doc, at, len(ids), zlib.crc32(raw(ids))))
        at += len(ids)
    assert {tuple(r) for r in queries.write_token_files(spark, tables).collect()} == want


def test_byte_bpe_digests(spark, tables, texts):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    from clickweave.llm.encoding import SPLIT_PATTERN

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for doc, text in texts:
        ids = coder.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode())]
        want.add((doc, len(ids), *digests))
    assert {tuple(r) for r in queries.encode_and_decode(spark, tables).collect()} == want


def test_token_counts(spark, tables, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = {d: len(model.encode(t or "")) for d, t in texts}
    want = {(d, len((t or "").encode()), counts[d], counts[d] > 4096) for d, t in texts}
    assert {tuple(r) for r in queries.count_document_tokens(spark, tables).collect()} == want
    assert any(n > 4096 for n in counts.values())


def test_languages(spark, tables, texts):
    got = {r.doc_id: r for r in queries.predict_language(spark, tables).collect()}
    assert set(got) == {d for d, _ in texts}
    for doc, text in texts:
        assert got[doc].held_out == (zlib.crc32(str(doc).encode()) % 4 == 2)
        assert 0 <= got[doc].score <= 1
        letters = any(c.isalpha() for c in text or "")
        assert got[doc].lang_pred in (("de", "en") if letters else ("und",))


def test_archives(spark, tables, texts):
    last = {}
    for page, html in sorted(texts):
        last[html or ""] = page
    want = set()
    for page, html in texts:
        payload = (html or "").encode()
        again = len(payload) >= 1000 and last[html or ""] != page
        digest = hashlib.sha1(payload).hexdigest()
        want.add((page, len(payload), digest, "revisit" if again else "response", last[html or ""] if again else None))
    assert {tuple(r) for r in queries.archive_pages(spark, tables).collect()} == want


def test_pipeline_from_end_to_end(spark, tables, texts):
    ids_of = library_ids("word_bpe_49k.json")
    lettered = [(d, t) for d, t in texts if any(c.isalpha() for c in t or "")]
    head, _ = components(lettered, 80)
    kept = [(d, t) for d, t in lettered if head[d] == d]
    words, left = without_repeats(kept)
    want = {}
    for doc, text in kept:
        if left[doc]:
            want[doc] = [*ids_of(text if left[doc] == words[doc] else " ".join(left[doc])), 2]
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, tables).collect():
        pieces[r.doc_id].append((r.start, r.ids))
    got = {d: np.frombuffer(b"".join(ids for _, ids in sorted(p)), "<u4").tolist() for d, p in pieces.items()}
    assert got == want
    assert len(want) < len(lettered) and any(left[d] != words[d] for d in want)
