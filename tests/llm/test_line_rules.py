"""Quality measures against a plain version, and verdicts on made-up documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from clickweave.llm import queries
from clickweave.llm.line_rules import apply_rules

PROSE = "The river rose again in spring, and the old bridge did not hold. Nobody was on it that night."


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_plain_version(spark, texts, scratch):
    odd = ["a b a b a b", "x y z", "x y z x y z", " a b c\x85 d", "l\nl\n \n \nl\r\nl", "one two one two " * 20_000]
    rows = [*texts, *((10_000 + i, t) for i, t in enumerate(odd))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:7] for r in queries.judge_documents(spark, scratch).collect()}
    assert got == {i: plain(t) for i, t in rows}


NAVIGATION = "Home | About us | Products | News | Contact | Imprint"
STORY = " ".join(f"Boat{k} carried {k * 7} people{k} home{k}." for k in range(20))


@pytest.mark.parametrize(
    "lines, good, kept",
    [
        ([PROSE, STORY], [0, 1], True),
        ([PROSE, "All rights reserved.", NAVIGATION, "", STORY, "Not a sentence"], [0, 3, 4], True),
        ([f"Menu{k} | {NAVIGATION}" for k in range(12)] + [PROSE], [12], False),
        ([" ".join(f"word{k}***" for k in range(60)) + "."], [], False),
        ([" ".join(f"item{k}" for k in range(60))], [], False),
        ([PROSE], [0], False),
        ([PROSE] * 5, [0, 1, 2, 3, 4], False),
    ],
)
def test_bad_lines_go_and_texts_that_lose_much_are_rejected(spark, lines, good, kept):
    docs = spark.createDataFrame([("\n".join(lines), 1)] * 2, "body string, KEPT int")
    for row in apply_rules(docs, text_col="body").collect():
        assert (row.clean_text, row.kept) == ("\n".join(lines[k] for k in good), kept)


def test_null_text_and_empty_table(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    (row,) = apply_rules(docs).collect()
    assert tuple(row) == (None, 0, 0, 0, 0, 0, True, None, False)
    assert apply_rules(docs.limit(0)).count() == 0
