"""Rows that most tests of this folder share."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts with copies, near copies, shared passages, odd characters, empty and null ones."""
    rng = random.Random(5)
    vocabulary = ["ab", "Ba", "cé", "dog,", "the", "of", "x1", "ß.", "Q", "zu", "42", "Ünd", "don't", "  ", "\n"]
    vocabulary += ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage = prose(30)
    base = prose(120)
    rows: list[str | None] = [None, "", " ", "\t\n", "one", "four words are here", "<|endoftext|> x <|startoftext|>"]
    rows += [" ".join(prose(rng.randint(1, 200))) for _ in range(60)]
    rows += [" ".join(prose(40) + passage[rng.randint(0, 12) :] + prose(9)) for _ in range(12)]
    for edits in list(range(12)) * 3:
        near = list(base)
        for _ in range(edits // 2):
            near[rng.randrange(len(near))] = "changed" + str(rng.randrange(9))
        rows.append(" ".join(near))
    rows += [rows[20], rows[20], rows[30], "na " * 500, "na " * 40, " ".join(prose(6000))]
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]
