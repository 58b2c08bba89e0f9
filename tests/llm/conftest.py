"""Rows that the tests of the corpus operators share."""

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with awkward characters, lengths and repeats."""
    dice = random.Random(7)
    pieces = ["it's", " don't", "we'll", "'re", "'", "''s", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", "a", "Zebra",
              "ñandú", "日本", "😀", "42", "½", "...", "x1", "'S", " 'tis", "!'", "é", "​", "|"]
    mixed = ["".join(dice.choices(pieces, k=dice.randint(1, 40))) for _ in range(300)]
    return [None, "", " ", "\n\n", "x" * 30_000, "word " * 5_000, "same", "same", *mixed]
