"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, lang[, source]]) rows."""

    def build(rows):
        full = [(*r, *[None] * (4 - len(r)), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: missing, empty, blank, repeated, long and in several alphabets."""
    return [None, "", " ", "\n\n", "one", "one", "It's  we're\tthe end <|endoftext|> of it", "naïve İstanbul ß 你好 😀 　x",
            "word " * 5000, "x" * 9000, "A line.\nAnother line, 12 more.\n", " lead", "trail ", "THE UPPER case!!"]
