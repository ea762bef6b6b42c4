"""Documents with odd rows that several tests use; all texts are made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _hash string, u long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULL and empty texts, a NULL key and source, repeated rows, a very long
    text, and extra columns whose names an operator might use itself."""
    long_text = " ".join(f"w{i % 977} tail{i % 13}" for i in range(60_000))
    rows = [(1, None, None, "a", None), (2, "", "en", "a", 0), (3, "one", "en", None, 3),
            (3, "one", "en", None, 3), (None, "no key at all here", "en", "b", 18),
            (5, long_text, "en", "b", len(long_text)), (6, " \n\t ", None, None, 4),
            (7, "Ünïcode ЖЖ 漢字 words 🐶 here", "de", "c", 10), (8, "one", "fr", "c", 3)]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS)
