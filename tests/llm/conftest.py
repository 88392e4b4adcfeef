"""Small tables for the corpus operators. All texts in these tests are made up."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from corpus_texts import prose


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very short, very long and repeated texts."""
    return [None, "", " \n\t", "word", "a b c d", "A  B\nC D", prose(1, 60), prose(1, 60), prose(2, 40_000), "x" * 50_000, "😀 漢字"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Odd texts under ids of which one is null and one repeated, with columns named like the operators' own."""
    ids = [*range(len(odd_texts) - 2), 3, None]
    rows = [(i, t, None if n % 3 else f"src{n % 2}", n, "own", n) for n, (i, t) in enumerate(zip(ids, odd_texts, strict=True))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint, score string, copies int")
