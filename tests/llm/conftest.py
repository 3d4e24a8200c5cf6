"""The corpus tests build their own small rows; all texts in them are made up."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Texts with copies, near copies, a shared passage, odd rows and a column whose name clashes."""
    base = " ".join(f"word{i}" for i in range(120)) + "."
    passage = "A passage of many letters that several documents share, longer than fifty bytes."
    rows = [
        (1, base, 0), (2, base.replace(" word7 ", "\n word7\t"), 0), (3, base.replace("word60", "other"), 0),
        (4, f"First text. {passage} End.", 0), (5, f"Another one! {passage} Done ünd über.", 0),
        (6, None, 0), (7, "", 0), (8, " \n ", 0), (9, "a b", 0), (None, base, 0), (10, "x" * 70_000, 0),
        (11, "one line.\ntwo lines.\n" * 40, 0), (12, "MiXed CASE <|endoftext|> it's 123  double", 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, kept int")
