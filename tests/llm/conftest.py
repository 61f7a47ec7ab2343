"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    """Path of a public vocabulary by its file name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, copies, repeated rows, and extra columns with clashing names."""
    prose = "The quick brown fox jumps over the lazy dog near the river bank. " * 8
    rows = [(1, prose, "a"), (2, prose.replace(" ", "\n"), "a"), (3, prose + "Once more.", "b"), (3, prose + "Once more.", "b"),
            (4, None, None), (5, "", "b"), (None, "two words", "a"), (None, None, None), (6, "word " * 60_000, "c"),
            (7, "É" * 40_000, "c"), (8, "tab\tand\x0bodd space <|endoftext|> 'S end \n ", "b"), (2**60 + 1, "x", "b")]
    return spark.createDataFrame([(*r, "k", 0, 0) for r in rows],
                                 "doc_id long, text string, source string, key string, copies int, toxic int") \
        .repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
