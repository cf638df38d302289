"""Fixtures for document DataFrames and tokenizer vocabularies."""

import pytest
from pyspark.sql import functions as F

from matinee.llm.encoding import get_vocabulary_path
from matinee.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "doc",
    "spans",
    "kept",
    "fingerprint",
    "seed",
    "score",
    "length",
    "bucket",
    "copy",
)


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory for (id, text) pairs that adds extra columns to expose name collisions."""

    def create_documents(rows: list[tuple], schema: str = "doc_id long, text string"):
        return (
            frame(rows, schema)
            .withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})
            .coalesce(3)
        )

    return create_documents


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return get_vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return get_vocabulary_path(WORD_VOCABULARY)
