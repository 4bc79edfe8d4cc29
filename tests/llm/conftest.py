"""Fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
_INTERNAL_COLUMN_NAMES = (
    "anchor band bucket code component copy count draw error features found host kept kind label "
    "lane n_tokens number offset pair part rank row score section sequence_id shard shuffle_key "
    "size spans start tokens version words"
)


@pytest.fixture(scope="session")
def with_clashing_columns():
    """Add string columns whose names collide with the operators' own columns."""
    return lambda df: df.withColumns(
        {
            name: lit("mine")
            for name in _INTERNAL_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
