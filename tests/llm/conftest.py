from __future__ import annotations

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and long texts, a duplicate, conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, *make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return make_df(spark, DOCUMENT_SCHEMA)
