import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
)
from tests.support import create_df
from tillwatch.scratch import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns that collide with the operators' internal names."""
    docs = create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
    return materialize(
        docs.withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        ).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(create_df(spark, DOCUMENTS_SCHEMA, []))
