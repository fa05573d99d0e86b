"""Document table fixtures for the corpus tests."""

import pytest
from pyspark.sql.functions import lit

from assayer.llm.jobs import SCHEMAS
from assayer.sources.literals import from_rows
from tests.llm.corpus import EDGE_CASE_ROWS

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Kept",
    "row",
    "key",
    "id",
    "rank",
    "digest",
    "fingerprint",
    "shard",
    "place",
    "_range",
    "_salt",
    "sketch",
    "token_ids",
    "pii_spans",
    "n_words",
    "block",
    "a.b",
    "predicted",
    "attention",
    "region",
    "rack",
    "slot",
    "decoded",
    "redacted_text",
    "high",
    "low",
    "places",
    "repeats",
    "kept_text",
    "cut",
    "runs",
    "collapsed_text",
    "query",
    "norm",
    "terms",
)


@pytest.fixture
def documents(table):
    """Return a factory for (doc_id, text) DataFrames, coalesced to three partitions.

    Each DataFrame also includes ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """

    def create_documents(rows):
        extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
        return (
            table("doc_id BIGINT, text STRING", rows)
            .coalesce(3)
            .withColumns(extra_columns)
        )

    return create_documents


@pytest.fixture
def odd_documents(documents):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    """Return a directory containing an empty Parquet table for each corpus schema."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        from_rows(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
