"""Fixture for running a job by name on inline test data."""

import pytest

from assayer.jobs.catalog import find_jobs
from tests.support import write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the named job on tables given as lists of rows."""
    return lambda name, **tables: find_jobs()[name](
        spark, write_tables(tmp_path, tables)
    )
