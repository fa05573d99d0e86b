"""Test that jobs match their reference SQL and use no cross joins or row-wise Python UDFs."""

import re

import pytest

from assayer.jobs.catalog import find_jobs
from assayer.jobs.statements import load_statements
from tests.support import assert_same_table, create_duckdb_views

JOBS, STATEMENTS = find_jobs(), load_statements()


@pytest.mark.parametrize("name", sorted(JOBS.keys() & STATEMENTS.keys()))
def test_job_matches_reference_sql(spark, awkward_tables, capsys, name):
    expected = (
        create_duckdb_views(awkward_tables).sql(STATEMENTS[name]).to_arrow_table()
    )
    result_df = JOBS[name](spark, awkward_tables)
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )
