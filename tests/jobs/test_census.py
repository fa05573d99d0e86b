"""Test income trees against a recursive reference, and income jobs with unexpected labels."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from assayer.jobs.catalog import find_jobs
from assayer.jobs.census.preparation import RAW_FEATURES, census_multiway_trees
from assayer.jobs.statements import load_statements
from assayer.models import multiway
from tests.awkward_rows import census
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_duckdb_views,
    collect_sorted_rows,
    write_tables,
)


def candidate_splits(rows):
    for feature in RAW_FEATURES.categorical:
        branches = defaultdict(list)
        for row in rows:
            branches[row[feature]].append(row)
        if len(branches) > 1:
            yield feature, None, dict(sorted(branches.items()))
    for feature in RAW_FEATURES.numeric:
        for threshold in sorted({row[feature] for row in rows})[:-1]:
            low, high = (
                [row for row in rows if (row[feature] > threshold) == is_high]
                for is_high in (False, True)
            )
            yield feature, threshold, {"low": low, "high": high}


def nodes(rows, criterion, node_id="1", branch=None):
    """Recursively yield a node and its descendants, scoring splits with exact fractions."""

    def split_sort_key(candidate):
        branch_counts = [
            Counter(row["income"] for row in branch_rows).values()
            for branch_rows in candidate[2].values()
        ]
        gini = sum(
            sum(counts) - Fraction(sum(x * x for x in counts), sum(counts))
            for counts in branch_counts
        )
        errors = sum(sum(counts) - max(counts) for counts in branch_counts)
        return gini if criterion == "gini" else errors, gini, *candidate[:2]

    class_counts = Counter(row["income"] for row in rows)
    predicted = min(class_counts, key=lambda income: (-class_counts[income], income))
    splits = candidate_splits(rows) if len(class_counts) > 1 else ()
    *best_split, children = min(splits, key=split_sort_key, default=(None, None, {}))
    yield criterion, node_id, branch, len(rows), predicted, len(rows) - class_counts[
        predicted
    ], *best_split
    for index, (child_branch, child_rows) in enumerate(children.items(), start=1):
        yield from nodes(child_rows, criterion, f"{node_id}.{index}", child_branch)


@pytest.mark.parametrize("task_share", [1, 0.9])
def test_multiway_trees_match_recursive_reference(
    spark, awkward_tables, monkeypatch, task_share
):
    complete_rows = create_duckdb_views(awkward_tables).sql(
        load_statements()["census_complete_rows"]
    )
    rows = complete_rows.to_arrow_table().to_pylist()
    monkeypatch.setattr(multiway, "TASK_ROWS", int(task_share * len(rows)))
    expected = [*nodes(rows, "gini"), *nodes(rows, "error_rate")]
    assert_same_rows(
        collect_sorted_rows(census_multiway_trees(spark, awkward_tables)), expected
    )


@pytest.fixture(scope="module")
def stray_incomes(spark, small_tables, tmp_path_factory):
    """Return the small tables with 300 census lines prepended, each with a unique income label."""
    lines = [
        (-1 - i, census(age=str(17 + i % 50), income=f"stray {i}")) for i in range(300)
    ]
    tables = {"census_lines": lines, "recode_rules": []}
    return write_tables(tmp_path_factory.mktemp("stray"), tables, added_to=small_tables)


@pytest.mark.parametrize(
    "name",
    [
        "census_income_bayes",
        "census_bayes_model",
        "census_income_confusion",
        "census_income_metrics",
        "census_bayes_cross_validation",
        "census_split_scores",
    ],
)
def test_unexpected_labels_are_treated_as_regular_classes(spark, stray_incomes, name):
    expected = (
        create_duckdb_views(stray_incomes).sql(load_statements()[name]).to_arrow_table()
    )
    assert_same_table(find_jobs()[name](spark, stray_incomes).toArrow(), expected)


def test_feature_importance_handles_unexpected_labels(spark, stray_incomes):
    assert find_jobs()["census_feature_importance"](spark, stray_incomes).count() == 11
