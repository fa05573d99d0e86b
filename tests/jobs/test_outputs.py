"""Tests for side outputs, empty inputs, query plans and the CLI."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from assayer.__main__ import main
from assayer.jobs.catalog import find_jobs
from assayer.jobs.statements import load_statements
from assayer.jobs.store.reports import select_line_range
from assayer.sources.tables import read_table
from tests.support import create_duckdb_views

JOBS = find_jobs()


@pytest.mark.parametrize(("name", "source"), [("census_parsed", "census_lines")])
def test_every_line_is_loaded_or_quarantined(
    spark, awkward_tables, tmp_path, name, source
):
    loaded_count = JOBS[name](spark, awkward_tables, str(tmp_path)).count()
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert (
        loaded_count + len(quarantine)
        == read_table(spark, awkward_tables, source).count()
    )
    assert quarantine.line_no.is_unique and quarantine.reason.nunique() > 3


def test_strict_parsing_fails_on_a_malformed_line(spark, awkward_tables):
    with pytest.raises(SparkRuntimeException, match="USER_RAISED_EXCEPTION"):
        JOBS["census_parsed"](spark, awkward_tables, strict=True).collect()


def test_approximate_quartiles_are_within_rank_error(spark, awkward_tables):
    orders = pd.read_parquet(f"{awkward_tables}/store_orders.parquet").fillna(
        {"market": "none"}
    )
    summary = JOBS["store_approx_summary"](spark, awkward_tables).collect()
    assert len(summary) == 5 * orders.market.nunique()
    for row in summary:
        values = orders[orders.market == (row.market or "none")][
            row.column_name
        ].dropna()
        assert row.n == len(values)
        assert np.array([row.mean, row.std], float) == pytest.approx(
            [values.mean(), values.std()], nan_ok=True
        )
        for fraction, quartile in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3), strict=True
        ):
            assert (
                (values < quartile).sum()
                <= fraction * row.n
                <= (values <= quartile).sum()
            )


def test_feature_importance_baseline_matches_test_accuracy(spark, medium_tables):
    importances = (
        JOBS["census_feature_importance"](spark, medium_tables)
        .toPandas()
        .sort_values("place")
    )
    metrics = (
        create_duckdb_views(medium_tables)
        .sql(load_statements()["census_income_metrics"])
        .df()
    )
    assert importances.accuracy.tolist() == pytest.approx(
        [metrics.set_index("laplace").accuracy[1]] * 11
    )
    assert (
        importances.accuracy_drop.is_monotonic_decreasing
        and importances.accuracy_drop.iloc[0] > 0.01
    )


def test_line_range_matches_row_numbers(spark, small_tables, tmp_path):
    numbered = JOBS["store_numbered_lines"](
        spark, small_tables, str(tmp_path)
    ).toPandas()
    ordered_ids = numbered.sort_values("row_no").row_id.tolist()
    selected = select_line_range(
        read_table(spark, small_tables, "store_orders"), 100, 120
    ).toPandas()
    assert selected.sort_values("row_no").row_id.tolist() == ordered_ids[99:120]
    assert pd.read_parquet(tmp_path / "first_lines").row_id.tolist() == ordered_ids[:5]


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "store_missing_profile": 20,
        "store_correlations": 25,
        "store_histograms": 0,
        "census_income_bayes": 0,
        "census_bayes_cross_validation": 0,
        "census_split_scores": 0,
        "census_multiway_trees": 0,
        "census_recode_audit": 0,
        "sms_class_report": 0,
        "passenger_shadow_statistics": 0,
        "passenger_forest_predictions": 0,
        "passenger_tree_rules": 1,
        "route_tour_faults": 0,
        "passenger_logit_coefficients": 0,
        "passenger_knn_predictions": 0,
        "passenger_oob_confusion": 0,
        "passenger_forest_tuning": 0,
        "passenger_network_weights": 0,
        "passenger_ticket_recode": 0,
        "census_relationship_predictions": 0,
        "store_profit_regressions": 0,
        "transport_least_cost_plan": 0,
        "route_gap_report": 0,
    }.items(),
)
def test_empty_input_returns_expected_row_count(spark, empty_tables, name, rows):
    assert len(JOBS[name](spark, empty_tables).collect()) == rows


def test_trend_reads_three_columns_and_shuffles_once(spark, small_tables, capsys):
    JOBS["store_market_year_trend"](spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,market:string,sales:double>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_cli_lists_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(["run", small_tables])
    assert "order_year" in capsys.readouterr().out
    main(
        [
            "run",
            small_tables,
            "--job",
            "transport_flow_report",
            "--output",
            str(tmp_path),
        ]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"result", "lanes"}
