"""Validate and evaluate proposed plans, variables and constraints against their models."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from assayer.execution import get_task_count
from assayer.operators.columns import ValidationResult, validate_rows, union_with_tag
from assayer.operators.joins import salted_join, salt_hot_keys, broadcast_or_salted_join
from assayer.plans import TOLERANCE, zero_if_negligible_sql
from assayer.plans.linear_models import dot, with_objective

CONSTRAINTS_PER_SHARD = 256


def match_proposals(
    proposals: DataFrame,
    dense_models: DataFrame,
    kind: Literal["plan", "column", "constraint"],
) -> ValidationResult:
    """Join proposals of one kind to their models and split them into valid and invalid rows.

    Invalid rows get a ``reason``. Valid rows get an ``amounts`` array, aligned with the model's
    constraints for a column proposal and with its variables otherwise. Amounts for duplicate names
    are summed, and omitted names default to 0.
    """
    names_col = "con_names" if kind == "column" else "var_names"
    valid, invalid = validate_rows(
        salted_join(
            proposals.filter(col("kind") == kind),
            dense_models,
            ["model_id"],
            "proposal_id",
        ),
        {
            "no such model": f"{names_col} IS NULL",
            "unknown name": f"size(array_except(entries.ref_name, {names_col})) > 0",
            "missing amount": "exists(entries, e -> nanvl(e.amount, NULL) IS NULL)",
        },
    )
    amount_sql = (
        "aggregate(entries, 0D, (sum, e) -> sum + IF(e.ref_name = name, e.amount, 0))"
    )
    return ValidationResult(
        valid.selectExpr(
            "*", f"transform({names_col}, name -> {amount_sql}) AS amounts"
        ),
        invalid.select("proposal_id", "model_id", "entries", "reason"),
    )


def evaluate_plans(matched: DataFrame) -> DataFrame:
    """Add each plan's ``objective`` and ``is_feasible`` (all values and slacks non-negative)."""
    slacks_sql = (
        f"zip_with(matrix, rhs, (coefs, allowed) -> allowed - {dot('coefs', 'plan')})"
    )
    is_feasible_sql = (
        f"array_min(concat(plan, {slacks_sql})) > -{TOLERANCE}D AS is_feasible"
    )
    return with_objective(matched.withColumnRenamed("amounts", "plan")).selectExpr(
        "*", is_feasible_sql
    )


def price_columns(matched: DataFrame, optimal_solutions: DataFrame) -> DataFrame:
    """Price each new variable's ``break_even`` profit at its model's first optimal basis, if any."""
    shadow_prices = optimal_solutions.groupBy("model_id").agg(
        expr("min(proposal_id) AS basis_id"),
        expr("min_by(shadow_prices, proposal_id) AS shadow_prices"),
    )
    priced = broadcast_or_salted_join(
        matched, shadow_prices, ["model_id"], "proposal_id"
    )
    return priced.selectExpr(
        "*", f"{dot('amounts', 'shadow_prices')} AS cost"
    ).selectExpr(
        "proposal_id",
        "model_id",
        "basis_id",
        f"{zero_if_negligible_sql('cost')} AS break_even",
    )


def evaluate_constraints(matched: DataFrame, **solutions: DataFrame) -> DataFrame:
    """Return the tightest RHS of each new constraint that each solution of its model satisfies.

    ``solutions`` maps each solution kind to a DataFrame with a ``plan`` column. The result has one
    row per (constraint, solution) pair, so the join is salted to spread the constraints of a skewed
    model across many tasks.
    """
    plans_by_kind = {
        kind: df.selectExpr("proposal_id AS solution_id", "model_id", "plan")
        for kind, df in solutions.items()
    }
    salted_dfs = salt_hot_keys(
        matched.select("proposal_id", "model_id", "amounts"),
        union_with_tag(plans_by_kind, "solution_kind"),
        ["model_id"],
        "proposal_id",
        CONSTRAINTS_PER_SHARD,
    )
    join_key = ["model_id", "shard"]
    num_partitions = get_task_count(matched.sparkSession)
    constraints, plans = (
        df.repartition(num_partitions, *join_key) for df in salted_dfs
    )
    pairs = constraints.join(plans, join_key).selectExpr(
        "*", f"{dot('amounts', 'plan')} AS reached"
    )
    return pairs.selectExpr(
        "proposal_id",
        "solution_id",
        "model_id",
        "solution_kind",
        f"{zero_if_negligible_sql('reached')} AS tightest_rhs",
    )
