"""Load and audit manually maintained rules for merging categorical levels and for stop words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from assayer.execution import collect_bounded, pinned
from assayer.functions.sql import sql_list, sql_literal
from assayer.operators.columns import derive_columns, union_by_name, update_where
from assayer.operators.joins import set_difference, with_group_totals
from assayer.operators.profile import value_counts
from assayer.operators.recoding import RULE_COLUMNS, match_rules

MAX_RULES = 20_000


def load_rules(rules: DataFrame, rule_sets: Sequence[str]) -> dict[str, dict[str, str]]:
    """Collect an ``old_text`` to ``new_text`` mapping for each requested ``rule_set``.

    Intended for use in expressions. For larger rule sets, see :mod:`assayer.operators.recoding`.
    """
    selected_rules = rules.filter(f"rule_set IN ({sql_list(rule_sets)})")
    mappings = {name: {} for name in rule_sets}
    for rule in collect_bounded(selected_rules, MAX_RULES, "recoding rules"):
        mappings[rule.rule_set][rule.old_text] = rule.new_text
    return mappings


def audit_rules(
    df: DataFrame,
    rules: DataFrame,
    prefix_cols: Sequence[str],
    exact_cols: Sequence[str],
) -> DataFrame:
    """Report how each rule set would recode the levels of the column with the same name.

    Rules match ``old_text`` as a prefix in ``prefix_cols`` and as the entire value in
    ``exact_cols``. Each ``old_level`` is reported with its row count ``n``, its ``new_level`` and a
    ``status`` of matched or unmatched; rules that match no rows are reported as unused.
    ``new_level_rows`` is the row count of the new level after recoding.
    """
    rule_kinds = dict.fromkeys(prefix_cols, "prefix") | dict.fromkeys(
        exact_cols, "whole"
    )
    columns = list(rule_kinds)
    rules = rules.filter(f"rule_set IN ({sql_list(columns)})").selectExpr(
        "rule_set AS column_name",
        f"{sql_literal(rule_kinds)}[rule_set] AS rule_kind",
        *RULE_COLUMNS[1:],
    )
    level_counts = value_counts(df, columns).withColumnRenamed(
        "level_name", "old_level"
    )
    matched = pinned(
        match_rules(pinned(level_counts), "old_level", rules, "n", by=["column_name"])
    )
    recode_expr = (
        "coalesce(new_text || substr(old_level, length(old_text) + 1), old_level)"
    )
    observed_levels = derive_columns(matched, new_level=recode_expr, status="'matched'")
    unused_rules = set_difference(rules, matched).selectExpr(
        "column_name", "old_text AS old_level", "new_text AS new_level"
    )
    audit = union_by_name(
        derive_columns(unused_rules, status="'unused'", n="0L"),
        update_where(observed_levels, "status", "old_text IS NULL", "unmatched").drop(
            *RULE_COLUMNS
        ),
    )
    return with_group_totals(
        audit, ["column_name", "new_level"], new_level_rows="sum(n)"
    )
