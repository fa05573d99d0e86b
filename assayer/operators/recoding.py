"""Recode text using a rules table of any size, which is joined rather than collected.

A rule has a ``rule_kind``, an ``old_text`` and a ``new_text``. A ``whole`` rule matches values
equal to ``old_text``, and a ``prefix`` rule matches values that start with it. An exact match takes
precedence, followed by the longest prefix. Matching is literal, and lengths are in code points.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from assayer.execution import broadcast_if_small_with_metrics
from assayer.functions.sql import quoted, quote_identifiers
from assayer.operators.columns import aggregate, derive_columns, drop_missing
from assayer.operators.joins import salted_join, broadcast_or_salted_join

RULE_COLUMNS = ("rule_kind", "old_text", "new_text")


def match_rules(
    df: DataFrame, column: str, rules: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of the best matching rule to each row, or nulls if no rule matches.

    With ``by``, a rule must also match on those columns. Rules are deduplicated, and conflicting
    rules raise ``ValueError``. ``key`` is used to salt the rows of frequent values.

    Each distinct value is looked up once, using only the prefix lengths that occur in the rules.
    The cost therefore scales with the number of values plus rules, not with their product.
    """
    join_keys = [*by, "rule_kind", "old_text"]
    rule_aggs = {
        "new_text": "min(new_text)",
        "_clash": "min(struct(new_text)) < max(struct(new_text))",
    }
    unique_rules, metrics = broadcast_if_small_with_metrics(
        aggregate(drop_missing(rules, ["old_text"]), join_keys, **rule_aggs),
        lengths="to_json(collect_set(IF(rule_kind = 'prefix', length(old_text), NULL)))",
        clash="min(IF(_clash, old_text, NULL))",
        stray="min(IF(rule_kind IN ('whole', 'prefix'), NULL, old_text))",
    )
    if metrics["clash"] is not None:
        raise ValueError(f"The rules for {metrics['clash']!r} contradict each other")
    if metrics["stray"] is not None:
        raise ValueError(
            f"The rule for {metrics['stray']!r} is neither whole nor prefix"
        )

    values = drop_missing(df, [column]).selectExpr(
        *quote_identifiers(by), f"{quoted(column)} AS _value"
    )
    prefix_lengths = f"filter(from_json('{metrics['lengths']}', 'ARRAY<INT>'), n -> n <= length(_value))"
    lookup_keys = values.distinct().selectExpr("*", _match_keys_sql(prefix_lengths))
    if metrics["is_broadcast"]:
        candidates = lookup_keys.join(unique_rules, join_keys)
    else:
        candidates = salted_join(lookup_keys, unique_rules, join_keys, "_value").filter(
            "_clash IS NOT NULL"
        )
    # max() picks the best rule: 'whole' sorts after 'prefix', and longer prefixes after shorter ones.
    best_rules = aggregate(
        candidates, [*by, "_value"], _rule=f"max(struct({', '.join(RULE_COLUMNS)}))"
    )
    matched = broadcast_or_salted_join(
        df, best_rules.withColumnRenamed("_value", column), [*by, column], key
    )
    return matched.select(
        *quote_identifiers(name for name in df.columns if name not in RULE_COLUMNS),
        "_rule.*",
    )


def recode_by_table(
    df: DataFrame,
    column: str,
    rules: DataFrame,
    key: str,
    unmatched: Literal["keep", "null"] = "keep",
    keep_rest: bool = False,
) -> DataFrame:
    """Replace each value, or only its matched part if ``keep_rest``, with its rule's new text."""
    nested = df.selectExpr(
        "struct(*) AS row", f"{quoted(column)} AS value", f"{quoted(key)} AS key"
    )
    replacement = (
        "new_text || substr(value, length(old_text) + 1)" if keep_rest else "new_text"
    )
    fallback = "value" if unmatched == "keep" else "NULL"
    recoded = match_rules(nested, "value", rules, "key").selectExpr(
        "row.*", f"IF(rule_kind IS NULL, {fallback}, {replacement}) AS _recoded"
    )
    return derive_columns(recoded, **{column: "_recoded"}).drop("_recoded")


def learn_rules(df: DataFrame, column: str, target: str) -> DataFrame:
    """Derive rules mapping each value and each proper prefix to its most frequent ``target``.

    Ties resolve to the smallest target. Rows with a missing value in either column are excluded.
    """
    pair_counts = aggregate(
        drop_missing(df, [column, target]), [column, target], n="count(*)"
    )
    prefix_lengths = (
        "filter(sequence(0, length(_value)), i -> i > 0 AND i < length(_value))"
    )
    candidates = pair_counts.toDF("_value", "new_text", "n").selectExpr(
        "new_text", "n", _match_keys_sql(prefix_lengths)
    )
    rule_counts = aggregate(candidates, RULE_COLUMNS, n="sum(n)")
    return aggregate(
        rule_counts, RULE_COLUMNS[:2], new_text="min(struct(-n, new_text)).new_text"
    )


def _match_keys_sql(prefix_lengths: str) -> str:
    """Build SQL that explodes ``_value`` into an exact-match key and one key per prefix length."""
    exact_key = "struct('whole' AS rule_kind, _value AS old_text)"
    prefix_key = "struct('prefix' AS rule_kind, left(_value, i) AS old_text)"
    return (
        f"inline(array({exact_key}) || transform({prefix_lengths}, i -> {prefix_key}))"
    )
