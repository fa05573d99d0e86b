"""Tests for recoding with a rules table, checked against a plain dictionary lookup."""

import random

import pytest

from assayer.operators.recoding import (
    RULE_COLUMNS,
    learn_rules,
    match_rules,
    recode_by_table,
)
from tests.support import collect_sorted_rows

RULES_SCHEMA = "rule_kind STRING, old_text STRING, new_text STRING"


def test_matches_large_rules_table_without_broadcast(table, no_broadcasts):
    rng, rules = random.Random(0), {}

    def random_text(min_length):
        return "".join(rng.choices("aA%_ .😀é", k=rng.randint(min_length, 8)))

    while len(rules) < 100_000:
        rules[rng.choice(["whole", "prefix"]), random_text(5)] = str(len(rules))
    rules["prefix", "a"] = "short"
    values = [random_text(0) for _ in range(3000)] + ["aaaaaa"] * 1500 + [None] * 500

    def lookup_rule(value):
        prefixes = [("prefix", value[:end]) for end in range(len(value or ""), 0, -1)]
        matches = [
            (*rule, rules[rule])
            for rule in [("whole", value), *prefixes]
            if rule in rules
        ]
        return matches[0] if matches else (None, None, None)

    rules_df = table(
        RULES_SCHEMA, [(*rule, new_text) for rule, new_text in rules.items()]
    )
    matched_df = match_rules(
        table("id INT, code STRING", enumerate(values)), "code", rules_df, "id"
    )
    assert collect_sorted_rows(matched_df, "id", *RULE_COLUMNS) == [
        (i, *lookup_rule(x)) for i, x in enumerate(values)
    ]


def test_replaces_whole_value_or_prefix_only(table):
    rules = [("prefix", "ab", "X")] * 2 + [("whole", "abc", "Y"), ("whole", "", None)]
    df = table("key INT, value STRING", enumerate(["ab", "abc", "abcd", "a", "", None]))

    def collect_recoded(**options):
        result_df = recode_by_table(
            df, "value", table(RULES_SCHEMA, rules), "key", **options
        )
        return [value for _, value in collect_sorted_rows(result_df)]

    assert collect_recoded(keep_rest=True) == ["X", "Y", "Xcd", "a", None, None]
    assert collect_recoded(unmatched="null") == ["X", "Y", "X", None, None, None]


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [(("whole", "a", None), "contradict"), (("suffix", "a", "b"), "neither")],
)
def test_rejects_conflicting_or_invalid_rules(table, rule, complaint):
    rules_df = table(RULES_SCHEMA, [("whole", "a", "b"), rule])
    with pytest.raises(ValueError, match=complaint):
        match_rules(table("id INT, code STRING", []), "code", rules_df, "id")


def test_learn_rules_picks_most_frequent_target_and_smallest_on_ties(table):
    rows = [
        ("😀b", "S"),
        ("😀b", "S"),
        ("😀c", "C"),
        ("x", "S"),
        ("x", "Q"),
        ("", "C"),
        ("y", None),
    ]
    assert collect_sorted_rows(
        learn_rules(table("code STRING, port STRING", rows), "code", "port")
    ) == [
        ("prefix", "😀", "S"),
        ("whole", "", "C"),
        ("whole", "x", "Q"),
        ("whole", "😀b", "S"),
        ("whole", "😀c", "C"),
    ]
