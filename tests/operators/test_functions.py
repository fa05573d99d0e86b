"""Tests for column functions."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from assayer.functions import levels, strings
from assayer.functions.sql import literal_column
from assayer.functions.text import clean_text
from tests.support import NAN


@pytest.fixture
def applied(table):
    """Return a helper that evaluates an expression on column "a.b" for each given value."""

    def evaluate(column, data_type, values):
        df = table(f"`a.b` {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column).collect()]

    return evaluate


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20))
def test_literal_column_round_trips_arbitrary_strings(spark, texts):
    texts = [*texts, "it's", "\\", "${spark.master}", "\\u0041", "%_"]
    assert spark.range(1).select(literal_column(texts)).first()[0] == texts


def test_literal_column_round_trips_non_string_types(spark):
    values = [None, True, -(2**63), 0.1, -math.inf, Decimal("1.50"), {"a": [1]}]
    values += [date(2020, 2, 29), datetime(2021, 9, 26, 2, 30)]
    df = spark.range(1).select(
        [literal_column(value).alias(f"c{i}") for i, value in enumerate(values)]
    )
    assert list(df.toArrow().to_pylist(maps_as_pydicts="strict")[0].values()) == values


def test_string_extraction_and_concatenation(applied):
    names = ["Oak, Mr. A", "A, B, the Countess. C", "Plain", " x ,y", None]
    titles = ["Mr", "the Countess", "Plain", " x ,y", None]
    assert applied(strings.extract_title("a.b"), "STRING", names) == titles
    assert applied(strings.split_token("a.b", "[,.]", 1), "STRING", names) == [
        "Mr",
        "B",
        None,
        "y",
        None,
    ]
    assert applied(strings.first_char("a.b", "U"), "STRING", ["C1", "", None]) == [
        "C",
        "U",
        "U",
    ]
    assert applied(strings.concat_key(["a.b", lit(2)]), "STRING", ["x", None]) == [
        "x_2",
        "NA_2",
    ]


def test_recoding_is_case_sensitive_and_preserves_unmatched_text(applied):
    texts = ["a.", "a.a.", "ab", "A.", None]
    rules = {"a.": "X", "a": "Y"}
    assert applied(levels.recode("a.b", rules), "STRING", texts) == ["X", *texts[1:]]
    assert applied(levels.recode_prefix("a.b", rules), "STRING", texts) == [
        "X",
        "Xa.",
        "Yb",
        "A.",
        None,
    ]
    assert applied(levels.recode_prefix("a.b", {}), "STRING", texts) == texts
    chained_recode = strings.regex_recode("a.b", [("^a", "b"), ("b+", "c")])
    assert applied(chained_recode, "STRING", texts) == ["c.", "c.a.", "c", "A.", None]
    assert applied(levels.month_number("a.b"), "STRING", ["jan", "dec", "MAY"]) == [
        1,
        12,
        None,
    ]


@pytest.mark.parametrize(
    ("closed", "expected"), [("left", "abbcc"), ("right", "aabbc")]
)
def test_bin_numeric_boundary_values(applied, closed, expected):
    binned = levels.bin_numeric("a.b", (0, 10), "abc", closed)
    assert applied(binned, "DOUBLE", [-1, 0, 8, 10, 11, NAN, None]) == [
        *expected,
        None,
        None,
    ]


def test_rounds_half_to_even(applied):
    assert applied(levels.round_half_even("a.b"), "DOUBLE", [0.5, 1.5, 2.5]) == [
        0,
        2,
        2,
    ]
    labels = applied(
        levels.score_to_label("a.b", ["no", "yes"]), "DOUBLE", [-3, 1.49, 1.5, 9, None]
    )
    assert labels == ["no", "no", "yes", "yes", None]


def test_clean_text_removes_longest_stop_word_at_word_boundaries(applied):
    # Synthetic messages.
    texts = ["It'll cost £50, half-past!", "it's it'sy éit it_ i2t", "𠀁it", None]
    cleaned = applied(clean_text("a.b", ["it", "it's"]), "STRING", texts)
    assert cleaned == ["ll cost halfpast", " sy éit it ", "𠀁it", ""]
