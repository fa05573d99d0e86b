"""Test imputation, outlier handling, encoding and scaling."""

import pytest
from pyspark.errors import SparkRuntimeException

from assayer.operators import encode
from assayer.operators.impute import Mean, Median, Mode, fill_constant, impute
from tests.support import NAN, assert_same_rows, collect_sorted_rows


@pytest.fixture
def gaps(table):
    rows = [
        (1, "b", 1),
        (2, "b", 4),
        (3, "a", 10),
        (4, "a", NAN),
        (5, "?", None),
        (6, None, 25),
    ]
    return table("id INT, kind STRING, x DOUBLE", [*rows, (7, None, None)])


def column(df, name):
    return [value for _, value in collect_sorted_rows(df, "id", name)]


@pytest.mark.parametrize(
    ("rules", "filled"),
    [
        ([Mean("x")], [10, 10, 10]),
        ([Median("x")], [7, 7, 7]),
        ([Median("x", where="kind = 'b'")], [2.5, 2.5, 2.5]),
        ([Median("x", where="id < 0")], [None, None, None]),
        ([Median("x", by=("kind",))], [10, None, 25]),
        ([Median("x", by=("kind",)), Median("x")], [10, 7, 25]),
        ([Mode("x"), Mode("kind")], [1, 1, 1]),
    ],
)
def test_imputes_only_missing_values(gaps, rules, filled):
    assert column(impute(gaps, *rules), "x") == [1, 4, 10, *filled[:2], 25, filled[2]]


def test_imputation_supports_sentinels_constants_and_separate_fit_data(gaps):
    assert column(impute(gaps, Mode("kind", "?")), "kind") == [*"bbaaaaa"]
    assert column(impute(gaps.filter("id = 5"), Mode("kind", "?")), "kind") == ["?"]
    assert column(impute(gaps, Mean("x"), fit_on=gaps.filter("id < 4")), "x")[3] == 5
    assert column(fill_constant(gaps, {"x": -1}), "x")[3:5] == [-1, -1]


@pytest.mark.parametrize("inline_levels", [2, encode.INLINE_LEVELS])
def test_label_encoding_uses_byte_or_numeric_order(table, monkeypatch, inline_levels):
    monkeypatch.setattr(encode, "INLINE_LEVELS", inline_levels)
    data = [
        (1, "😀", 10),
        (2, "ｚ", 9),
        (3, "a", None),
        (4, "Z", -1),
        (5, None, 9),
        (6, "new", 3),
    ]
    data = table("id INT, word STRING, x INT", data)
    encoded_df = encode.encode_labels(data, ["word", "x"], fit_on=data.filter("id < 6"))
    assert column(encoded_df, "word") == [4, 3, 2, 1, None, None]
    assert column(encoded_df, "x") == [3, 2, None, 1, 2, None]


def test_ordinal_encoding_and_rare_level_grouping(gaps):
    codes = {"kind": {"a": 1, "b": 2}}
    assert column(encode.encode_ordinal(gaps, codes, unlisted=0), "kind") == [
        2,
        2,
        1,
        1,
        0,
        0,
        0,
    ]
    with pytest.raises(SparkRuntimeException, match=r"kind has no code for \?"):
        encode.encode_ordinal(gaps, codes).collect()
    lumped_df = encode.lump_rare_levels(gaps, "kind", "-", levels=["b"], min_count=2)
    assert column(lumped_df, "kind") == [*"--aa-", None, None]


def test_scaling_uses_training_statistics(table):
    df = table("x INT, flat INT", [(0, 1), (2, 1), (4, 1), (8, 2)])
    train_df = df.filter("x < 8")
    assert_same_rows(
        encode.zscore(df, df.columns, train_df).collect(),
        [(z, None) for z in (-1, 0, 1, 3)],
    )
    assert collect_sorted_rows(encode.minmax(df, df.columns, train_df)) == [
        (z, None) for z in (0, 0.5, 1, 2)
    ]
