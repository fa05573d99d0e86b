"""Tests for data profiling, independence tests and classification metrics."""

import pytest

from assayer.execution import SizeLimitExceededError
from assayer.operators import contingency, metrics, terms
from tests.support import NAN, assert_same_rows, collect_sorted_rows


@pytest.fixture
def odd(table):
    rows = [
        (1, 5, None, "a"),
        (2, 5, NAN, "b unknown"),
        (NAN, 5, None, None),
        (4, 5, None, "c"),
    ]
    return table(
        "x DOUBLE, flat INT, gone DOUBLE, word STRING", [*rows, rows[0], rows[1]]
    )


@pytest.fixture
def repeated(table):
    """Return a helper that expands {(a, b): count} into a DataFrame of repeated rows."""

    def expand_counts(counts):
        counts_df = table(
            "a INT, b INT, n INT", [(*cell, n) for cell, n in counts.items()]
        )
        return counts_df.selectExpr("a", "b", "explode(sequence(1, n))")

    return expand_counts


@pytest.mark.parametrize(
    ("counts", "correction", "statistic", "p_value"),
    [
        ((5037, 38317, 252, 1605), "yates", 6.380582, 0.011538),
        ((5255, 39668, 34, 254), "yates", 0.001242, 0.971885),
        ((5255, 39668, 34, 254), "clamped", 0, 1),
        ((5255, 39668, 34, 254), "none", 0.003217, 0.954768),
        ((4759, 27432, 530, 12490), "yates", 1028.931492, 0),
    ],
)
def test_chi_square_matches_reference_values(
    repeated, counts, correction, statistic, p_value
):
    df = repeated(dict(zip([(0, 0), (0, 1), (1, 0), (1, 1)], counts, strict=True)))
    result = contingency.chi_square(df, "a", "b", correction).first()
    assert result == pytest.approx((statistic, 1, p_value), abs=5e-6)


def test_crosstab_limits_row_cardinality_but_not_column_cardinality(spark, monkeypatch):
    monkeypatch.setattr(contingency, "MAX_ROW_LEVELS", 10)
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    assert contingency.crosstab(df, "side", "id").filter("n = 0").count() == 100
    with pytest.raises(SizeLimitExceededError):
        contingency.crosstab(df, "id", "side")


def test_metrics_match_reference_values(repeated):
    df = repeated({(1, 1): 244, (1, 0): 98, (0, 0): 458, (0, 1): 91})
    result = metrics.binary_metrics(df, "a", "b", 1).first()
    assert (
        result.accuracy,
        result.baseline,
        result.sensitivity,
        result.specificity,
        result.mcc,
    ) == (pytest.approx((0.787879, 0.616162, 0.713450, 0.834244, 0.549892), abs=1e-6))
    assert metrics.matthews_corr(df, "a", "b").first().mcc == pytest.approx(result.mcc)
    macro_avg = (
        metrics.classification_report(df, "a", "b")
        .filter("class_name = 'macro'")
        .first()
    )
    assert macro_avg.f1_score == pytest.approx(0.774893, abs=1e-6)


def test_metrics_with_a_class_that_is_never_predicted(repeated):
    df = repeated({(0, 0): 3, (1, 0): 1, (None, 1): 5})
    cells = collect_sorted_rows(
        metrics.confusion_matrix(df, "a", "b"),
        "actual",
        "predicted",
        "n",
        "predicted_total",
    )
    assert cells == [(0, 0, 3, 4), (0, 1, 0, 0), (1, 0, 1, 4), (1, 1, 0, 0)]
    metrics_df = metrics.binary_metrics(df, "a", "b", 1)
    assert collect_sorted_rows(metrics_df, "ppv", "kappa", "mcc") == [(None, 0, 0)]
    report_df = metrics.classification_report(df, "a", "b").select(
        "class_name", "precision_score"
    )
    assert_same_rows(
        report_df.collect(),
        [("0", 0.75), ("1", 0), ("macro", 0.375), ("weighted", 0.5625)],
    )


def test_frequent_terms_filters_by_total_count(table):
    texts_df = table(
        "id INT, text STRING", [(1, "win win win no"), (2, "tea  win"), (3, "")]
    )
    counts_df = terms.term_counts(texts_df, ["id"], "text")
    vocabulary_df = terms.frequent_terms(counts_df, 3)
    assert collect_sorted_rows(vocabulary_df) == [("win", 4)]
    assert collect_sorted_rows(terms.term_presence(counts_df, vocabulary_df)) == [
        (1, "win"),
        (2, "win"),
    ]
