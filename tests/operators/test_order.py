"""Tests for quantiles, row numbering and exact sampling, including on skewed data."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from assayer.operators import quantiles, ranking, sampling
from tests.support import NAN, collect_sorted_rows


@pytest.fixture
def people(spark):
    return spark.range(1003).selectExpr(
        "id * 7 AS id", "IF(id < 3, NULL, INT(id % 10 < 3)) AS label"
    )


@pytest.mark.parametrize("gathered", [2, quantiles.GATHERED_VALUES])
def test_quantiles_are_exact_regardless_of_scan_count(table, monkeypatch, gathered):
    monkeypatch.setattr(quantiles, "GATHERED_VALUES", gathered)
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(0, 5, 60_001),
        "copies": np.concatenate([np.zeros(20_000), rng.normal(size=40_000)]),
        "pair": np.array([1.0, 2.0]),
        None: np.array([5.0]),
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, NAN, None]]
    probabilities = {
        "low": 0,
        "q1": 0.25,
        "third": 1 / 3,
        "half": 0.5,
        "top": 0.9999,
        "high": 1,
    }
    df = table("g STRING, x DOUBLE", [*rows, ("none", None)]).repartition(13)
    actual = {
        row.g: row
        for row in quantiles.exact_quantiles(df, "x", probabilities, ["g"]).collect()
    }
    assert actual.pop("none")[1:] == (0, *[None] * 6)
    for name, row in actual.items():
        expected = np.quantile(groups[name], list(probabilities.values()))
        assert row[1:] == pytest.approx((len(groups[name]), *expected), rel=1e-12)


def test_ranks_are_exact_for_integers_beyond_double_precision(spark):
    ids_df = spark.range(5000).selectExpr(
        f"explode(array({2**63 - 1} - id, {-(2**63)} + id)) AS id"
    )
    ranks = ["0", "1", "1234", "n - 77", "n", "n + 1"]
    actual = quantiles.values_at_ranks(ids_df, "id", ranks).first().picked
    assert actual == [None, -(2**63), -(2**63) + 1233, 2**63 - 78, 2**63 - 1, None]


def test_row_numbers_and_running_totals_span_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS g",
        "hash(id) AS t",
        "id % 5 AS x",
    )
    numbered_df = ranking.with_row_number(df, [desc("t")])
    totals_df = ranking.with_running_totals(numbered_df, ["t"], ["g"], total="x")
    actual = totals_df.toPandas().sort_values("t")
    assert actual.row_no.tolist() == list(range(3000, 0, -1))
    assert actual.total.equals(actual.groupby("g", dropna=False).x.cumsum())


def test_row_numbering_distributes_duplicate_rows_across_tasks(spark, many_partitions):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "IF(id < 4000, 1, id) AS t"
    )
    numbered_pdf = (
        ranking.with_row_number(duplicates_df, ["t"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(numbered_pdf.row_no) == list(range(1, 4001))
    assert numbered_pdf.task.value_counts().max() <= 1000


@pytest.mark.parametrize("k", [3, 1100])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_top_k_matches_pandas(spark, k, by):
    df = spark.range(3000).selectExpr(
        "id", "id % 2 AS g", "IF(id = 5, DOUBLE('nan'), id % 40) AS x"
    )
    sorted_pdf = (
        df.toPandas().dropna().sort_values(["x", "id"], ascending=[False, True])
    )
    sorted_pdf["place"] = sorted_pdf.groupby(by or (lambda _: 0)).cumcount() + 1
    expected = sorted_pdf[sorted_pdf.place <= k][["id", "place"]].itertuples(
        index=False
    )
    assert collect_sorted_rows(
        ranking.top_k(df, "x", k, ["id"], by), "id", "place"
    ) == sorted(expected)


def test_ordered_split_and_folds_follow_key_order(people):
    split_df = sampling.ordered_split(
        people, "id", Fraction(2, 3), among="label IS NOT NULL"
    )
    splits = [split for _, split in collect_sorted_rows(split_df, "id", "split")]
    assert splits == [None] * 3 + ["train"] * 666 + ["test"] * 334
    folds = [
        fold
        for _, fold in collect_sorted_rows(
            sampling.contiguous_folds(people, "id", 5), "id", "fold"
        )
    ]
    assert folds == np.repeat([1, 2, 3, 4, 5], [201, 201, 201, 200, 200]).tolist()
    assert collect_sorted_rows(
        sampling.ordered_split(people.limit(1), "id", 0.5), "split"
    ) == [("test",)]


def test_random_samples_have_exact_sizes_and_ignore_partitioning(people):
    def collect_split(df, seed):
        return collect_sorted_rows(
            sampling.random_split(df, "id", 0.2, seed), "id", "split"
        )

    assert Counter(split for _, split in collect_split(people, 1)) == {
        "train": 802,
        "test": 201,
    }
    repartitioned_df = people.orderBy(desc("id")).repartition(5)
    assert (
        collect_split(people, 1)
        == collect_split(repartitioned_df, 1)
        != collect_split(people, 2)
    )
    assert Counter(
        collect_sorted_rows(sampling.undersample(people, "label", "id", 1), "label")
    ) == {(0,): 300, (1,): 300}
    train_df = sampling.stratified_split(people, "label", "id", 0.125, 1).where(
        "split = 'train'"
    )
    assert Counter(collect_sorted_rows(train_df, "label")) == {(0,): 88, (1,): 38}


def test_stratified_folds_with_class_smaller_than_fold_count(people):
    folds_pdf = sampling.stratified_folds(
        people.where("id < 140"), "label", "id", 5, 1, repeats=2
    ).toPandas()
    for repeat in (0, 1):
        sizes = (
            pd.crosstab(folds_pdf.label, folds_pdf.folds.str[repeat])
            .to_numpy()
            .tolist()
        )
        assert sizes == [[3, 3, 3, 3, 2], [1, 1, 1, 0, 0]]
