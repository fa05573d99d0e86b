"""Test projections, filters, unions and joins."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from assayer.operators import columns, joins
from tests.support import NAN, collect_sorted_rows


@pytest.fixture
def items(table):
    return table(
        "id INT, `unit price` DOUBLE, `a.b` STRING",
        [(1, 2.9, "x"), (2, NAN, None), (3, None, "x")],
    )


def test_selects_and_drops_columns(items):
    assert columns.select_columns(items, {2: "kind", "id": "key"}).columns == [
        "kind",
        "key",
    ]
    assert columns.select_by_type(items, "numeric", exclude=["id"]).columns == [
        "unit price"
    ]
    assert columns.select_by_type(items, "categorical").columns == ["a.b"]
    result = columns.drop_columns(items, ["a.b", "typo"], missing_ok=True)
    assert result.columns == ["id", "unit price"]
    with pytest.raises(KeyError, match="typo"):
        columns.drop_columns(items, ["typo"])


def test_filters_handle_null_and_nan(items):
    assert collect_sorted_rows(columns.drop_rows(items, "`a.b` = 'x'"), "id") == [(2,)]
    assert collect_sorted_rows(columns.drop_missing(items, ["unit price"]), "id") == [
        (1,)
    ]
    valid_df, quarantined_df = columns.validate_rows(
        items, {"late": "id > 2", "marked": "`a.b` = 'x'"}
    )
    assert collect_sorted_rows(valid_df, "id") == [(2,)]
    assert collect_sorted_rows(quarantined_df, "id", "reason") == [
        (1, "marked"),
        (3, "late"),
    ]
    with pytest.raises(SparkRuntimeException, match="unit price is missing"):
        columns.require_complete(items).collect()


def test_updates_and_casts_columns(items):
    updated_df = columns.update_where(
        columns.update_where(items, "a.b", "id = 2", "y"), "new", "id = 1", 7
    )
    assert collect_sorted_rows(
        columns.cast_columns(updated_df, {"unit price": "INT"})
    ) == [
        (1, 2, "x", 7),
        (2, None, "y", None),
        (3, None, "x", None),
    ]


def test_tagged_union_splits_back_into_inputs(items):
    union_df = columns.union_with_tag(
        {"full": items, "ids": items.select("id")}, "origin"
    )
    dfs_by_tag = columns.split_by_tag(union_df, "origin", ["full", "ids"])
    assert dfs_by_tag["full"].exceptAll(items).isEmpty()
    assert collect_sorted_rows(dfs_by_tag["ids"]) == [
        (i, None, None) for i in (1, 2, 3)
    ]


def test_semi_anti_and_lookup_joins(items, table):
    notes = table("id INT, note STRING", [(1, "a"), (3, None)])
    assert collect_sorted_rows(
        joins.keep_keys(items, notes.union(notes), ["id"]), "id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(joins.drop_keys(items, notes, ["id"]), "id") == [(2,)]
    expected = [(1, "a"), (2, None), (3, None)]
    assert (
        collect_sorted_rows(
            joins.join_columns(items, notes, ["id"], ["note"]), "id", "note"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            joins.lookup(items, notes, ["id"], strict=False), "id", "note"
        )
        == expected
    )
    with pytest.raises(SparkRuntimeException, match='No entry for {"id":2}'):
        joins.lookup(items, notes, ["id"]).collect()


def test_group_totals_treat_null_as_a_key(items):
    assert collect_sorted_rows(
        joins.with_group_totals(items, ["a.b"], ids="sum(id)"), "ids"
    ) == [(2,), (4,), (4,)]
    assert (
        collect_sorted_rows(joins.with_group_totals(items, [], ids="sum(id)"), "ids")
        == [(6,)] * 3
    )


def test_salts_only_hot_keys(spark):
    df = spark.range(900).selectExpr("id", "IF(id < 300, -1, id) AS k")
    salted_df, replicated_df = joins.salt_hot_keys(
        df, df.select("k").distinct(), ["k"], "id", 50
    )
    assert replicated_df.count() == 600 + 6
    assert salted_df.join(replicated_df, ["k", "shard"]).count() == 900
    assert (
        salted_df.groupBy("k", "shard").count().agg({"count": "max"}).first()[0] < 100
    )


@pytest.mark.parametrize("hot_key", ["7L", "BIGINT(NULL)"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, many_partitions, no_broadcasts, hot_key
):
    df = spark.range(6000).selectExpr(f"IF(id % 3 > 0, {hot_key}, id) AS k", "id")
    prices = spark.range(3000).selectExpr("id AS k", "2 * id AS price")
    joined_df = joins.broadcast_or_salted_join(df, prices, ["k"], "id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(prices, "k", "left")
    )
    partition_sizes = Counter(
        row[-1] for row in joined_df.selectExpr("*", "spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 2000
    assert joins.salted_join(df.limit(0), prices, ["k"], "id").count() == 0
