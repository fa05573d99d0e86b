import json
import math
import struct
from collections import Counter
from functools import partial

import pytest
import xxhash

from assayer.llm.sharding import (
    Shard,
    assign_shards,
    add_shard,
    build_uniform_layout,
    shard_for_key,
)
from tests.support import collect_sorted_rows

NUM_KEYS = 40_000


def count_shard_moves(spark, old_layout, new_layout):
    pair_counts = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", old_layout), shard_for_key("id", new_layout))
        .count()
    )
    return {
        (old, new): count for old, new, count in pair_counts.collect() if old != new
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard("east", "a", 10, 3),
        Shard("east", "a", 11, 1),
        Shard("east", "b", 12, 0),
        Shard("west", "a", 13, 0.5),
        Shard("west", "b", 14, 5.5),
    ]
    counts = dict(
        spark.range(NUM_KEYS).groupBy(shard_for_key("id", layout)).count().collect()
    )
    expected = {
        shard.number: NUM_KEYS * shard.weight / 10 for shard in layout if shard.weight
    }
    assert counts == pytest.approx(expected, rel=0.07)
    assert not count_shard_moves(spark, layout, layout[::-1])


def test_adding_region_moves_rows_only_to_new_shard(spark):
    moves = count_shard_moves(spark, build_uniform_layout(8), build_uniform_layout(9))
    assert {new for _, new in moves} == {8}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 9, rel=0.07)


@pytest.mark.parametrize("shards", range(1, 17))
def test_add_shard_does_not_move_rows_between_existing_shards(spark, shards):
    layout = build_uniform_layout(shards)
    moves = count_shard_moves(spark, layout, add_shard(layout))
    assert {new for _, new in moves} == {shards}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / (shards + 1), rel=0.07)


def test_placement_matches_reference_rendezvous_hashing(spark):
    layout = [
        shard._replace(weight=1 + shard.number % 3)
        for shard in build_uniform_layout(11)
    ]

    def rendezvous_score(key, path):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        uniform = (
            (xxhash.xxh64_intdigest(json.dumps(path).encode(), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform) / sum(
            x.weight for x in layout if x[: len(path)] == path
        )

    def select_shard(key, path=()):
        children = {
            shard[: len(path) + 1] for shard in layout if shard[: len(path)] == path
        }
        return (
            path[2]
            if len(path) == 3
            else select_shard(key, min(children, key=partial(rendezvous_score, key)))
        )

    actual = collect_sorted_rows(
        spark.range(-200, 200), "id", shard_for_key("id", layout)
    )
    assert actual == [(key, select_shard(key)) for key in range(-200, 200)]


def test_rebalancing_moves_rows_only_into_reweighted_subtrees(spark):
    layout = build_uniform_layout(12)
    shifted_layout = [
        layout[0]._replace(weight=1.5),
        layout[1]._replace(weight=0.5),
        *layout[2:],
    ]
    assert set(count_shard_moves(spark, layout, shifted_layout)) == {(1, 0)}
    upweighted_layout = [layout[0]._replace(weight=2), *layout[1:]]
    assert all(
        new < 4 for _, new in count_shard_moves(spark, layout, upweighted_layout)
    )


def test_slots_are_contiguous_with_hot_and_null_keys(documents, many_partitions):
    keys = [*range(300), *[7] * 200, *[None] * 100]
    sharded_df = assign_shards(
        documents([(key, None) for key in keys]), build_uniform_layout(8)
    )
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "rack", "place")
    shard_sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (s, slot) for s in range(8) for slot in range(shard_sizes[s])
    ]
    assert Counter(row[2] for row in rows) == Counter(keys)
    assert len({(row[0], row[2]) for row in rows}) == len(set(keys))
    assert all(row[3:] == (f"rack-{row[0] // 2}", "extra") for row in rows)


def test_handles_empty_input_and_rejects_invalid_layouts(documents):
    assert assign_shards(documents([]), build_uniform_layout(8)).count() == 0
    for layout in (
        [],
        [Shard("a", "a", 0, -1)],
        [Shard("a", "a", 0), Shard("b", "b", 0)],
    ):
        with pytest.raises(ValueError):
            shard_for_key("doc_id", layout)
