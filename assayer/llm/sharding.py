"""Shard by weighted rendezvous hashing over regions, racks and shards (after Weil et al., 2006).

At each level, every child gets an exponentially distributed score from the hash of the key and the
child's name, divided by its weight, and the child with the lowest score is selected. Selection is
therefore proportional to weight, and each score is independent of the child's siblings. Rows never
move between two siblings whose weights are unchanged, and adding a shard in a new region moves rows
only to that shard.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    ln,
    struct,
    transform,
    xxhash64,
)

from assayer.functions.sql import ColumnOrName, as_column, literal_column
from assayer.llm.frames import columns_except, uniform_hash
from assayer.operators.ranking import with_row_number


class Shard(NamedTuple):
    """A leaf of the shard hierarchy, which receives rows in proportion to its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Return equally weighted shards, numbered from 0, filling racks and regions in order."""
    return [
        Shard(
            f"region-{n // (shards_per_rack * racks_per_region)}",
            f"rack-{n // shards_per_rack}",
            n,
        )
        for n in range(num_shards)
    ]


def add_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout with one more shard, placed so that rows move only to the new shard.

    The shard gets its own region, because adding it to an existing region would also move rows to
    the other shards in that region.
    """
    regions = {shard.region for shard in layout}
    racks = {shard[:2] for shard in layout}
    candidate_names = (f"region-{number}" for number in count(len(regions)))
    region = next(name for name in candidate_names if name not in regions)
    number = 1 + max((shard.number for shard in layout), default=-1)
    return [*layout, Shard(region, f"rack-{len(racks)}", number, weight)]


def shard_for_key(key: ColumnOrName, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Shards with weight 0 receive no rows."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ")
    active_shards = [shard for shard in layout if shard.weight != 0]
    if not active_shards or not all(
        0 < shard.weight < math.inf for shard in active_shards
    ):
        raise ValueError("Weights must be finite, not negative and not all 0")

    index_by_path, node_index = {(): 0}, lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in sorted(active_shards):
            weights[shard[:depth]] += shard.weight
        children = [[] for _ in index_by_path]
        for index, (path, weight) in enumerate(weights.items()):
            child = {"name": json.dumps(path), "weight": weight, "index": index}
            children[index_by_path[path[:-1]]].append(child)
        node_index = _select_rendezvous_child(
            as_column(key), _level_literal(children)[node_index]
        )
        index_by_path = {path: index for index, path in enumerate(weights)}
    return literal_column([number for _, _, number in index_by_path])[node_index]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, ``region``, ``rack`` and ``slot`` (its position in the shard).

    Slots are contiguous from 0 and ordered by key hash, which shuffles each shard for training.
    They are computed over row ranges, so no task holds an entire shard. Rows with equal keys,
    including all null keys, share a shard and get consecutive slots. Empty input gives empty
    output. Existing columns with any of the four names are replaced.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        as_column(key).alias("key"),
        shard_for_key(key, layout).alias("shard"),
    )
    numbered_df = with_row_number(
        sharded_df, [xxhash64("key"), "key"], by=["shard"], name="place"
    )
    shard_columns = {
        "region": literal_column({shard.number: shard.region for shard in layout})[
            col("shard")
        ],
        "rack": literal_column({shard.number: shard.rack for shard in layout})[
            col("shard")
        ],
        "shard": col("shard"),
        "slot": col("place") - 1,
    }
    columns = {
        name: col("row")[name] for name in columns_except(df, list(shard_columns))
    } | shard_columns
    return numbered_df.select(*(column.alias(name) for name, column in columns.items()))


def _level_literal(children: list[list[dict]]) -> Column:
    """Encode the children of every node at one level as a single constant column."""
    schema = "ARRAY<ARRAY<STRUCT<name: STRING, weight: DOUBLE, index: INT>>>"
    return from_json(lit(json.dumps(children)), schema)


def _select_rendezvous_child(key: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        score = -ln(uniform_hash(key, child["name"])) / child["weight"]
        return struct(score.alias("wait"), child["index"].alias("index"))

    return array_min(transform(children, score_child))["index"]
