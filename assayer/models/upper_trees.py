"""Distributed scans that compute split statistics for the large nodes of multiway trees.

Rows are dictionary-encoded once, in blocks, and never rewritten. Each scan routes every block
through the splits known so far. Only large nodes are tracked in a list; their small branches
remain rows of a DataFrame.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayer.execution import pinned, run_concurrently, materialize
from assayer.models.features import Features
from assayer.models.splits import multiway_scores
from assayer.models.thresholds import (
    RANGE_COUNTS_SCHEMA,
    Coded,
    iter_blocks,
    range_counts,
    compute_range_boundaries,
    range_scores,
    value_counts,
)
from assayer.operators.columns import aggregate, union_by_name

Block = Mapping[str, Coded]
RowsByNode = Mapping[int, np.ndarray]

_LEVEL_COUNTS_SCHEMA = (
    "_id BIGINT, feature STRING, value STRING, _class STRING, n BIGINT"
)


class Node(NamedTuple):
    """A large tree node, identified by its index in a list where parents precede their children.

    Each tree starts with a sentinel node that has no parent and a single branch to the root.
    """

    criterion: str
    parent: int | None = None
    branch: str | None = None
    n: int = 0
    feature: str | None = None
    threshold: float | None = None


class EncodedRows:
    """Dictionary-encoded training rows.

    The input holds string and numeric features and a string ``_label``, with no missing values.
    """

    def __init__(self, df: DataFrame, features: Features):
        df = materialize(df)
        self._features = features
        self._fields = df.schema.fields
        self._blocks, boundaries, self._size = run_concurrently(
            df.sparkSession,
            lambda: pinned(df.mapInArrow(_pack_blocks, "block BINARY")),
            lambda: compute_range_boundaries(df, features.numeric),
            df.count,
        )
        self._cuts = boundaries.get(0, {})

    def split_scores(self, nodes: Sequence[Node], node_ids: Sequence[int]) -> DataFrame:
        """Compute :func:`assayer.models.splits.split_scores` for ``node_ids``, keyed by ``_id``.

        Every split is scored, but only the numeric thresholds that could be best are returned.
        """
        features, boundaries = self._features, self._cuts
        # Subsample boundaries by node size: a tenth of the rows needs a tenth of the boundaries.
        strides = {
            node_id: math.ceil(self._size / nodes[node_id].n) for node_id in node_ids
        }

        def count_levels(
            block: Block, node_rows: RowsByNode
        ) -> Iterator[pa.RecordBatch]:
            ids, groups, rows = _concat_node_rows(node_rows)
            label = block["_label"].take(rows)
            for name in features.categorical:
                group_idx, values, classes, n = value_counts(
                    groups, block[name].take(rows), label
                )
                decoded = block[name].values.take(values), label.values.take(classes), n
                columns = [ids[group_idx], pa.repeat(name, len(n)), *decoded]
                yield pa.record_batch(
                    columns, ["_id", "feature", "value", "_class", "n"]
                )

        def count_ranges(
            block: Block, node_rows: RowsByNode
        ) -> Iterator[pa.RecordBatch]:
            ids, groups, rows = _concat_node_rows(node_rows)
            keys = pa.table({"_id": ids})
            label = block["_label"].take(rows)
            for name in features.numeric:
                edges = [
                    boundaries.get(name, [])[strides[i] - 1 :: strides[i]]
                    for i in node_rows
                ]
                yield range_counts(
                    keys, groups, name, block[name].take(rows), label, edges
                )

        scores, keys = [], ["_id", "feature"]
        if features.categorical:
            counts = self._scan(nodes, node_ids, count_levels, _LEVEL_COUNTS_SCHEMA)
            counts = aggregate(counts, [*keys, "value", "_class"], n="sum(n)")
            scores.append(multiway_scores(counts, keys))
        if features.numeric:
            counts = self._scan(
                nodes, node_ids, count_ranges, f"_id BIGINT, {RANGE_COUNTS_SCHEMA}"
            )
            scores.append(range_scores(counts, ["_id"], only_contenders=True))
        return union_by_name(*scores)

    def branch_classes(
        self, nodes: Sequence[Node], parent_ids: Sequence[int]
    ) -> DataFrame:
        """Return the row count, as ``size``, per ``_parent``, ``_branch`` and ``_label``."""

        def count_classes(
            block: Block, node_rows: RowsByNode
        ) -> Iterator[pa.RecordBatch]:
            tables = []
            for node_id, rows in node_rows.items():
                branches = _assign_branches(block, nodes[node_id], rows)
                label = block["_label"].take(rows)
                _, branch_codes, class_codes, n = value_counts(
                    np.zeros_like(rows), branches, label
                )
                decoded = branches.values.take(branch_codes), label.values.take(
                    class_codes
                )
                tables.append(
                    pa.table([np.full(len(n), node_id), *decoded, n], [*keys, "size"])
                )
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

        keys = ["_parent", "_branch", "_label"]
        schema = "_parent BIGINT, _branch STRING, _label STRING, size BIGINT"
        return aggregate(
            self._scan(nodes, parent_ids, count_classes, schema), keys, size="sum(size)"
        )

    def below(self, nodes: Sequence[Node], parent_ids: Sequence[int]) -> DataFrame:
        """Return the rows routed to small branches, with their ``_parent`` and ``_branch``."""
        large_branches = {parent_id: [] for parent_id in parent_ids}
        for node in nodes:
            if node.parent is not None:
                large_branches[node.parent].append(node.branch)

        def extract_rows(
            block: Block, node_rows: RowsByNode
        ) -> Iterator[pa.RecordBatch]:
            small_branch_rows, branch_names = {}, []
            for node_id, rows in node_rows.items():
                branches = _assign_branches(block, nodes[node_id], rows)
                is_small = ~np.isin(
                    branches.codes,
                    [_code(branches, branch) for branch in large_branches[node_id]],
                )
                small_branch_rows[node_id] = rows[is_small]
                branch_names.append(branches.values.take(branches.codes[is_small]))
            ids, groups, rows = _concat_node_rows(small_branch_rows)
            columns = {
                name: col.values.take(col.codes.take(rows))
                for name, col in block.items()
            }
            columns |= {
                "_parent": ids[groups],
                "_branch": pa.concat_arrays(branch_names),
            }
            yield from pa.table(columns).to_batches(max_chunksize=16_384)

        branch_schema = StructType.fromDDL("_parent BIGINT, _branch STRING")
        return self._scan(
            nodes, parent_ids, extract_rows, StructType([*self._fields, *branch_schema])
        )

    def _scan(
        self,
        nodes: Sequence[Node],
        node_ids: Sequence[int],
        process_block: Callable[[Block, RowsByNode], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``process_block`` with each block and its row indices for each of ``node_ids``."""
        nodes, node_ids, path_ids = tuple(nodes), set(node_ids), set()
        for node_id in node_ids:
            while node_id is not None and node_id not in path_ids:
                path_ids.add(node_id)
                node_id = nodes[node_id].parent
        order = sorted(path_ids)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (packed for batch in batches for packed in batch["block"]):
                block = _unpack_block(packed.as_buffer())
                if node_rows := {
                    i: rows
                    for i, rows in _route_rows(block, nodes, order)
                    if i in node_ids
                }:
                    yield from process_block(block, node_rows)

        return self._blocks.mapInArrow(scan_partition, schema)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in iter_blocks(batches):
        columns = [
            pa.DictionaryArray.from_arrays(
                codes.astype(np.min_scalar_type(len(values))), values
            )
            for values, codes in map(Coded.of, table.columns)
        ]
        block = pa.record_batch(columns, table.column_names)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _unpack_block(packed: pa.Buffer) -> Block:
    block = pa.ipc.open_stream(packed).read_next_batch()
    columns = zip(block.column_names, block.columns, strict=True)
    return {
        name: Coded(col.dictionary, col.indices.to_numpy()) for name, col in columns
    }


def _route_rows(
    block: Block, nodes: Sequence[Node], order: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and row indices of each node in ``order`` that has rows in this block."""
    node_rows, branches = {}, {}
    for node_id in order:
        parent_id = nodes[node_id].parent
        if parent_id is None:
            rows = np.arange(len(block["_label"].codes))
        elif parent_id in node_rows:
            if parent_id not in branches:
                branches[parent_id] = _assign_branches(
                    block, nodes[parent_id], node_rows[parent_id]
                )
            code = _code(branches[parent_id], nodes[node_id].branch)
            rows = node_rows[parent_id].compress(branches[parent_id].codes == code)
        else:
            continue
        if len(rows):
            node_rows[node_id] = rows
            yield node_id, rows


def _assign_branches(block: Block, node: Node, rows: np.ndarray) -> Coded:
    """Return the dictionary-encoded branch for each of a node's rows."""
    if node.parent is None:
        return Coded(pa.nulls(1, pa.string()), np.zeros(len(rows), np.uint8))
    column = block[node.feature].take(rows)
    if node.threshold is None:
        return column
    first_high_code = int(
        column.values.to_numpy().searchsorted(node.threshold, "right")
    )
    return Coded(
        pa.array(["high", "low"]), (column.codes < first_high_code).view(np.uint8)
    )


def _code(branches: Coded, branch: str | None) -> int:
    """Return the dictionary code of a branch, or -1 if its level is absent from the block."""
    return 0 if branch is None else branches.values.index(branch).as_py()


def _concat_node_rows(
    node_rows: RowsByNode,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node IDs, each row's index into those IDs, and the concatenated row indices."""
    groups = np.arange(len(node_rows)).repeat(
        [len(rows) for rows in node_rows.values()]
    )
    return (
        np.array(list(node_rows), np.int64),
        groups,
        np.concatenate(list(node_rows.values())),
    )
