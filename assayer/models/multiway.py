"""Fully grown, exact classification trees with multiway and threshold splits.

Spark splits all large nodes together, one level at a time. Once a node is small enough, a single
task grows its entire subtree (Panda et al., 2009). Both phases use the same split selection rule.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.execution import pinned, broadcast_if_small
from assayer.functions.sql import quoted
from assayer.models.features import Features
from assayer.models.thresholds import (
    TIE_TOLERANCE,
    Coded,
    run_starts,
    binary_split_losses,
)
from assayer.models.upper_trees import EncodedRows, Node
from assayer.operators.columns import (
    aggregate,
    derive_columns,
    drop_missing,
    union_by_name,
)
from assayer.operators.joins import join_summary
from assayer.operators.ranking import with_row_number
from assayer.sources.literals import from_rows

Criterion = Literal["gini", "error_rate"]

TASK_ROWS = 65_536
_NODE_KEY = ["_criterion", "_node"]
_CHILD_KEY = ["_parent", "_branch"]
_NODE_SCHEMA = """criterion STRING, node STRING, branch STRING, n BIGINT, predicted STRING, errors BIGINT,
            feature STRING, threshold DOUBLE"""


def fit_multiway_trees(
    df: DataFrame,
    label: str,
    features: Features,
    criteria: Sequence[Criterion] = ("gini",),
) -> DataFrame:
    """Fit one tree per criterion on the rows with no missing values, and return one row per node.

    A node is split until it is pure or no candidate from :func:`split_scores` has at least two
    branches. The split with the lowest score is chosen, even if it has no gain; ties are broken by
    lowest Gini impurity, then feature name, then threshold.

    ``node`` is the path of branch positions from the root, such as ``1.3.2``, and ``branch`` is the
    categorical level, or ``low`` or ``high``, that leads to it. ``predicted`` is the node's majority
    class (the smallest on ties), and ``errors`` counts its misclassified rows. Levels and classes
    are compared as strings.
    """
    features.check_label(label)
    complete_df = drop_missing(df, [label, *features.names]).selectExpr(
        *(f"STRING({quoted(name)}) AS {quoted(name)}" for name in features.categorical),
        *(f"DOUBLE({quoted(name)}) AS {quoted(name)}" for name in features.numeric),
        f"STRING({quoted(label)}) AS _label",
    )
    encoded_rows = EncodedRows(complete_df, features)
    nodes = _grow_large_nodes(encoded_rows, criteria)
    parent_ids = [
        node_id
        for node_id, x in enumerate(nodes)
        if x.parent is None or x.feature is not None
    ]
    children_df = _with_node_paths(
        _summarize_children(encoded_rows.branch_classes(nodes, parent_ids)),
        nodes,
        parent_ids,
    )
    schema = StructType.fromDDL(_NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_subtree_table(table: pa.Table) -> pa.Table:
        levels = [
            pa.table(level, schema=arrow_schema)
            for level in _grow_subtree(table, features)
        ]
        return pa.concat_tables(levels).combine_chunks()

    small_nodes_df = broadcast_if_small(
        children_df.where(f"n <= {TASK_ROWS}").select(*_CHILD_KEY, *_NODE_KEY)
    )
    subtree_rows_df = join_summary(
        encoded_rows.below(nodes, parent_ids), small_nodes_df, _CHILD_KEY, "inner"
    )
    subtrees_df = subtree_rows_df.groupBy(*_NODE_KEY).applyInArrow(
        build_subtree_table, schema
    )
    splits_df = from_rows(
        df.sparkSession,
        [
            (x.parent, x.branch, x.feature, x.threshold)
            for x in nodes
            if x.parent is not None
        ],
        "_parent BIGINT, _branch STRING, feature STRING, threshold DOUBLE",
    )
    large_nodes_df = join_summary(children_df, splits_df, _CHILD_KEY, "inner").select(
        *_NODE_KEY, "_branch", *schema.names[3:]
    )
    return union_by_name(subtrees_df, large_nodes_df.toDF(*schema.names))


def _grow_large_nodes(
    encoded_rows: EncodedRows, criteria: Sequence[Criterion]
) -> list[Node]:
    """Return a sentinel parent for each root, then the nodes too large for one task, by level."""
    nodes = [Node(criterion) for criterion in criteria]
    parent_ids = list(range(len(nodes)))
    while parent_ids:
        large_nodes_df = _summarize_children(
            encoded_rows.branch_classes(nodes, parent_ids)
        ).where(f"n > {TASK_ROWS}")
        impure_ids = []
        for parent, branch, n, _, errors in large_nodes_df.collect():
            if errors:
                impure_ids.append(len(nodes))
            nodes.append(Node(nodes[parent].criterion, parent, branch, n))
        splits_by_node = defaultdict(list)
        if impure_ids:
            for split in (
                encoded_rows.split_scores(nodes, impure_ids)
                .where("branches > 1")
                .collect()
            ):
                splits_by_node[split["_id"]].append(split)
        for node_id, candidates in splits_by_node.items():
            best = _best_split(candidates, nodes[node_id].criterion)
            nodes[node_id] = nodes[node_id]._replace(
                feature=best.feature, threshold=best.threshold
            )
        parent_ids = list(splits_by_node)
    return nodes


def _summarize_children(classes: DataFrame) -> DataFrame:
    return aggregate(
        classes,
        _CHILD_KEY,
        n="sum(size)",
        predicted="min(struct(-size, _label))._label",
        errors="sum(size) - max(size)",
    )


def _best_split(candidates: list[Row], criterion: Criterion) -> Row:
    for metric in ("gini" if criterion == "gini" else "error_rate", "gini"):
        min_score = min(split[metric] for split in candidates)
        candidates = [
            split for split in candidates if split[metric] < min_score + TIE_TOLERANCE
        ]
    return min(candidates, key=lambda split: (split.feature, split.threshold))


def _with_node_paths(
    children_df: DataFrame, nodes: Sequence[Node], parent_ids: Sequence[int]
) -> DataFrame:
    """Add the ``_criterion`` and ``_node`` (path) columns to the children of ``parent_ids``."""
    spark = children_df.sparkSession
    split_types = [
        (node_id, nodes[node_id].threshold is not None) for node_id in parent_ids
    ]
    children_df = pinned(children_df).join(
        from_rows(spark, split_types, "_parent BIGINT, _is_two_way BOOLEAN"), "_parent"
    )
    children_df = derive_columns(
        children_df, _is_high="_is_two_way AND _branch = 'high'"
    )
    children_df = pinned(
        with_row_number(children_df, ["_is_high", "_branch"], ["_parent"], "_place")
    )
    large_nodes = (
        children_df.where(f"n > {TASK_ROWS}").select(*_CHILD_KEY, "_place").collect()
    )
    positions = {(parent, branch): position for parent, branch, position in large_nodes}
    prefixes = []
    for node in nodes:
        is_sentinel = node.parent is None
        prefixes.append(
            ""
            if is_sentinel
            else f"{prefixes[node.parent]}{positions[node.parent, node.branch]}."
        )
    paths = [
        (node_id, nodes[node_id].criterion, prefixes[node_id]) for node_id in parent_ids
    ]
    paths = from_rows(spark, paths, "_parent BIGINT, _criterion STRING, _prefix STRING")
    return derive_columns(
        children_df.join(paths, "_parent"), _node="concat(_prefix, _place)"
    )


def _grow_subtree(table: pa.Table, features: Features) -> Iterator[list]:
    """Grow one node's subtree breadth-first, yielding the output columns for each level.

    A *cell* is a distinct (feature, value) pair; cells are numbered in sorted order. ``node_ids``
    maps each row to its node in the current level.
    """
    names = sorted(features.names)
    values, codes = zip(*(Coded.of(table[name]) for name in names), strict=True)
    cell_to_feature = np.arange(len(names)).repeat(
        [len(distinct) for distinct in values]
    )
    cells = np.column_stack(codes) + cell_to_feature.searchsorted(range(len(names)))
    is_numeric = np.isin(names, features.numeric)
    n_cells = len(cell_to_feature)
    thresholds = _concat_with_nulls(values, is_numeric, pa.float64())
    branch_names = _concat_with_nulls(
        [*values, pa.array(["low", "high"])], [*~is_numeric, True], pa.string()
    )
    cell_feature_names = pa.array(names).take(cell_to_feature)
    classes, labels = Coded.of(table["_label"])
    criterion = table["_criterion"][0].as_py()
    node_paths, branches = (
        table[name][:1].cast(pa.string()) for name in ("_node", "_branch")
    )

    node_ids = np.zeros(len(table), np.int64)
    while len(node_paths):
        node_sizes, predicted, errors = _class_totals(node_ids, labels, len(classes))
        node_ids, cells, labels = _filter_arrays(
            errors[node_ids] > 0, node_ids, cells, labels
        )
        best_cells = _best_split_cells(
            node_ids, cells, labels, node_sizes, cell_to_feature, is_numeric, criterion
        )
        split_cells = pa.array(best_cells, mask=best_cells == n_cells)
        node_cols = node_paths, branches, node_sizes, classes.take(predicted), errors
        split_cols = cell_feature_names.take(split_cells), thresholds.take(split_cells)
        yield [pa.repeat(criterion, len(node_paths)), *node_cols, *split_cols]

        node_ids, cells, labels = _filter_arrays(
            best_cells[node_ids] < n_cells, node_ids, cells, labels
        )
        split_features = cell_to_feature[best_cells[node_ids]]
        row_cells = cells[np.arange(len(node_ids)), split_features]
        branch_ids = np.where(
            is_numeric[split_features],
            n_cells + (row_cells > best_cells[node_ids]),
            row_cells,
        )
        child_keys, node_ids = np.unique(
            node_ids * len(branch_names) + branch_ids, return_inverse=True
        )
        parent_ids, branch_ids = np.divmod(child_keys, len(branch_names))
        positions = pa.array(
            np.arange(len(parent_ids)) - parent_ids.searchsorted(parent_ids) + 1
        )
        node_paths = pc.binary_join_element_wise(
            node_paths.take(parent_ids), positions.cast(pa.string()), "."
        )
        branches = branch_names.take(branch_ids)


def _concat_with_nulls(
    values: Sequence[pa.Array], keep_mask: Sequence[bool], kind: pa.DataType
) -> pa.Array:
    """Concatenate the arrays as type ``kind``, with nulls for those where ``keep_mask`` is false."""
    parts = zip(values, keep_mask, strict=True)
    return pa.concat_arrays(
        [x.cast(kind) if keep else pa.nulls(len(x), kind) for x, keep in parts]
    )


def _filter_arrays(kept: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(kept)
    return [array.take(indices, axis=0) for array in arrays]


def _class_totals(
    node_ids: np.ndarray, labels: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return each node's row count, majority class (the smallest on ties) and error count."""
    pairs, counts = np.unique(node_ids * n_classes + labels, return_counts=True)
    nodes, classes = np.divmod(pairs, n_classes)
    starts = run_starts(nodes)
    node_sizes = np.add.reduceat(counts, starts)
    majority_counts = np.maximum.reduceat(counts, starts)
    nodes, classes = _filter_arrays(counts == majority_counts[nodes], nodes, classes)
    return node_sizes, classes[run_starts(nodes)], node_sizes - majority_counts


def _best_split_cells(
    node_ids: np.ndarray,
    cells: np.ndarray,
    labels: np.ndarray,
    node_sizes: np.ndarray,
    cell_to_feature: np.ndarray,
    is_numeric: np.ndarray,
    criterion: Criterion,
) -> np.ndarray:
    """Return the cell that identifies each node's best split, or the cell count if it has none."""
    best_cells = np.full(len(node_sizes), len(cell_to_feature))
    if not len(node_ids):
        return best_cells
    cell_bits = len(cell_to_feature).bit_length()
    class_bits = int(labels.max()).bit_length()
    row_keys = (node_ids << cell_bits + class_bits | labels)[:, None]
    candidates = []
    for feature_mask, score_splits in (
        (~is_numeric, _categorical_splits),
        (is_numeric, _threshold_splits),
    ):
        if feature_mask.any():
            keys = cells.compress(feature_mask, axis=1) << class_bits | row_keys
            keys, counts = np.unique(keys, return_counts=True)
            points = keys >> class_bits
            segments = (points >> cell_bits) * len(is_numeric) + cell_to_feature[
                points & 2**cell_bits - 1
            ]
            entry_idx, *losses = score_splits(
                segments, points, keys & 2**class_bits - 1, counts
            )
            candidates.append((points[entry_idx], *losses))
    points, gini_loss, error_loss = map(np.concatenate, zip(*candidates, strict=True))

    nodes = points >> cell_bits
    tied_idx = np.arange(len(points))
    for loss in (gini_loss if criterion == "gini" else error_loss, gini_loss):
        scores = loss[tied_idx] / node_sizes[nodes]
        min_scores = np.ones(len(node_sizes))
        np.minimum.at(min_scores, nodes, scores)
        tied_idx, nodes = _filter_arrays(
            scores < min_scores[nodes] + TIE_TOLERANCE, tied_idx, nodes
        )
    np.minimum.at(best_cells, nodes, points[tied_idx] & 2**cell_bits - 1)
    return best_cells


def _categorical_splits(
    segments: np.ndarray, points: np.ndarray, classes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return an entry index, Gini loss and error count per multiway split with 2 or more branches.

    Each input entry is the row count for one class at a *point*, which is a (node, cell) pair. A
    *segment* is a (node, feature) pair.
    """
    branch_starts = run_starts(points)
    branch_sizes, sum_squares = (
        np.add.reduceat(x, branch_starts) for x in (counts, counts**2)
    )
    segment_starts = run_starts(segments[branch_starts])
    gini_loss = np.add.reduceat(
        branch_sizes - sum_squares / branch_sizes, segment_starts
    )
    error_loss = np.add.reduceat(
        branch_sizes - np.maximum.reduceat(counts, branch_starts), segment_starts
    )
    return _filter_arrays(
        np.diff(segment_starts, append=len(branch_starts)) > 1,
        branch_starts[segment_starts],
        gini_loss,
        error_loss,
    )


def _threshold_splits(
    segments: np.ndarray, points: np.ndarray, classes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Like :func:`_categorical_splits`, for binary splits between adjacent points in a segment."""
    last_low_idx = np.flatnonzero(
        (points[1:] != points[:-1]) & (segments[1:] == segments[:-1])
    )
    return [last_low_idx, *binary_split_losses(segments, classes, counts, last_low_idx)]
