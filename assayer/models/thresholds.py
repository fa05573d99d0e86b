"""Exact scores of binary splits, computed on NumPy arrays.

Each group's values of a feature are partitioned into ranges of about ``ROWS_PER_RANGE`` rows. For
each range, every block of rows emits its counts within the range and its class totals below and
above it. A single task can then score all thresholds in that range. The range boundaries come
from a sample and do not affect the scores.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayer.functions.sql import quoted, quote_identifiers
from assayer.operators.columns import aggregate

TIE_TOLERANCE = 1e-12
BLOCK_ROWS = 262_144
ROWS_PER_RANGE = 262_144
RANGE_COUNTS_SCHEMA = """
    feature STRING, _range BIGINT, _values ARRAY<DOUBLE>, _labels ARRAY<BIGINT>,
    _counts ARRAY<BIGINT>, _classes ARRAY<STRING>, _below ARRAY<BIGINT>, _above ARRAY<BIGINT>"""
_SAMPLES_PER_RANGE = 32
_SCORES_SCHEMA = (
    "feature STRING, threshold DOUBLE, branches BIGINT, gini DOUBLE, error_rate DOUBLE"
)


class Coded(NamedTuple):
    """A dictionary-encoded column: distinct values in ascending order, and an index per row."""

    values: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "Coded":
        """Dictionary-encode a column that has no nulls. Strings sort in byte order."""
        # Normalise -0.0 to 0.0, as Arrow treats them as distinct values.
        column = pc.add(column, 0.0) if pa.types.is_floating(column.type) else column
        values = column.unique().sort()
        return cls(values, pc.index_in(column, values).to_numpy())

    def take(self, indices: np.ndarray) -> "Coded":
        """Select the rows at ``indices``, keeping the same dictionary."""
        return Coded(self.values, self.codes.take(indices))


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``BLOCK_ROWS`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def compute_range_boundaries(
    df: DataFrame, numeric_cols: Sequence[str], group_sql: str = "0"
) -> dict[int, Mapping[str, list[float]]]:
    """Estimate the upper bounds of each feature's ranges for each large ``group_sql`` group."""
    step = min(_SAMPLES_PER_RANGE, ROWS_PER_RANGE)
    boundary_exprs = {
        f"_ends{i}": f"""filter(sort_array(collect_list(DOUBLE({quoted(name)}))),
                                    (value, place) -> place % {step} = {step - 1})"""
        for i, name in enumerate(numeric_cols)
    }
    sample_df = df.sample(step / ROWS_PER_RANGE, seed=0)
    sample_df = sample_df.selectExpr(
        *quote_identifiers(numeric_cols), f"{group_sql} AS _group"
    )
    boundaries_df = aggregate(
        sample_df, ["_group"], _size="count(*)", **boundary_exprs
    ).filter(f"_size >= {step}")
    return {
        key: dict(zip(numeric_cols, bounds, strict=True))
        for key, _, *bounds in boundaries_df.collect()
    }


def value_counts(
    group_ids: np.ndarray, column: Coded, label: Coded
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (group, value code, class code) combinations and their counts."""
    n_values = len(column.values)
    n_classes = len(label.values)
    keys = (group_ids * n_values + column.codes) * n_classes + label.codes
    if keys.max(initial=0) < 2 * len(keys):
        counts = np.bincount(keys)
        keys = np.flatnonzero(counts)
        counts = counts[keys]
    else:
        keys, counts = np.unique(keys, return_counts=True)
    group_value_keys, classes = np.divmod(keys, n_classes)
    return *np.divmod(group_value_keys, n_values), classes, counts


def range_counts(
    keys: pa.Table,
    group_ids: np.ndarray,
    feature: str,
    column: Coded,
    label: Coded,
    boundaries: Sequence[Sequence[float]],
) -> pa.RecordBatch:
    """Return a block's ``RANGE_COUNTS_SCHEMA`` row per group and range, including empty ranges.

    ``group_ids`` holds each row's index into ``keys`` and ``boundaries``.
    """
    values = column.values.to_numpy()
    n_classes = len(label.values)
    group_ids, codes, labels, counts = value_counts(group_ids, column, label)
    upper_bounds = [sorted({*bounds, np.inf}) for bounds in boundaries]
    range_groups = np.arange(len(upper_bounds)).repeat(
        [len(bounds) for bounds in upper_bounds]
    )
    end_keys = range_groups * len(values) + values.searchsorted(
        np.concatenate(upper_bounds), "right"
    )
    entry_offsets = np.append(
        0, (group_ids * len(values) + codes).searchsorted(end_keys)
    )

    class_counts = np.zeros(len(range_groups) * n_classes, np.int64)
    class_offsets = np.arange(len(range_groups) + 1) * n_classes
    np.add.at(
        class_counts, class_offsets[:-1].repeat(np.diff(entry_offsets)) + labels, counts
    )
    class_counts = class_counts.reshape(-1, n_classes)
    starts = run_starts(range_groups)
    cumulative = class_counts.cumsum(axis=0) - _sum_of_prior_runs(class_counts, starts)
    by_entry = {"_values": values[codes], "_labels": labels, "_counts": counts}
    by_class = {
        "_classes": label.values.take(np.arange(class_counts.size) % n_classes).cast(
            pa.string()
        ),
        "_below": (cumulative - class_counts).ravel(),
        "_above": (
            np.add.reduceat(class_counts, starts)[range_groups] - cumulative
        ).ravel(),
    }
    columns = {
        name: keys[name].take(range_groups).combine_chunks()
        for name in keys.column_names
    }
    columns["feature"] = pa.repeat(feature, len(range_groups))
    columns["_range"] = np.arange(len(range_groups)) - starts[range_groups]
    for offsets, arrays in ((entry_offsets, by_entry), (class_offsets, by_class)):
        columns |= {
            name: pa.ListArray.from_arrays(offsets, x) for name, x in arrays.items()
        }
    return pa.record_batch(columns)


def range_scores(
    counts_df: DataFrame, by: Sequence[str], only_contenders: bool = False
) -> DataFrame:
    """Score every binary split of each group from the :func:`range_counts` of all blocks.

    With ``only_contenders``, all splits are still scored, but each range returns only those tied
    for best, either by Gini impurity or by error rate and then Gini impurity.
    """

    def score_splits(table: pa.Table) -> pa.Table:
        thresholds, gini, error_rate = _score_range(table)
        indices = (
            _best_split_candidates(gini, error_rate)
            if only_contenders
            else np.arange(len(gini))
        )
        scores = {
            "threshold": thresholds[indices],
            "branches": np.full(len(indices), 2),
        }
        scores |= {"gini": gini[indices], "error_rate": error_rate[indices]}
        return pa.table(
            {x: table[x].take(np.zeros_like(indices)) for x in (*by, "feature")}
            | scores
        )

    schema = StructType(
        [*(counts_df.schema[name] for name in by), *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    return counts_df.groupBy(*quote_identifiers(by), "feature", "_range").applyInArrow(
        score_splits, schema
    )


def binary_split_losses(
    segments: np.ndarray,
    classes: np.ndarray,
    counts: np.ndarray,
    split_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each split's Gini impurity times row count, and its number of misclassified rows.

    A row is misclassified if it is not in the majority class of its side. Entry ``i`` represents
    ``counts[i]`` rows of one class, and entries are sorted by segment, then value. Each split
    divides a segment after an entry in ``split_indices``, which must not be the segment's last.
    """
    order = classes.astype(np.min_scalar_type(classes.max())).argsort(kind="stable")
    sorted_counts = counts[order]
    starts = run_starts(classes[order], segments[order])
    prefix_counts = np.empty_like(counts)
    suffix_counts = np.empty_like(counts)
    prefix_counts[order] = cumulative = sorted_counts.cumsum() - _sum_of_prior_runs(
        sorted_counts, starts
    )
    totals = np.add.reduceat(sorted_counts, starts).repeat(
        np.diff(starts, append=len(sorted_counts))
    )
    suffix_counts[order] = totals - cumulative + sorted_counts
    left = _side_losses(segments, counts, prefix_counts, split_indices)
    right = _side_losses(
        segments[::-1],
        counts[::-1],
        suffix_counts[::-1],
        len(counts) - 2 - split_indices,
    )
    return left[0] + right[0], left[1] + right[1]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def _side_losses(
    segments: np.ndarray,
    counts: np.ndarray,
    class_cumsum: np.ndarray,
    end_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the losses of the segment prefixes ending at ``end_indices`` from running counts."""
    starts = run_starts(segments)
    increments = counts * (2.0 * class_cumsum - counts)
    prior_rows = _sum_of_prior_runs(counts, starts)
    sum_squares = (increments.cumsum() - _sum_of_prior_runs(increments, starts))[
        end_indices
    ]
    total = counts.cumsum()[end_indices]
    size = total - prior_rows[end_indices]
    # No class count in an earlier segment exceeds ``prior_rows``, so a single running maximum
    # works across all segments.
    return (
        size - sum_squares / size,
        total - np.maximum.accumulate(prior_rows + class_cumsum)[end_indices],
    )


def _sum_of_prior_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of the values in all preceding runs."""
    sums = np.add.reduceat(values, starts)
    return (sums.cumsum(axis=0) - sums).repeat(
        np.diff(starts, append=len(values)), axis=0
    )


def _score_range(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one range's thresholds in ascending order, with their Gini impurity and error rate."""
    values, labels, counts, below, above = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("_values", "_labels", "_counts", "_below", "_above")
    )
    # Class codes are local to each block, so remap them to a shared encoding.
    entries_per_block, classes_per_block = (
        pc.list_value_length(table[x]).to_numpy() for x in ("_labels", "_classes")
    )
    classes = Coded.of(pc.list_flatten(table["_classes"])).codes
    labels = classes[
        (classes_per_block.cumsum() - classes_per_block).repeat(entries_per_block)
        + labels
    ]
    below, above = (
        np.bincount(classes, totals).astype(np.int64) for totals in (below, above)
    )

    classes_below = np.flatnonzero(below)
    classes_above = np.flatnonzero(above)
    order = values.argsort()
    values = values[order]
    labels = np.concatenate([classes_below, labels[order], classes_above])
    counts = np.concatenate([below[classes_below], counts[order], above[classes_above]])
    run_ends = np.append(run_starts(values), len(values))[1:] - 1
    if not len(classes_above):
        run_ends = run_ends[:-1]
    impurity, errors = binary_split_losses(
        np.zeros_like(counts), labels, counts, len(classes_below) + run_ends
    )
    return values[run_ends], impurity / counts.sum(), errors / counts.sum()


def _best_split_candidates(gini: np.ndarray, error_rate: np.ndarray) -> np.ndarray:
    """Return the indices of the splits tied for best by Gini, or by error rate and then Gini.

    Splits with identical scores are deduplicated, keeping the first.
    """
    min_error = error_rate.min(initial=1)
    gini_at_min_error = gini[error_rate == min_error].min(initial=1)
    is_best_by_error = (error_rate < min_error + TIE_TOLERANCE) & (
        gini < gini_at_min_error + TIE_TOLERANCE
    )
    candidates = np.flatnonzero(
        is_best_by_error | (gini < gini.min(initial=1) + TIE_TOLERANCE)
    )
    _, first_indices = np.unique(
        np.stack([gini[candidates], error_rate[candidates]]), axis=1, return_index=True
    )
    return candidates[first_indices]
