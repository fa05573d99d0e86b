"""Scaled MinHash (FracMinHash) text sketches (Broder, 1997; Irber et al., 2022).

A sketch is the sorted array of all shingle hashes in the lowest ``1 / scale`` of the hash range.
Its size grows with the text, and a given shingle is sampled either in every sketch or in none.
Sketches can therefore be merged by union, and containment of a short text is estimated as
accurately in a very long text as in one of equal length. Only sketches built with the same
parameters are comparable.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from assayer.functions.sql import ColumnOrName, as_column, quoted
from assayer.llm.frames import salted_join, with_struct_fields, materialize_parquet
from assayer.llm.texts import to_bytes_list, apply_batch_udf, utf8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1 << 16


def with_sketches(
    docs: DataFrame,
    text_columns: Mapping[str, str] | None = None,
    scale: int = 16,
    shingle_bytes: int = 24,
) -> DataFrame:
    """Add sketch columns, as arrays of non-negative longs, in a single pass.

    ``text_columns`` maps each output column to its source text column (default: ``sketch`` from
    ``text``). Existing columns with the output names are replaced. A shingle is ``shingle_bytes``
    UTF-8 bytes of the text after collapsing whitespace and lowercasing ASCII letters, so scripts
    without spaces need no special handling. With the defaults, a shared 300-byte passage is missed
    with a probability of about 2e-8.

    Identical texts, and therefore duplicate rows, have identical sketches. Texts are never
    truncated, and a text shorter than a shingle counts as one shingle. The sketch is empty if the
    text is null or has no words, and may be empty if it is very short.
    """
    if scale < 2 or shingle_bytes < 8 or shingle_bytes % 8:
        raise ValueError(
            "The scale must be at least 2, and a shingle a multiple of eight bytes"
        )
    text_columns = dict(text_columns or {"sketch": "text"})

    def sketch_text(text: bytes) -> np.ndarray:
        sampled_hashes = [
            hashes[hashes < 2**64 // scale]
            for hashes in _shingle_hashes(text, shingle_bytes)
        ]
        return np.unique(np.concatenate(sampled_hashes or [[]])).astype(np.int64)

    def sketch_batch(rows: pa.ListArray) -> pa.Array:
        encoded_texts = rows.flatten().dictionary_encode()
        sketches = pa.array(
            map(sketch_text, to_bytes_list(encoded_texts.dictionary)),
            pa.list_(pa.int64()),
        )
        column_indices = (
            encoded_texts.indices.to_numpy().reshape(-1, len(text_columns)).T
        )
        return pa.StructArray.from_arrays(
            [sketches.take(indices) for indices in column_indices], list(text_columns)
        )

    fields = ", ".join(f"{quoted(name)}: ARRAY<BIGINT>" for name in text_columns)
    text_array = array(*map(utf8, text_columns.values()))
    return with_struct_fields(
        docs, apply_batch_udf(text_array, f"STRUCT<{fields}>", lambda: sketch_batch)
    )


def merge_sketches(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(as_column(a), as_column(b)))


def merge_sketches_by(
    sketches: DataFrame, by: str, column: str = "sketch"
) -> DataFrame:
    """Merge the sketches in each group, returning one row per ``by`` and ``hash``.

    Returns rows instead of an array because a single source may hold a third of a corpus.
    """
    return sketches.select(
        as_column(by), explode(as_column(column)).alias("hash")
    ).distinct()


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    query = as_column(query)
    reference = as_column(reference)
    return try_divide(size(array_intersect(query, reference)), size(query))


def containment_in_merged(
    sketches: DataFrame,
    merged_rows: DataFrame,
    key: str = "doc_id",
    column: str = "sketch",
) -> DataFrame:
    """Return each row's key and :func:`containment` in the entire :func:`merge_sketches_by` output.

    The merged sketch of a source or corpus may be far too large for an array. The join is salted to
    spread frequent hashes across all tasks. An empty or null sketch gives null. Duplicate rows and
    null keys each produce an output row; other columns are ignored.
    """
    keyed_sketches = sketches.select(
        as_column(key).alias("key"), as_column(column).alias("sketch")
    )
    rows = materialize_parquet(
        keyed_sketches.withColumn("row", monotonically_increasing_id())
    )
    hashes = rows.select("row", explode("sketch").alias("hash"))
    matched_hashes = salted_join(
        hashes, merged_rows.select("hash").distinct(), "hash", "row"
    )
    match_counts = rows.join(matched_hashes.groupBy("row").count(), "row", "left")
    matched_fraction = try_divide(coalesce("count", lit(0)), array_size("sketch"))
    return match_counts.select(
        col("key").alias(key), matched_fraction.alias("containment")
    )


def estimate_jaccard(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of the shingle sets; null if both sketches are empty."""
    a, b = as_column(a), as_column(b)
    intersection_size = size(array_intersect(a, b))
    return try_divide(intersection_size, size(a) + size(b) - intersection_size)


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = transform(as_column(hashes), lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_hashes, ""))


class Fingerprint(NamedTuple):
    """A sketch and a 64-bit hash of its text, used as a fallback when the sketch is empty."""

    sketch: Column
    digest: Column

    def likeness(self, other: "Fingerprint") -> Column:
        """Return :func:`estimate_jaccard`, or digest equality if both sketches are empty."""
        is_equal = (self.digest == other.digest).cast("double")
        return coalesce(estimate_jaccard(self.sketch, other.sketch), is_equal)

    def text(self) -> Column:
        """Return :func:`sketch_to_hex`, or ``=`` plus the hex digest if the sketch is empty."""
        fallback = concat(lit("="), sketch_to_hex(array(self.digest)))
        return when(size(self.sketch) > 0, sketch_to_hex(self.sketch)).otherwise(
            fallback
        )


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes in vectorized batches, mixing in eight bytes at a time."""
    normalized = b" ".join(text.lower().split())
    padded = normalized.ljust(width)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    num_shingles = len(padded) - width + 1 if normalized else 0
    for batch_start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hashes = np.full(
            min(_SHINGLE_BATCH_SIZE, num_shingles - batch_start), _HASH_MULTIPLIER
        )
        for offset in range(batch_start, batch_start + width, 8):
            hashes = (
                hashes ^ uint64_windows[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        yield hashes * _HASH_MULTIPLIER
