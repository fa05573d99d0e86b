"""Utilities for UTF-8 text in Arrow batches: size-bounded slicing, tokenization and shingling."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_replace, trim

from assayer.functions.sql import ColumnOrName, as_column

HASH_SEED = 42
SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the distinct words, their indices in order, and counts per text."""

    distinct: pa.BinaryArray
    indices: np.ndarray
    per_text: np.ndarray


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(null_to_empty(text), r"[\t-\r ]{2,}|[\t-\r]", " "))


def apply_batch_udf(
    column: Column,
    result_type: str,
    fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply a Python function to slices of a non-null binary or array column.

    ``fn_factory`` runs once per task and returns the function, which may hold lookup tables and
    caches.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = fn_factory()
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                yield batch_fn(batch[row_slice])

    # Nondeterministic so the optimizer won't inline the UDF into every filter and column using it.
    return arrow_udf(process_batches, result_type).asNondeterministic()(column)


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``slice_bytes`` each, to bound a task's memory usage."""
    starts = np.flatnonzero(
        np.diff(_byte_offsets(values)[:-1] // slice_bytes, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's offsets, including the end offset, and its concatenated bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def unflatten_binary(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from offsets and bytes; the inverse of :func:`flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - offsets[:-1].repeat(sizes)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that marks positions inside any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:-1] > 0


def find_word_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's offset in the concatenated bytes, and each text's first word index."""
    offsets, data = flatten_binary(texts)
    is_space = (data == 32) | (data - 9 < 5)
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    return starts, np.searchsorted(starts, offsets)


def drop_words(
    texts: pa.Array, word_starts: np.ndarray, drop_mask: np.ndarray
) -> pa.StringArray:
    """Remove the words selected by ``drop_mask``, along with their trailing whitespace.

    ``word_starts`` holds the byte offsets returned by :func:`find_word_starts`.
    """
    offsets, data = flatten_binary(texts)
    drop_indices = np.flatnonzero(drop_mask)
    starts = word_starts[drop_indices]
    next_starts = np.append(word_starts, len(data))[drop_indices + 1]
    ends = np.minimum(next_starts, offsets[np.searchsorted(offsets, starts, "right")])
    sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    filtered_data = data[(np.arange(len(sizes)) % 2 == 0).repeat(sizes)]
    offset_shifts = sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return unflatten_binary(offsets - offset_shifts, filtered_data).view(pa.string())


def split_words(texts: pa.Array, lower_case: bool = False) -> TokenizedTexts:
    """Split binary texts on ASCII whitespace; ``lower_case`` affects only ASCII letters."""
    strings = texts.cast(pa.binary()).view(pa.string())
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower_case else strings
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
    word_counts = np.diff(
        sizes_to_offsets(is_word)[sizes_to_offsets(tokens.value_lengths().to_numpy())]
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hashes_of(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value, bit-identical to Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` words, ASCII-lowercased and joined by spaces.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_size, len(words)))),
        strict=False
    )
    return hashes_of(map(b" ".join, shingles))


def _byte_offsets(values: pa.Array) -> np.ndarray:
    """Return the byte offset of each binary, numeric or list value, followed by the total size."""
    if pa.types.is_list(values.type):
        return _byte_offsets(values.flatten())[
            sizes_to_offsets(values.value_lengths().to_numpy())
        ]
    if pa.types.is_primitive(values.type):
        return np.arange(len(values) + 1) * values.type.byte_width
    return sizes_to_offsets(pc.binary_length(values).to_numpy())
