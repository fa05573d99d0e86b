"""Exact substring deduplication using fixed-size anchor blocks.

Each text is split into consecutive blocks of half the minimum repeat length, so every occurrence of
a repeat contains a complete block. These anchor blocks form the index, which is probed with a
sliding window of the same size at every word. Only matched anchors can be part of a repeat.

Matched anchors are then extended. Pairwise comparison would be quadratic for a passage shared by
many texts, so each anchor is instead extended to the minimum repeat length with every split of
words to its left and right, and identical extensions are grouped by their 128-bit digest.
Overlapping matches are merged into maximal repeats.

Keys are shuffled as packed arrays to partitions of bounded size, and matches are shuffled the same
way to their text's partition. Repeats within one slice of a task's texts are resolved locally
(``is_settled``), so a frequent passage is sent to its partition only once per slice.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from assayer.execution import get_task_count
from assayer.functions.sql import as_column
from assayer.llm.frames import columns_except, materialize_parquet
from assayer.llm.texts import (
    to_bytes_list,
    covered,
    unflatten_binary,
    flatten_binary,
    hashes_of,
    sizes_to_offsets,
    positions_in_runs,
    slice_by_bytes,
    split_words,
    utf8,
    drop_words,
    find_word_starts,
)
from assayer.operators.joins import broadcast_or_salted_join

# Approximate amount of input text whose keys go to one index partition.
PART_BYTES = 16 << 20

# Cap the task count at this multiple of the session's shuffle partitions. Beyond the cap, each task
# processes several index partitions in sequence.
_PARTITIONS_PER_CORE = 4
_TEXT_KEY = ["high", "low"]
_MESSAGE_SCHEMA = "part INT, entries BINARY, probes BINARY"
_POSITIONS_SCHEMA = "high BIGINT, low BIGINT, places ARRAY<INT>"
_REMOVAL_SCHEMA = "STRUCT<n_words: BIGINT, n_removed: BIGINT, kept_text: STRING>"
_POSITION_DTYPE = np.dtype([("high", "<i8"), ("low", "<i8"), ("place", "<i4")])
_ANCHOR_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("is_settled", "?"), ("key", "<u4")])
_EXTENSION_DTYPE = np.dtype(
    [*_POSITION_DTYPE.descr, ("is_settled", "?"), ("key", "V16")]
)
_NO_PROBES = np.empty(0, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs at another position.

    Adds ``repeats`` (the removed spans as zero-based word offsets, with ``end`` exclusive),
    ``n_words``, ``n_removed`` and ``kept_text``, which preserves the original spacing. Words must
    match exactly, but the whitespace between them is ignored. All occurrences are removed,
    including overlapping ones within a text, and all are detected on the original input.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Duplicate
    rows count as repeats too. Texts are never truncated. The id may be null or non-unique; it is
    only used as a join salt to spread copies of the same text across tasks.
    """
    if min_words < 1:
        raise ValueError("A repeat must have at least one word")
    text = utf8(text_column)
    rows = docs.select(
        struct("*").alias("row"),
        as_column(id_column).alias("id"),
        *(xxhash64(lit(key_name), text).alias(key_name) for key_name in _TEXT_KEY),
    )
    text = utf8(col("row")[text_column])
    texts = rows.select("id", *_TEXT_KEY, text.alias("text"))
    annotated_df = broadcast_or_salted_join(
        rows, _find_maximal_repeats(texts, min_words), _TEXT_KEY, "id"
    )
    repeats = coalesce("repeats", array())
    remove_spans_udf = arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()
    cleaned_df = annotated_df.select(
        "row", repeats.alias("repeats"), remove_spans_udf(text, repeats).alias("cut")
    )
    passthrough_columns = columns_except(
        docs, cleaned_df.select("repeats", "cut.*").columns
    )
    return cleaned_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "repeats",
        "cut.*",
    )


def _find_maximal_repeats(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the ``repeats`` of each distinct text that has any, with overlapping spans merged."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parts = max(get_task_count(texts.sparkSession), math.ceil(total_bytes / PART_BYTES))
    block = (min_words + 1) // 2
    anchor_matches = _shuffle_and_match(
        texts, partial(_build_anchors_and_probes, block, parts), _match_anchors, parts
    )
    candidate_texts = broadcast_or_salted_join(
        texts, anchor_matches, _TEXT_KEY, "id"
    ).filter("places IS NOT NULL")
    extension_matches = _shuffle_and_match(
        candidate_texts,
        partial(_extend_anchors, block, min_words, parts),
        _match_extensions,
        parts,
    )
    first_starts_sql = (
        f"filter(places, (at, i) -> i = 0 OR at - places[i - 1] > {min_words})"
    )
    last_starts_sql = f"filter(places, (at, i) -> coalesce(get(places, i + 1) - at > {min_words}, TRUE))"
    spans_sql = f"zip_with({first_starts_sql}, {last_starts_sql}, (a, b) -> struct(a AS start, b + {min_words} AS end))"
    return extension_matches.selectExpr(*_TEXT_KEY, f"{spans_sql} AS repeats")


def _shuffle_and_match(
    texts: DataFrame, build_messages: Callable, match: Callable, parts: int
) -> DataFrame:
    """Shuffle entries to their partitions and return each text's sorted matching ``places``."""

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_limit_to_two_copies, batches):
            for row_slice in slice_by_bytes(batch["text"]):
                yield build_messages(batch[row_slice])

    def match_partition(messages: pa.Table) -> pa.Table:
        matches = _distinct_positions(match(messages))
        return pa.table(
            _messages(matches, matches["high"].astype(np.uint64), _NO_PROBES, parts)
        )

    def group_by_partition(messages: DataFrame) -> GroupedData:
        num_tasks = min(
            parts, _PARTITIONS_PER_CORE * get_task_count(texts.sparkSession)
        )
        return messages.repartitionById(num_tasks, "part").groupBy("part")

    # Sort so that duplicate texts are adjacent and a retried task produces the same slices.
    messages = (
        texts.drop("id")
        .sortWithinPartitions(*_TEXT_KEY)
        .mapInArrow(emit_messages, _MESSAGE_SCHEMA)
    )
    match_messages = group_by_partition(messages).applyInArrow(
        match_partition, _MESSAGE_SCHEMA
    )
    return materialize_parquet(
        group_by_partition(match_messages).applyInArrow(
            _group_positions_by_text, _POSITIONS_SCHEMA
        )
    )


def _limit_to_two_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    high, low = (batch[key_name].to_numpy() for key_name in _TEXT_KEY)
    keep_mask = np.ones(len(batch), bool)
    keep_mask[2:] = (high[2:] != high[:-2]) | (low[2:] != low[:-2])
    return batch if keep_mask.all() else batch.filter(keep_mask)


def _build_anchors_and_probes(
    block: int, parts: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Emit aligned blocks as index entries and the rolling hash of every window as probes."""
    words = split_words(texts["text"])
    window_hashes = _rolling_hashes(
        hashes_of(to_bytes_list(words.distinct))[words.indices], block
    )
    text_offsets = sizes_to_offsets(words.per_text)[:-1]
    window_counts = np.maximum(words.per_text - block + 1, 0)
    probes = np.sort(
        window_hashes[
            text_offsets.repeat(window_counts) + positions_in_runs(window_counts)
        ]
    )
    probes = np.concatenate([probes[:2], probes[2:][probes[2:] != probes[:-2]]])

    block_counts = words.per_text // block
    text_indices = np.arange(len(texts)).repeat(block_counts)
    positions = block * positions_in_runs(block_counts)
    hashes = window_hashes[text_offsets[text_indices] + positions]
    anchors = _build_entries(
        _ANCHOR_DTYPE,
        texts,
        text_indices,
        positions,
        hashes,
        _is_duplicated(hashes, probes),
    )
    partition_hashes = np.where(anchors["is_settled"], _hash_positions(anchors), hashes)
    return _messages(anchors, partition_hashes, probes, parts)


def _match_anchors(messages: pa.Table) -> np.ndarray:
    """Return matched anchors. A match needs two probes, since an anchor's own window is one."""
    anchors = _unpack_entries(messages["entries"], _ANCHOR_DTYPE)
    probes = _unpack_entries(messages["probes"], "<u4")
    is_match = _is_duplicated(anchors["key"], np.sort(probes))
    return anchors[is_match | anchors["is_settled"]]


def _extend_anchors(
    block: int, min_words: int, parts: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Emit every extension of the matched anchors to ``min_words`` words, keyed by its digest."""
    word_starts, text_offsets = find_word_starts(texts["text"])
    text_indices = np.arange(len(texts)).repeat(
        texts["places"].value_lengths().to_numpy()
    )
    anchor_starts = text_offsets[text_indices] + texts["places"].flatten().to_numpy()
    lower_bounds = np.maximum(
        anchor_starts + block - min_words, text_offsets[text_indices]
    )
    upper_bounds = np.clip(
        text_offsets[text_indices + 1] - min_words + 1, lower_bounds, anchor_starts + 1
    )
    window_starts = np.flatnonzero(
        covered(len(word_starts), lower_bounds, upper_bounds)
    )

    normalized = (
        b" ".join(b" ".join(text.split()) for text in to_bytes_list(texts["text"]))
        + b" "
    )
    byte_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(normalized, np.uint8) == 32) + 1
    )
    slice_bounds = (
        memoryview(byte_offsets[indices])
        for indices in (window_starts, window_starts + min_words)
    )
    windows = map(normalized.__getitem__, map(slice, *slice_bounds))
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, windows), "V16", len(window_starts)
    )

    text_indices = np.searchsorted(text_offsets, window_starts, "right") - 1
    digest_codes = _factorize_digests(digests)
    is_local_match = np.bincount(digest_codes)[digest_codes] > 1
    extensions = _build_entries(
        _EXTENSION_DTYPE,
        texts,
        text_indices,
        window_starts - text_offsets[text_indices],
        digests,
        is_local_match,
    )
    is_first = np.diff(np.maximum.accumulate(digest_codes), prepend=-1) > 0
    partition_hashes = np.where(
        is_first, digests.view(np.uint64)[::2], _hash_positions(extensions)
    )
    return _messages(extensions, partition_hashes, _NO_PROBES, parts)


def _match_extensions(messages: pa.Table) -> np.ndarray:
    extensions = _unpack_entries(messages["entries"], _EXTENSION_DTYPE)
    digest_codes = _factorize_digests(extensions["key"].copy())
    return extensions[
        (np.bincount(digest_codes)[digest_codes] > 1) | extensions["is_settled"]
    ]


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch_texts, batch_repeats in batches:
        for row_slice in slice_by_bytes(batch_texts):
            texts, repeats = batch_texts[row_slice], batch_repeats[row_slice]
            word_starts, text_offsets = find_word_starts(texts)
            base_offsets = text_offsets[:-1].repeat(repeats.value_lengths().to_numpy())
            span_bounds = (
                base_offsets + bound.to_numpy() for bound in repeats.flatten().flatten()
            )
            is_removed = covered(len(word_starts), *span_bounds)
            counts = np.diff(text_offsets), np.diff(
                sizes_to_offsets(is_removed)[text_offsets]
            )
            yield pa.StructArray.from_arrays(
                [*counts, drop_words(texts, word_starts, is_removed)],
                ["n_words", "n_removed", "kept_text"],
            )


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every window of ``width`` consecutive words."""
    factors = _BASE, pow(_BASE, -1, 2**64)
    powers, inverse_powers = (
        np.full(len(word_hashes), factor, np.uint64).cumprod() for factor in factors
    )
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * inverse_powers[: len(window_sums)]


def _is_duplicated(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return np.searchsorted(duplicates, keys) < np.searchsorted(
        duplicates, keys, "right"
    )


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Dictionary-encode digests as integer codes, assigned in order of first appearance."""
    values = pa.Array.from_buffers(
        pa.binary(16), len(digests), [None, pa.py_buffer(digests)]
    )
    return values.dictionary_encode().indices.to_numpy()


def _build_entries(
    dtype: np.dtype,
    texts: pa.RecordBatch,
    text_indices: np.ndarray,
    places: np.ndarray,
    keys: np.ndarray,
    is_local_match: np.ndarray,
) -> np.ndarray:
    entries = np.empty(len(places), dtype)
    entries["high"], entries["low"] = (
        texts[key_name].to_numpy()[text_indices] for key_name in _TEXT_KEY
    )
    entries["place"], entries["key"], entries["is_settled"] = (
        places,
        keys,
        is_local_match,
    )
    return entries


def _hash_positions(entries: np.ndarray) -> np.ndarray:
    """Hash by text and position, to partition entries that need not be co-located by key."""
    return (
        entries["high"].astype(np.uint64) + entries["place"].astype(np.uint64) * _BASE
    )


def _messages(
    entries: np.ndarray, partition_hashes: np.ndarray, probes: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Pack the entries and sorted probes into one row per non-empty partition.

    The high 32 bits of a hash select the partition, so only the low 32 bits of a probe are sent.
    """
    entry_partitions, probe_partitions = (
        np.int32((x >> 32) * parts >> 32) for x in (partition_hashes, probes)
    )
    payloads = entries[entry_partitions.argsort(stable=True)], probes.astype("<u4")
    sizes = [
        np.bincount(partition_ids, minlength=parts)
        for partition_ids in (entry_partitions, probe_partitions)
    ]
    non_empty_partitions = np.flatnonzero(sum(sizes)).astype(np.int32)
    columns = [
        unflatten_binary(
            sizes_to_offsets(size[non_empty_partitions]) * values.itemsize,
            values.view(np.uint8),
        )
        for size, values in zip(sizes, payloads, strict=True)
    ]
    return pa.record_batch(
        [non_empty_partitions, *columns], ["part", "entries", "probes"]
    )


def _unpack_entries(messages: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.concatenate([flatten_binary(chunk)[1] for chunk in messages.chunks]).view(
        dtype
    )


def _distinct_positions(entries: np.ndarray) -> np.ndarray:
    """Return the entries' distinct (text key, position) pairs in sorted order."""
    positions = entries[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE)
    sorted_positions = positions[
        np.lexsort([positions[name] for name in reversed(_POSITION_DTYPE.names)])
    ]
    return np.concatenate(
        [
            sorted_positions[:1],
            sorted_positions[1:][sorted_positions[1:] != sorted_positions[:-1]],
        ]
    )


def _group_positions_by_text(answers: pa.Table) -> pa.Table:
    matches = _distinct_positions(_unpack_entries(answers["entries"], _POSITION_DTYPE))
    text_keys = matches[_TEXT_KEY]
    group_offsets = np.flatnonzero(
        np.concatenate([[True], text_keys[1:] != text_keys[:-1], [True]])
    )
    positions = pa.ListArray.from_arrays(
        group_offsets.astype(np.int32), matches["place"].copy()
    )
    return pa.table(
        [*(matches[key_name][group_offsets[:-1]] for key_name in _TEXT_KEY), positions],
        [*_TEXT_KEY, "places"],
    )
