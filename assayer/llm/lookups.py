"""Batched key lookups for blocks of documents against a table too large to broadcast.

A join with one row per token would shuffle many times the corpus size and be skewed by frequent
words. Instead, each block deduplicates its keys, sends one request row per hash partition of the
table, and receives one row of values per request. A hot key therefore costs no more than any other.

Keys are either longs or fixed-length byte strings ("wide" keys). They are shuffled in cells: rows
that pack the keys and values from one block or table batch for one hash partition.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from assayer.execution import get_task_count
from assayer.llm.texts import (
    to_bytes_list,
    unflatten_binary,
    flatten_binary,
    sizes_to_offsets,
)

CELL_SCHEMA = "part INT, size BIGINT, keys BINARY, `values` BINARY"
ROWS_PER_PARTITION = 1 << 19
KEYS_PER_LANE = 1 << 22
_KEYS_PER_BATCH = 1 << 18
_BLOCKS_PER_TASK = 4
_LARGE_PRIME = 2**31 - 1


def lookup_block_keys(
    blocks: DataFrame,
    table: DataFrame,
    extract_keys: Callable[[bytes], np.ndarray],
    max_keys: int,
) -> DataFrame:
    """Look up each block's keys and return responses (``block``, ``part``, ``parts``, ``values``).

    ``blocks`` has columns ``block`` and ``data``, and ``extract_keys`` derives the keys from
    ``data``. ``max_keys`` is an upper bound on the number of keys across all blocks. ``table`` has
    a unique ``key`` column and long or double value columns.

    If a partition would receive too many keys, the requests are salted by block and the partition
    is replicated to each salt bucket (lane). Each (partition, salt) pair runs as its own task, so
    task size does not grow with the input.
    """
    num_partitions = max(1, -(-table.count() // ROWS_PER_PARTITION))
    num_salts = max(1, round(max_keys / (num_partitions * KEYS_PER_LANE)))
    value_columns = [name for name in table.columns if name != "key"]
    is_wide = dict(table.dtypes)["key"] == "binary"

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, data in zip(batch["block"], batch["data"], strict=True):
                yield _build_requests(
                    block_id.as_py(), extract_keys(data.as_py()), num_partitions
                )

    def encode_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch(batches, ROWS_PER_PARTITION):
            keys = _keys_to_numpy(rows["key"].combine_chunks())
            values = np.column_stack(
                [rows[name].to_numpy().view(np.int64) for name in value_columns]
            )
            sort_order = np.argsort(keys, kind="stable")
            yield encode_cells(keys[sort_order], values[sort_order], num_partitions)

    def resolve_requests(requests: pa.Table, table_cells: pa.Table) -> pa.Table:
        return _build_responses(
            requests, table_cells, len(value_columns), num_partitions, is_wide
        )

    requests = blocks.select("block", "data").mapInArrow(
        encode_requests, f"{CELL_SCHEMA}, block BIGINT"
    )
    first_task = f"part * {num_salts}"
    sides = (
        requests.selectExpr(
            "*", f"INT({first_task} + pmod(xxhash64(block), {num_salts})) AS task"
        ),
        table.mapInArrow(encode_table, CELL_SCHEMA).selectExpr(
            "*",
            f"explode(sequence({first_task}, {first_task} + {num_salts - 1})) AS task",
        ),
    )
    request_groups, table_groups = (
        side.repartitionById(num_partitions * num_salts, "task").groupBy("task")
        for side in sides
    )
    return request_groups.cogroup(table_groups).applyInArrow(
        resolve_requests, "block BIGINT, part INT, parts BIGINT, `values` BINARY"
    )


def cogroup_by_block(blocks: DataFrame, rows: DataFrame) -> PandasCogroupedOps:
    """Cogroup ``blocks`` and ``rows`` on ``block``, with a few blocks per task."""
    num_blocks = blocks.count()
    num_tasks = max(
        1,
        min(num_blocks, get_task_count(blocks.sparkSession)),
        num_blocks // _BLOCKS_PER_TASK,
    )
    block_groups, row_groups = (
        side.repartition(num_tasks, "block").groupBy("block") for side in (blocks, rows)
    )
    return block_groups.cogroup(row_groups)


def decode_responses(
    keys: np.ndarray, responses: pa.Table, num_values: int
) -> np.ndarray:
    """Decode ``num_values`` raw 64-bit values for each of a block's sorted, distinct keys.

    Keys missing from the table get all zeros. View double columns as ``float64``.
    """
    request_order, _, _ = group_by_partition(keys, responses["parts"][0].as_py())
    values = np.empty((num_values, len(keys)), np.int64)
    payload = b"".join(
        to_bytes_list(responses.sort_by("part")["values"].combine_chunks())
    )
    values[:, request_order] = unpack_integers(payload).reshape(-1, num_values).T
    return values


def group_by_partition(
    keys: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition keys and return the stable sort order, non-empty partition IDs and sizes."""
    if _are_binary_keys(keys):
        keys = np.fromiter(map(zlib.crc32, keys.tolist()), np.int64)
    partition_ids = (keys % _LARGE_PRIME % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    sizes = np.bincount(partition_ids)
    return (
        np.argsort(partition_ids, kind="stable"),
        np.flatnonzero(sizes),
        sizes[sizes > 0],
    )


def encode_cells(
    keys: np.ndarray, values: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Encode sorted keys and their rows of 64-bit values as one cell per non-empty partition."""
    order, partition_ids, sizes = group_by_partition(keys, num_partitions)
    keys = keys[order]
    offsets = sizes_to_offsets(sizes)
    if _are_binary_keys(keys):
        packed = unflatten_binary(offsets * keys.itemsize, keys.view(np.uint8))
    else:
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        packed = pack_integers(deltas, sizes)
    columns = {"part": partition_ids.astype(np.int32), "size": sizes, "keys": packed}
    columns["values"] = pack_integers(values[order].ravel(), sizes * values.shape[1])
    return pa.record_batch(columns)


def decode_cells(cells: pa.Table, is_wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more cells into keys and rows of values, concatenated in cell order."""
    sizes = cells["size"].to_numpy()
    packed_keys, packed_values = (
        flatten_binary(cells[name].combine_chunks())[1] for name in ("keys", "values")
    )
    if is_wide:
        keys = packed_keys.view(f"S{len(packed_keys) // sizes.sum()}")
    else:
        prefix_sums = sizes_to_offsets(unpack_integers(packed_keys))
        keys = prefix_sums[1:] - prefix_sums[sizes_to_offsets(sizes)[:-1]].repeat(sizes)
    return keys, unpack_integers(packed_values).reshape(len(keys), -1)


def keys_to_arrow(keys: np.ndarray) -> pa.Array:
    """Convert keys to an Arrow array of long or binary type."""
    if _are_binary_keys(keys):
        return unflatten_binary(
            np.arange(len(keys) + 1) * keys.itemsize, keys.view(np.uint8)
        )
    return pa.array(keys)


def pack_integers(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Encode consecutive groups of 64-bit integers as LEB128 varints, so small values stay compact."""
    remaining = values.view(np.uint64)
    lengths = np.ones(len(remaining), np.int8)
    for bits in range(7, 64, 7):
        lengths += remaining >= np.uint64(1 << bits)
    offsets = sizes_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 0x80
        unfinished = np.flatnonzero(remaining > 0x7F)
        remaining = remaining[unfinished] >> 7
        positions = positions[unfinished] + 1
    data[offsets[1:] - 1] &= 0x7F
    return unflatten_binary(offsets[sizes_to_offsets(sizes)], data)


def unpack_integers(packed: bytes | np.ndarray) -> np.ndarray:
    """Decode one or more groups of integers encoded by :func:`pack_integers`."""
    data = np.frombuffer(packed, np.uint8)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    unfinished = np.flatnonzero(lengths > 1)
    bytes_read = 1
    while len(unfinished):
        values[unfinished] = (
            values[unfinished] << 7 | data[ends[unfinished] - bytes_read] & 0x7F
        )
        bytes_read += 1
        unfinished = unfinished[lengths[unfinished] > bytes_read]
    return values


def _are_binary_keys(keys: np.ndarray) -> bool:
    return keys.dtype.kind == "S"


def _keys_to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_integer(column.type):
        return column.to_numpy()
    data = flatten_binary(column)[1]
    return data.view(f"S{len(data) // len(column)}")


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of roughly ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _build_requests(
    block_id: int, keys: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Deduplicate a block's keys and encode them as cells without values."""
    keys = np.sort(keys)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    cells = encode_cells(keys, np.empty((len(keys), 0), np.int64), num_partitions)
    return cells.append_column("block", pa.array(np.full(len(cells), block_id)))


def _build_responses(
    requests: pa.Table,
    table_cells: pa.Table,
    num_values: int,
    num_partitions: int,
    is_wide: bool,
) -> pa.Table:
    if len(table_cells):
        table_keys, table_values = decode_cells(table_cells, is_wide)
        sort_order = np.argsort(table_keys)
        table_keys = table_keys[sort_order]
        table_values = table_values[sort_order]
    packed = []
    batch_size = max(1, _KEYS_PER_BATCH // requests["size"].to_numpy().max(initial=1))
    for offset in range(0, len(requests), batch_size):
        cells = requests.slice(offset, batch_size)
        keys, _ = decode_cells(cells, is_wide)
        values = np.zeros((len(keys), num_values), np.int64)
        if len(table_cells):
            indices = np.searchsorted(table_keys[:-1], keys)
            values = table_values[indices] * (table_keys[indices] == keys)[:, None]
        packed.append(
            pack_integers(values.ravel(), cells["size"].to_numpy() * num_values)
        )
    return pa.table(
        {
            "block": requests["block"],
            "part": requests["part"],
            "parts": np.full(len(requests), num_partitions),
            "values": pa.chunked_array(packed, pa.binary()),
        }
    )
