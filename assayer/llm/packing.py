"""Pack tokenised documents into fixed-capacity sequences using best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). Pieces are sorted by length and
assigned round-robin to partitions of bounded size, so all partitions get a similar length
distribution. Each partition is packed with best-fit decreasing, and dual-feasible functions (Fekete
and Schepers, 2001) give a lower bound on its sequence count. A partition that meets its bound is
optimal. The others release their least-filled sequences, which are repacked together for each pair
of adjacent partitions.
"""

from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from assayer.execution import get_task_count
from assayer.functions.sql import as_column
from assayer.llm.frames import columns_except, materialize_parquet
from assayer.llm.texts import (
    unflatten_binary,
    sizes_to_offsets,
    positions_in_runs,
    slice_by_bytes,
    utf8,
)
from assayer.llm.vocabularies import to_tiktoken_ranks, build_library_encoder
from assayer.operators.ranking import with_row_number

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_PACKED_SCHEMA = ", ".join(
    f"`{name}` BIGINT" for name in ("id", "place", "length", *PLACEMENT_COLUMNS)
)
_ROUNDING_STEPS = 20


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns the key, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` (little-endian
    unsigned 32-bit integers). Only a document's first piece can be shorter than ``capacity``. A
    null or empty text yields just the EOS token. Duplicate rows and rows with null keys each
    produce their own pieces. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, to_tiktoken_ranks(tokenizer_json))
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_library_encoder(*tokenizer_bc.value)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                yield _build_piece_batch(
                    batch["key"][rows], encode(batch["text"][rows]), capacity, eos_id
                )

    texts = docs.select(as_column(key).alias("key"), utf8(text).alias("text"))
    schema = f"key {texts.dtypes[0][1]}, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
    return texts.mapInArrow(tokenise_batches, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    tie_breakers: tuple[str, ...] = ("doc_id", "piece"),
    partition_pieces: int = 65_536,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id``, ``offset`` and ``partition``, with packing statistics.

    ``partition_sequences`` is the number of sequences in the partition, and ``partition_bound`` is
    a lower bound for any packing of its pieces. A partition holds at most ``partition_pieces``
    pieces. At most ``exchanges`` repacking rounds are run, and a repacking is accepted only if it
    reduces the sequence count.

    Pieces of equal ``length`` are ordered by ``tie_breakers`` and then by a hash of the whole row,
    so the result does not depend on row order. Duplicate rows are placed separately. A null length
    is treated as 0; a negative length, or one above ``capacity``, fails the job. Input columns
    with the same names as the five new columns are overwritten.
    """
    rows_with_id = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("id")
    )
    row = col("row")
    rows = materialize_parquet(
        rows_with_id.withColumn("digest", xxhash64(row.cast("string")))
    )
    num_partitions = max(1, -(-rows.count() // partition_pieces))
    sort_keys = rows.select(
        "id",
        coalesce(row["length"], lit(0)).cast("long").alias("length"),
        struct(struct(*(row[name] for name in tie_breakers)), "digest").alias("ties"),
    )
    ranked = with_row_number(
        sort_keys, [desc("length"), "ties", "id"], name="place"
    ).drop("ties")
    pending = ranked.withColumns(
        {
            "sequence_id": col("place"),
            "partition": (col("place") % num_partitions).cast("int"),
        }
    )

    finalised, partition_offset = [], 0
    for rounds_left in range(min(exchanges, (num_partitions - 1).bit_length()), -1, -1):
        partitioned = pending.repartitionById(
            min(num_partitions, get_task_count(rows.sparkSession)), "partition"
        )
        packed = materialize_parquet(
            _pack_partitions(
                partitioned, capacity, partition_pieces // 2 if rounds_left else 0
            )
        )
        renumbered = packed.withColumn("partition", col("partition") + partition_offset)
        finalised.append(renumbered.filter("NOT offered"))
        pending = packed.filter("offered").withColumn(
            "partition", expr("INT(partition DIV 2)")
        )
        partition_offset = partition_offset + num_partitions
        num_partitions = (num_partitions + 1) // 2

    joined = rows.join(reduce(DataFrame.union, finalised), "id")
    input_columns = (
        row[name].alias(name) for name in columns_except(pieces, PLACEMENT_COLUMNS)
    )
    return joined.select(*input_columns, *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, with piece ``lengths`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), pieces["length"].alias("lengths")
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack lengths sorted in descending order and return each piece's bin (sequence) ID.

    A bin's ID is the index of its first piece.
    """
    bins_by_space = [[] for _ in range(capacity + 1)]
    bin_ids, space_mask = (
        [],
        0,
    )  # Bit r of space_mask is set while a bin has exactly r free slots.
    for index, length in enumerate(lengths.tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            bin_id, free_space = index, capacity
        bin_ids.append(bin_id)
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return np.array(bin_ids, np.int64)


def sequence_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack these lengths.

    A dual-feasible function maps any lengths that fit in one sequence to values whose sum is at
    most the value of a full sequence. This evaluates the identity and the rounding functions, each
    combined with every threshold: lengths below the threshold are dropped, and lengths that leave
    less free space than the threshold count as a full sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange((capacity + 1) // 2 + 1)
    high = capacity + 1 - low
    pieces_below = sizes_to_offsets(counts)
    functions = [sizes]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        functions.append(np.where(remainder == 0, k * sizes, quotient * capacity))
    bound = min(1, len(lengths))
    for values in functions:
        prefix_sums = sizes_to_offsets(counts * values)
        full_value = values[-1]
        totals = (
            prefix_sums[high]
            - prefix_sums[low]
            + full_value * (len(lengths) - pieces_below[high])
        )
        bound = max(bound, int(-(-totals.max() // full_value)))
    return bound


def _pack_partitions(
    pieces: DataFrame, capacity: int, max_released_pieces: int
) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        return _pack_partition(table, capacity, max_released_pieces)

    return pieces.groupBy("partition").applyInArrow(
        pack, f"{_PACKED_SCHEMA}, offered BOOLEAN"
    )


def _pack_partition(
    table: pa.Table, capacity: int, max_released_pieces: int
) -> pa.Table:
    """Repack one partition, keeping the existing packing unless the new one uses fewer sequences.

    If the sequence count exceeds the lower bound, the least-filled sequences are released to the
    next round (flagged ``offered``). A sequence's ID is the rank (``place``) of its first piece,
    which is globally unique.
    """
    table = table.sort_by("place")
    ranks, lengths, old_ids = (
        table[c].to_numpy() for c in ("place", "length", "sequence_id")
    )
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"Lengths must lie between 0 and {capacity}")
    new_ids = ranks[best_fit_decreasing(lengths, capacity)]
    sequence_ids = (
        new_ids if len(np.unique(new_ids)) < len(np.unique(old_ids)) else old_ids
    )
    _, sequence_index, piece_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    token_counts = np.bincount(sequence_index, lengths).astype(np.int64)

    is_sequence_released = np.zeros(len(token_counts), bool)
    if len(token_counts) > sequence_count_lower_bound(lengths, capacity):
        fill_order = np.argsort(token_counts, kind="stable")
        is_sequence_released[fill_order] = (
            piece_counts[fill_order].cumsum() <= max_released_pieces
        )
        is_sequence_released &= token_counts < capacity
    is_piece_released = is_sequence_released[sequence_index]

    order = np.argsort(sequence_index, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = sizes_to_offsets(lengths[order])[:-1] - sizes_to_offsets(
        token_counts
    )[:-1].repeat(piece_counts)
    partition_stats = {
        "partition": table["partition"][0].as_py(),
        "partition_sequences": (~is_sequence_released).sum(),
        "partition_bound": sequence_count_lower_bound(
            lengths[~is_piece_released], capacity
        ),
    }
    return pa.table(
        {"id": table["id"], "place": ranks, "length": lengths}
        | {"sequence_id": sequence_ids, "offset": offsets}
        | {
            name: np.full(len(table), value, np.int64)
            for name, value in partition_stats.items()
        }
        | {"offered": is_piece_released}
    )


def _build_piece_batch(
    keys: pa.Array, tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = tokens.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        tokens.flatten().to_numpy(), token_counts.cumsum(), eos_id
    ).astype("<u4")
    pieces_per_doc = token_counts // capacity + 1
    piece_index = positions_in_runs(pieces_per_doc)
    first_length = (token_counts % capacity + 1).repeat(pieces_per_doc)
    length = np.where(piece_index == 0, first_length, capacity)
    columns = {
        "key": keys.take(np.arange(len(keys)).repeat(pieces_per_doc)),
        "piece": piece_index.astype(np.int32),
        "start": first_length + piece_index * capacity - length,
        "length": length,
        "token_ids": unflatten_binary(
            4 * sizes_to_offsets(length), token_ids.view(np.uint8)
        ),
    }
    return pa.record_batch(columns)
