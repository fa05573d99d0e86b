import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from assayer.llm import packing
from assayer.llm.chunks import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT, offset STRING, id STRING"


def validate_sequences(rows, capacity):
    """Check offsets, capacity and per-partition counts and bounds; return rows by sequence ID."""
    sequences = defaultdict(list)
    partitions = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        assert row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
        partitions[row.partition, row.partition_sequences, row.partition_bound].append(
            row
        )
    for (_, num_sequences, lower_bound), partition_rows in partitions.items():
        assert (
            len({row.sequence_id for row in partition_rows})
            == num_sequences
            >= lower_bound
        )
        assert lower_bound >= sum(row.length or 0 for row in partition_rows) / capacity
    return sequences


def min_sequence_count(lengths, capacity):
    @cache
    def min_bins(remaining, free_space):
        candidates = (
            min_bins(
                remaining[:i] + remaining[i + 1 :],
                (free_space if size <= free_space else capacity) - size,
            )
            + (size > free_space)
            for i, size in enumerate(remaining)
        )
        return min(candidates, default=0)

    return min_bins(tuple(sorted(lengths)), 0)


def test_split_pack_and_assemble_are_lossless_on_edge_cases(odd_documents):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -128))
        for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            expected.append(
                (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            )

    packed_df = packing.pack_pieces(
        packing.tokenise_into_pieces(odd_documents, tokenizer_path, 128, 2), 128
    )
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    sequences = validate_sequences(rows, 128)
    for sequence_id, token_ids, lengths in packing.assemble_sequences(
        packed_df
    ).collect():
        assert token_ids == b"".join(row.token_ids for row in sequences[sequence_id])
        assert lengths == [row.length for row in sequences[sequence_id]]


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 24), st.data())
def test_optimum_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=8))
    sorted_lengths = np.array(sorted(lengths, reverse=True), np.int64)
    bin_ids = packing.best_fit_decreasing(sorted_lengths, capacity)
    assert np.bincount(bin_ids, sorted_lengths).max(initial=0) <= capacity
    lower_bound = packing.sequence_count_lower_bound(sorted_lengths, capacity)
    assert lower_bound <= min_sequence_count(lengths, capacity) <= len(set(bin_ids))


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert packing.sequence_count_lower_bound(np.full(30, 34), 100) == 15
    assert packing.sequence_count_lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12
    assert packing.best_fit_decreasing(np.array([7, 4, 4, 2]), 10).tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_exchanges_reduce_sequence_count_regardless_of_row_order(table):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(20, 55), "extra", "extra") for doc_id in range(800)]

    def pack(rows, exchanges):
        pieces_df = table(PIECES_SCHEMA, rows)
        packed_df = packing.pack_pieces(
            pieces_df, 100, partition_pieces=200, exchanges=exchanges
        )
        return sorted(packed_df.collect())

    without_exchanges = pack(rows, 0)
    with_exchanges = pack(rows, 2)
    assert [row.doc_id for row in with_exchanges] == list(range(800))
    assert len(validate_sequences(with_exchanges, 100)) < len(
        validate_sequences(without_exchanges, 100)
    )
    assert pack(rows[::-1], 2) == with_exchanges


def test_duplicate_rows_are_distributed_across_bounded_partitions(table):
    pieces_df = table(
        PIECES_SCHEMA, [(None, 0, 3, None, None)] * 299 + [(1, None, None, None, None)]
    )
    rows = packing.pack_pieces(
        pieces_df, 10, partition_pieces=100, exchanges=0
    ).collect()
    assert np.bincount([row.partition for row in rows]).tolist() == [100, 100, 100]
    validate_sequences(rows, 10)


def test_empty_tables_and_oversized_pieces(documents, table):
    pieces_df = packing.tokenise_into_pieces(
        documents([]), resolve_tokenizer_path("byte_bpe_50k.json"), 8, 2
    )
    assert packing.pack_pieces(pieces_df, 8).count() == 0
    with pytest.raises(PythonException, match="between 0 and 8"):
        packing.pack_pieces(table(PIECES_SCHEMA, [(1, 0, 9, None, None)]), 8)


def test_placement_matches_reference_best_fit_decreasing(table):
    rng, sequences = random.Random(5), []
    lengths = {doc_id: rng.randint(1, 70) for doc_id in range(400)}
    for doc_id in sorted(lengths, key=lambda doc_id: -lengths[doc_id]):
        candidates = [
            seq
            for seq in sequences
            if sum(map(lengths.get, seq)) + lengths[doc_id] <= 100
        ]
        # Break ties between equally full sequences in favour of the most recently updated one.
        best_fit = max(
            candidates, key=lambda seq: sum(map(lengths.get, seq)), default=[]
        )
        sequences = [
            [*best_fit, doc_id],
            *(seq for seq in sequences if seq is not best_fit),
        ]
    pieces_df = table(
        PIECES_SCHEMA,
        [(doc_id, 0, length, None, None) for doc_id, length in lengths.items()],
    )
    packed_sequences = validate_sequences(
        packing.pack_pieces(pieces_df, 100).collect(), 100
    )
    assert sorted(
        [row.doc_id for row in rows] for rows in packed_sequences.values()
    ) == sorted(sequences)


def test_placement_with_tied_key_and_length_is_independent_of_row_order(table):
    schema = "doc_id BIGINT, piece INT, length BIGINT, token_ids BINARY, digest STRING"
    rows = [(7, 0, 4, bytes([200 + i]) * 16, None) for i in range(9)]

    def get_placements(pieces):
        packed_rows = packing.pack_pieces(table(schema, pieces), capacity=10).collect()
        return {
            bytes(row.token_ids): (row.sequence_id, row.offset) for row in packed_rows
        }

    assert get_placements(rows) == get_placements(rows[::-1])
