"""Parallel record reader for delimited files whose quoted fields contain line breaks.

A line feed terminates a record only after an even number of quotes, and a task that starts
mid-file cannot know that count. Each task therefore reads its input split as runs of complete
lines, and counts each run's quotes and its records for both possible start states: outside and
inside quotes. Cumulative sums of those counts then give each run's actual start state and first
record number. Only the few records at run boundaries are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, inline

from assayer.execution import make_unique_path, broadcast_if_small, repartition_if_small
from assayer.operators.columns import aggregate, derive_columns, union_by_name
from assayer.operators.ranking import with_running_totals

_MIN_SPLIT_BYTES = 16 << 10
_RUN_KEY = ["file", "start", "run"]
_RUNS_SCHEMA = """file STRING, start BIGINT, run BIGINT, quotes BIGINT, ends_if_closed BIGINT,
           ends_if_open BIGINT, text BINARY"""


class Records(NamedTuple):
    """Header (record 0) and data records, each with ``file``, ``record_no`` and ``record``."""

    headers: DataFrame
    bodies: DataFrame


def read_records(
    spark: SparkSession, path: str, max_split_bytes: int | None = None
) -> Records:
    """Split files into LF- or CRLF-terminated records, skipping blank lines between records.

    Double quotes must either enclose a field or be doubled inside one. ``max_split_bytes`` caps the
    input split size and defaults to Spark's partition size; it does not affect the result.
    """
    staging_path = make_unique_path(spark, "records")
    _lines(spark, path, max_split_bytes).mapInArrow(
        _split_into_runs, _RUNS_SCHEMA
    ).write.parquet(staging_path)
    runs = spark.read.schema(_RUNS_SCHEMA).parquet(staging_path)
    runs_with_state = runs.select(*_RUN_KEY, "text").join(
        broadcast_if_small(_compute_run_start_states(runs.drop("text"))), _RUN_KEY
    )
    return Records(
        _assemble_records(runs_with_state.filter("first_no = 0")).filter(
            "record_no = 0"
        ),
        _assemble_records(repartition_if_small(runs_with_state)).filter(
            "record_no > 0"
        ),
    )


def _lines(spark: SparkSession, path: str, max_split_bytes: int | None) -> DataFrame:
    """Read raw lines in a separate session, so the split size does not affect other jobs."""
    settings = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": str(_MIN_SPLIT_BYTES)
    }
    if max_split_bytes:
        settings["spark.sql.files.maxPartitionBytes"] = str(max_split_bytes)
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        # The scan needs SQL and file system settings. Spark rejects setting core ones at runtime.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS piece",
        "BINARY(value) AS line",
    )


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(batches):
        split_boundaries = np.flatnonzero(np.diff(batch["piece"].to_numpy())) + 1
        for start, end in pairwise([0, *split_boundaries, len(batch)]):
            lines = batch[start:end]
            text = b"\n".join([*lines["line"].to_numpy(zero_copy_only=False), b""])
            yield pa.record_batch(
                {
                    "file": lines["file"][:1],
                    "start": lines["start"][:1],
                    "run": [batch_index],
                    "quotes": [text.count(b'"')],
                    "ends_if_closed": [len(_find_record_ends(text, False))],
                    "ends_if_open": [len(_find_record_ends(text, True))],
                    "text": [text],
                }
            )


def _find_record_ends(text: bytes | pa.Buffer, starts_in_quotes: bool) -> np.ndarray:
    """Return the byte offset after each non-blank line of a run that ends outside quotes."""
    data = np.frombuffer(text, np.uint8)
    line_ends = np.flatnonzero(data == ord("\n")) + 1
    quote_counts = np.searchsorted(np.flatnonzero(data == ord('"')), line_ends)
    is_blank = np.diff(line_ends, prepend=0) == 1 + (data[line_ends - 2] == ord("\r"))
    return line_ends[(quote_counts % 2 == starts_in_quotes) & ~is_blank]


def _compute_run_start_states(run_counts: DataFrame) -> DataFrame:
    """Compute whether each run starts inside quotes, and the number of the record it starts in."""
    quote_totals = with_running_totals(
        run_counts, _RUN_KEY[1:], ["file"], so_far="quotes"
    )
    quote_states = derive_columns(quote_totals, is_open="(so_far - quotes) % 2 = 1")
    record_count_expr = "IF(is_open, ends_if_open, ends_if_closed)"
    record_totals = with_running_totals(
        quote_states, _RUN_KEY[1:], ["file"], ended=record_count_expr
    )
    return record_totals.selectExpr(
        *_RUN_KEY, "is_open", f"ended - {record_count_expr} AS first_no"
    )


def _assemble_records(runs: DataFrame) -> DataFrame:
    """Assemble records from runs. Only a run's first and last segments can be partial records."""

    def extract_segments(outer: bool) -> DataFrame:
        slice_udf = arrow_udf(
            lambda texts, in_quotes_flags: _slice_segments(
                texts, in_quotes_flags, outer
            ),
            "ARRAY<STRUCT<place: INT, stretch: BINARY>>",
        ).asNondeterministic()
        segments = runs.select(
            *_RUN_KEY, "first_no", inline(slice_udf("text", "is_open"))
        )
        return segments.selectExpr(
            *_RUN_KEY, "first_no + place AS record_no", "STRING(stretch) record"
        )

    ordered_concat_expr = (
        "array_join(sort_array(collect_list(struct(start, run, record))).record, '')"
    )
    boundary_records = aggregate(
        extract_segments(outer=True), ["file", "record_no"], record=ordered_concat_expr
    )
    records = union_by_name(
        extract_segments(outer=False).select(*boundary_records.columns),
        boundary_records,
    )
    return derive_columns(
        records.filter(r"record RLIKE '[^\r\n]'"), record=r"btrim(record, '\r\n')"
    )


def _slice_segments(
    texts: pa.Array, in_quotes_flags: pa.Array, outer: bool
) -> pa.Array:
    """Return each run's first and last segments if ``outer``, otherwise its interior segments.

    Runs are sliced one at a time by offset, as a Python object per record uses far more memory.
    """
    positions = [np.empty(0, np.int32)]
    segments = [pa.array([], pa.binary())]
    for text, starts_in_quotes in zip(texts, in_quotes_flags.to_pylist(), strict=True):
        data = text.as_buffer()
        offsets = np.concatenate(
            [[0], _find_record_ends(data, starts_in_quotes), [len(data)]]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), data]
        run_segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        indices = np.arange(len(run_segments), dtype=np.int32)
        positions.append(np.unique(indices[[0, -1]]) if outer else indices[1:-1])
        segments.append(
            run_segments.take(positions[-1]) if outer else run_segments[1:-1]
        )
    fields = np.concatenate(positions), pa.concat_arrays(segments)
    entries = pa.StructArray.from_arrays(fields, ["place", "stretch"])
    return pa.ListArray.from_arrays(
        np.cumsum([*map(len, positions)], dtype=np.int32), entries
    )
