"""A deterministic, sharded WARC writer and a reader for its committed output.

The same pages and parameters produce byte-identical files, regardless of input order or
partitioning. Each file is written under a temporary name and renamed once complete, so retried and
speculative tasks are idempotent. The manifest is written last, using Spark's commit protocol, and
readers see only the files it lists.
"""

import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    min_by,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.execution import get_task_count
from assayer.functions.sql import as_column
from assayer.llm.frames import (
    salted_join,
    compute_range_bounds,
    range_index,
    materialize_parquet,
)
from assayer.llm.texts import SLICE_BYTES, utf8
from assayer.llm.warc_records import (
    CorruptArchiveError,
    Page,
    Record,
    read_records,
    serialize_record,
)

MANIFEST_SCHEMA = """file STRING, shard INT, records BIGINT, bytes BIGINT, sha256 STRING,
              first_page_id BIGINT, last_page_id BIGINT"""
RECORD_SCHEMA = """page_id BIGINT, url STRING, record_id STRING, record_type STRING, refers_to BIGINT,
             payload_bytes BIGINT, payload_digest STRING, payload BINARY, file STRING"""
_HEADER_BYTES = 512
_GZIP_WBITS = 31


class _GzipMember(NamedTuple):
    """A record compressed as a separate gzip member, so that tools can seek to it."""

    shard: int
    page_id: int | None
    data: bytes


def write_archives(
    pages_df: DataFrame,
    folder: str,
    num_shards: int | None = None,
    file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    key: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new or empty ``folder`` and return the file manifest.

    Pages are range-partitioned and sorted by their integer key into at most ``num_shards`` shards
    of similar size (default: the number of shuffle partitions). A shard rolls over to a new file
    at ``file_bytes`` compressed bytes; records are never split. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest key is written as a response
    record and the others as revisit records that refer to it.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and characters
    not allowed in a URI are percent-encoded. Null keys sort first and are never revisit targets.
    Duplicate rows each get a record, and all rows tied for the largest key are responses. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    folder = _qualify_path(spark, folder)
    filesystem, path = _open_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_dir(path)

    payload_df = pages_df.select(
        as_column(key).cast("long").alias("page_id"),
        as_column(url_col).cast("string").alias("url"),
        utf8(html_col).alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    index_df = materialize_parquet(
        payload_df.withColumn("size", octet_length("payload")).drop("payload")
    )
    record_size = col("size") + _HEADER_BYTES
    bounds = compute_range_bounds(
        index_df, "page_id", record_size, num_shards or get_task_count(spark)
    )

    # Each revisit marker row sorts directly before its page, so payloads are shuffled only once.
    sorted_df = (
        payload_df.unionByName(
            _find_revisits(index_df, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", range_index(col("page_id"), bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("page_id", "digest", isnull("original"), "url")
    )
    write_partition = partial(
        _write_shards,
        folder=folder,
        file_bytes=file_bytes,
        date=date,
        schema=_ddl_to_arrow_schema(MANIFEST_SCHEMA),
    )
    return materialize_parquet(
        sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all files listed in the folder's manifest into a DataFrame with ``RECORD_SCHEMA``.

    ``payload`` is null for revisits, and for all records when ``payloads`` is false. Digests and
    per-file record counts are always validated, and a mismatch fails the job.
    """
    folder = _qualify_path(spark, folder)
    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select("file", "records")
    )
    read_partition = partial(
        _read_files,
        folder=folder,
        payloads=payloads,
        schema=_ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "file"
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page and digest whose payload is stored under a larger key to that ``original``."""
    eligible_df = index_df.where(col("size") >= min_bytes)
    # Break ties on the largest key by the smallest URL, since that row is written first.
    original = min_by(struct("page_id", "url"), struct(bitwise_not("page_id"), "url"))
    originals_df = (
        eligible_df.where("page_id IS NOT NULL")
        .groupBy("digest")
        .agg(original.alias("original"))
    )
    pages_df = eligible_df.select("page_id", "digest").distinct()
    return salted_join(pages_df, originals_df, "digest", "page_id").where(
        "NOT page_id <=> original.page_id"
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    file_bytes: int,
    date: str,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _open_filesystem(folder)
    for shard, members in groupby(
        _build_gzip_members(batches, date), lambda member: member.shard
    ):
        # _write_file consumes the same iterator until the file is full, so this loops once per file.
        for file_index, first_member in enumerate(members):
            filename = f"shard-{shard:06d}-{file_index:05d}.warc.gz"
            entry = _write_file(
                filesystem, path, filename, chain([first_member], members), file_bytes
            )
            entry |= {"shard": shard, "first_page_id": first_member.page_id}
            yield pa.RecordBatch.from_pylist([entry], schema)


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[_GzipMember]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (page_id, _), group in groupby(
        rows, lambda row: (row["page_id"], row["digest"])
    ):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = Page(**row["original"])
                continue
            record = serialize_record(
                Page(page_id, row["url"]),
                row["payload"],
                original,
                duplicate_index,
                date,
            )
            yield _GzipMember(
                row["shard"], page_id, zlib.compress(record, wbits=_GZIP_WBITS)
            )
            duplicate_index += 1


def _write_file(
    filesystem: fs.FileSystem,
    path: str,
    filename: str,
    members: Iterable[_GzipMember],
    file_bytes: int,
) -> dict:
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}.open"
    entry = {"file": filename, "records": 0, "bytes": 0}
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for member in members:
            stream.write(member.data)
            checksum.update(member.data)
            entry["records"] += 1
            entry["bytes"] += len(member.data)
            entry["last_page_id"] = member.page_id
            if entry["bytes"] >= file_bytes:
                break
    filesystem.move(temp_path, f"{path}/{filename}")
    return entry | {"sha256": checksum.hexdigest()}


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, payloads: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_file_records(folder, entry["file"], entry["records"]):
            payload = record.payload if payloads else None
            rows.append(record._asdict() | {"payload": payload, "file": entry["file"]})
            buffered_bytes += _HEADER_BYTES + len(payload or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file_records(
    folder: str, filename: str, expected_count: int
) -> Iterator[Record]:
    filesystem, path = _open_filesystem(folder)
    record_count = 0
    with filesystem.open_input_stream(
        f"{path}/{filename}", compression=None, buffer_size=1 << 20
    ) as stream:
        for record in read_records(gzip.GzipFile(fileobj=stream, mode="rb")):
            record_count += 1
            yield record
    if record_count != expected_count:
        raise CorruptArchiveError(
            f"{filename} has {record_count} records; its manifest says {expected_count}"
        )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Resolve a path against Spark's default filesystem, so that Arrow opens the same location."""
    if ":/" in folder:
        return folder
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return os.path.abspath(folder)
    return f"{default_fs.rstrip('/')}/{folder.lstrip('/')}"


def _open_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
