"""Checkpointing, size checks and concurrency helpers shared by all operators."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from assayer.functions.sql import quoted

BROADCAST_BYTES = 32 << 20
MAX_INLINE_ROWS = 2000


class SizeLimitExceededError(ValueError):
    """Raised when data that must stay small, such as a list of classes, exceeds its size limit."""


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a cluster it is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="assayer-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/assayer/{purpose}-{uuid.uuid4().hex}"


def pinned(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Use this instead of :func:`pinned` for iterative state. A checkpoint inherits its plan's size
    estimate, and joins multiply estimates, so after a dozen iterations the estimate has millions
    of digits and query planning stalls. A Parquet table reports its actual size.
    """
    return LoopState().store(df)


class LoopState:
    """Stores iterative state as Parquet in the shared directory, keeping only the latest table."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but also delete the table written by the previous call."""
        spark, previous_path = df.sparkSession, self._path
        self._path = make_unique_path(spark, "state")
        df.write.parquet(self._path)
        if previous_path:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(previous_path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        return spark.read.schema(df.schema).parquet(self._path)


def checkpoint_with_metrics(
    df: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with the values of the given SQL aggregates."""
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session unserialisable,
    # which breaks MLlib models that are later fitted in the same session.
    table = pinned(df)
    (row,) = table.selectExpr(
        *(f"{sql} AS {name}" for name, sql in agg_exprs.items())
    ).collect()
    return table, row.asDict()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and broadcast it if its estimated size is small.

    A larger table is shuffled. The checkpoint makes it a plain scan, so adaptive query execution
    can split skewed partitions, which it cannot do directly above an aggregation.
    """
    return broadcast_if_small_with_metrics(df)[0]


def broadcast_if_small_with_metrics(
    df: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`broadcast_if_small`, but also evaluate SQL aggregates during size estimation.

    The returned metrics include ``is_broadcast``, which indicates the chosen join strategy.
    """
    row_bytes = " + ".join(
        ["32L", *(_estimate_size_sql(quoted(f.name), f.dataType) for f in df.schema)]
    )
    table, metrics = checkpoint_with_metrics(
        df, table_bytes=f"coalesce(sum({row_bytes}), 0)", **agg_exprs
    )
    metrics["is_broadcast"] = metrics["table_bytes"] <= BROADCAST_BYTES
    return (broadcast(table) if metrics["is_broadcast"] else table), metrics


def inline_if_small(df: DataFrame) -> DataFrame:
    """Inline a table that is usually tiny, such as per-class statistics, into the query plan.

    Inlining up to ``MAX_INLINE_ROWS`` rows avoids a checkpoint and lets Spark filter them without
    running a job. A larger table falls back to :func:`broadcast_if_small` and is recomputed.
    """
    arrow_table = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_INLINE_ROWS or arrow_table.nbytes > BROADCAST_BYTES:
        return broadcast_if_small(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def _estimate_size_sql(value_sql: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in a row, in bytes."""
    if (fixed_size := _fixed_size_bytes(kind)) is not None:
        return str(fixed_size)
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, ArrayType) and (
        element_size := _fixed_size_bytes(kind.elementType)
    ):
        return f"24 + {element_size}L * coalesce(array_size({value_sql}), 0)"
    return f"24 + 8L * coalesce(octet_length(CAST({value_sql} AS STRING)), 0)"


def _fixed_size_bytes(kind: DataType) -> int | None:
    if isinstance(kind, StructType):
        sizes = [_fixed_size_bytes(field.dataType) for field in kind]
        return None if None in sizes else 16 + sum(sizes)
    is_fixed = isinstance(kind, AtomicType) and not isinstance(
        kind, StringType | BinaryType
    )
    return 8 if is_fixed else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"More than {limit:,} {description}")
    return rows


def repartition_if_small(df: DataFrame, most: int = sys.maxsize) -> DataFrame:
    """Repartition a small scan across all cores (up to ``most``) before expensive per-row work.

    A DataFrame that already has more partitions than that is returned unchanged.
    """
    num_partitions = min(most, df.sparkSession.sparkContext.defaultParallelism)
    return (
        df.repartition(num_partitions)
        if df.rdd.getNumPartitions() <= num_partitions
        else df
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle before costly tasks, which AQE must not coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(steps) < 2:
        return [step() for step in steps]
    results = dict(run_as_completed(spark, *steps))
    return [results[index] for index in range(len(steps))]


def run_as_completed(
    spark: SparkSession, *steps: Callable[[], Any]
) -> Iterator[tuple[int, Any]]:
    """Like :func:`run_concurrently`, but yield ``(index, result)`` as each step completes."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        for future in as_completed(futures):
            yield futures.index(future), future.result()
