"""Insert-only merge into a Parquet table: append the rows whose key is not already present."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery

from assayer.execution import checkpoint_with_metrics
from assayer.functions.sql import as_column, quoted
from assayer.operators.joins import drop_keys
from assayer.streaming.files import start_foreach_batch

_KEY_CLUSTERS = 32


def insert_new_rows(df: DataFrame, table_path: str, key: str) -> None:
    """Append one row per key not already in the table, creating the table if needed.

    Existing rows are never updated, so the call is idempotent and safe to retry if interrupted.
    Only the key column is read, and only from row groups that overlap a bucket of the batch's
    numeric keys, so a few late rows do not trigger a scan of the entire key range between them.
    """
    numeric_key = f"try_cast({quoted(key)} AS DOUBLE)"
    deduplicated_df, key_stats = checkpoint_with_metrics(
        df.dropDuplicates([key]), lo=f"min({numeric_key})", hi=f"max({numeric_key})"
    )
    bounds = lit(key_stats["lo"]), lit(key_stats["hi"])
    buckets = deduplicated_df.groupBy(
        width_bucket(expr(numeric_key), *bounds, lit(_KEY_CLUSTERS))
    )
    key_ranges = buckets.agg(F.min(quoted(key)), F.max(quoted(key))).collect()
    range_filter = reduce(
        or_, (as_column(key).between(lo, hi) for _, lo, hi in key_ranges), lit(False)
    )
    deduplicated_df.limit(0).write.mode("ignore").parquet(table_path)
    existing_df = (
        df.sparkSession.read.schema(df.schema).parquet(table_path).filter(range_filter)
    )
    new_df = drop_keys(deduplicated_df, existing_df, [key]).sortWithinPartitions(
        quoted(key)
    )
    new_df.write.mode("append").parquet(table_path)


def start_merge(
    stream: DataFrame,
    table_path: str,
    key: str,
    checkpoint_dir: str,
    available_now: bool = False,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and merge the result into the table on ``key``.

    Rows are deduplicated against the target table, so no streaming state or watermark is needed.
    Each row is inserted once, no matter how late it or its duplicates arrive.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        insert_new_rows(transform(batch_df), table_path, key)

    return start_foreach_batch(stream, merge_batch, checkpoint_dir, available_now)
