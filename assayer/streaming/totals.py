"""Persist the results of a streaming aggregation to a Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from assayer.functions.sql import quote_identifiers
from assayer.streaming.files import start_foreach_batch


def start_totals(
    totals: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Start a query that appends the totals of the groups updated by each micro-batch.

    Rows are versioned by batch ID, so replaying a batch after a failure only duplicates an
    existing version. Read the table with :func:`read_totals`.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        versions = updates_df.withColumn("batch_no", expr(f"{batch_id}L"))
        versions.write.mode("append").parquet(table_path)

    return start_foreach_batch(
        totals, write_batch, checkpoint_dir, available_now, output_mode="update"
    )


def read_totals(
    spark: SparkSession, table_path: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the latest stored totals for each group."""
    versions = spark.read.parquet(table_path)
    value_cols = quote_identifiers(
        name for name in versions.columns if name not in (*group_cols, "batch_no")
    )
    latest = expr(f"max_by(struct({', '.join(value_cols)}), batch_no) AS latest")
    return (
        versions.groupBy(*quote_identifiers(group_cols))
        .agg(latest)
        .select(*quote_identifiers(group_cols), "latest.*")
    )
