"""Shared DataFrame helpers for adding columns, materializing tables and balancing partitions."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from assayer.execution import make_unique_path, get_task_count
from assayer.functions.sql import as_column, literal_column

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLES_PER_RANGE = 32


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names that are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once per row.

    The struct is expanded with a generator, which stops the optimiser from duplicating the
    expression for each field.
    """
    field_names = df.select(struct_col.alias("fields")).schema[0].dataType.names
    other_columns = columns_except(df, field_names)
    struct_df = df.select(
        *map(as_column, other_columns), struct_col.alias(field_names[0])
    )
    return struct_df.select(
        *map(as_column, other_columns), inline(array(as_column(field_names[0])))
    )


def materialize_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or make_unique_path(spark, "corpus")
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_parquet`, but use a temporary directory that is deleted on exit."""
    spark = df.sparkSession
    path = make_unique_path(spark, "scratch")
    try:
        yield materialize_parquet(df, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def repartition_to_all_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer non-empty partitions than cores.

    Uses only built-in Spark operations.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(cores) if non_empty_partitions < cores else df


def salted_join(
    df: DataFrame, summary_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join each row to its key's single summary row, salting to spread hot keys across all tasks.

    A summary row is replicated only for the salts that occur with its key, so rare keys add no
    overhead.
    """
    num_salts = 4 * get_task_count(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(summary_df, key)
    # Force a sort-merge join. If the salted rows were broadcast, all rows of a hot key would be
    # joined in the one task that replicated its summary row.
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def compute_range_bounds(
    df: DataFrame, key: str, weight: Column, num_ranges: int
) -> list[int]:
    """Return ascending bounds that split an integer key into ranges of roughly equal total weight.

    The bounds are derived from about 32 keys per range, sampled by key hash. Unlike the sampling
    in ``repartitionByRange``, this is deterministic across runs and file layouts.
    """
    weighted = df.select(as_column(key).alias("key"), weight.alias("weight"))
    total_weight = weighted.agg(F.sum("weight")).first()[0] or 1
    probability = col("weight") * (_SAMPLES_PER_RANGE * num_ranges / total_weight)
    sample = weighted.filter(
        col("key").isNotNull() & (uniform_hash(col("key")) < probability)
    )
    sampled_keys = sorted(row.key for row in sample.select("key").distinct().collect())
    return sorted(
        {
            sampled_keys[len(sampled_keys) * i // num_ranges]
            for i in range(1, num_ranges)
            if sampled_keys
        }
    )


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending bounds that are at most ``key`` using binary search; 0 for a null key."""
    bounds_array = literal_column(bounds).cast("array<bigint>")
    steps = literal_column(
        [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def uniform_hash(*columns: Column) -> Column:
    """Hash the columns to a deterministic value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
