"""Skew-safe joins that add per-key values to rows, using broadcasts or salting for hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from assayer.execution import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
    get_task_count,
)
from assayer.functions.sql import quoted, quote_identifiers
from assayer.operators.columns import aggregate

_SALTS_PER_TASK = 4


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-group summary to ``df`` using null-safe key equality.

    Without ``by``, the summary must be a single row and is added as a scalar subquery. Pass the
    summary through :func:`assayer.execution.broadcast_if_small` first unless ``df`` is known to
    be small.
    """
    if not by:
        summary_row = summary.selectExpr("struct(*)").scalar()
        return df.withColumn("_summary", summary_row).selectExpr(
            "* EXCEPT (_summary)", "_summary.*"
        )
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(by)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(summary.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Add SQL aggregates computed over each row's group.

    Aggregates map-side and joins back, because a window would sort a whole group in one task.
    """
    summary = aggregate(df, by, **aggregations)
    return join_summary(df, broadcast_if_small(summary) if by else summary, by)


def join_columns(
    df: DataFrame, other: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from ``other`` on ``key``; unmatched rows get nulls."""
    return df.join(
        other.select(*quote_identifiers([*key, *columns])), list(key), "left"
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], strict: bool = True
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``. If ``strict``, a missing key fails the job."""
    joined = df.join(
        broadcast_if_small(lookup_df.withColumn("_found", lit(True))), list(on), "left"
    )
    if strict:
        key_json = f"to_json(struct({', '.join(quote_identifiers(on))}))"
        joined = joined.filter(
            f"coalesce(_found, raise_error(concat('No entry for ', {key_json})))"
        )
    return joined.drop("_found")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], *salt_columns: str
) -> DataFrame:
    """Left join ``lookup_df``, broadcasting it if small and otherwise using :func:`salted_join`."""
    lookup_df, metrics = broadcast_if_small_with_metrics(lookup_df)
    if metrics["is_broadcast"]:
        return df.join(lookup_df, list(on), "left")
    return salted_join(df, lookup_df, on, *salt_columns)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], *salt_columns: str
) -> DataFrame:
    """Left join, salting keys that exceed about a quarter of one task's share of ``df``.

    The rows of a hot key, including null, are salted by a hash of ``salt_columns``. Only the
    ``lookup_df`` rows for hot keys are replicated.
    """
    num_buckets = _SALTS_PER_TASK * get_task_count(df.sparkSession)
    key_counts = aggregate(df, on, _rows="count(*)")
    counts_with_total = join_summary(
        key_counts, aggregate(key_counts, (), _total="sum(_rows)"), ()
    )
    salt_counts = counts_with_total.selectExpr(
        *quote_identifiers(on), f"ceil({num_buckets} * _rows / _total) AS _salts"
    )
    # Safe to broadcast: fewer than ``num_buckets`` keys can each exceed one bucket of rows.
    hot_keys = broadcast(salt_counts.filter("_salts > 1"))
    salted = join_summary(df, hot_keys, on).selectExpr(
        "* EXCEPT (_salts)",
        f"pmod(xxhash64({', '.join(quote_identifiers(salt_columns))}), coalesce(_salts, 1)) AS _salt",
    )
    replicated = join_summary(lookup_df, hot_keys, on).selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"], "left").drop("_salt")


def keep_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys`` (left semi join)."""
    return df.join(keys, list(on), "left_semi").select(*quote_identifiers(df.columns))


def drop_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``keys`` (left anti join)."""
    return df.join(keys, list(on), "left_anti").select(*quote_identifiers(df.columns))


def set_difference(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, matching columns by name."""
    return df.subtract(other.select(*quote_identifiers(df.columns)))


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_column: str,
    rows_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join with a ``shard`` column to add to the join key.

    Each key's rows in ``left`` are hashed by ``salt_column`` into shards of about
    ``rows_per_shard`` rows. Its rows in ``right`` are replicated once per shard, so only hot keys
    incur the replication cost.
    """
    shard_counts = broadcast_if_small(
        aggregate(left, on, _shards=f"ceil(count(*) / {rows_per_shard})")
    )
    salted = left.join(shard_counts, list(on)).selectExpr(
        "* EXCEPT (_shards)", f"pmod(xxhash64({quoted(salt_column)}), _shards) AS shard"
    )
    replicated = right.join(shard_counts, list(on)).selectExpr(
        "* EXCEPT (_shards)", "explode(sequence(0L, _shards - 1)) AS shard"
    )
    return salted, replicated
