"""Row numbers, running totals and top-k rows, computed without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from assayer.execution import pinned
from assayer.functions.sql import (
    ColumnOrName,
    as_column,
    nan_to_null_sql,
    quoted,
    quote_identifiers,
    sql_literal,
)
from assayer.operators.columns import aggregate, derive_columns
from assayer.operators.joins import join_summary

# Up to this rank, Spark keeps only each group's top rows before the window shuffle.
MAP_SIDE_RANK_LIMIT = 1000
_COMBINE_SQL = {"sum": "coalesce({}, 0) + coalesce({}, 0)", "max": "greatest({}, {})"}


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    **sum_exprs: str,
) -> DataFrame:
    """Add the cumulative sum of each SQL expression per group, including the current row.

    Rows are range-partitioned, so a skewed group spans many partitions of similar size. Each
    partition computes local sums, then adds its group's total from the preceding partitions.
    """
    keys = quote_identifiers(by)
    sort_columns = [as_column(column) for column in order_by]
    partitioned = pinned(
        _range_partition(df, [*keys, *sort_columns]).withColumn(
            "_range", spark_partition_id()
        )
    )
    window = Window.partitionBy(*keys, "_range").orderBy(*sort_columns)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_sums = partitioned.withColumns(
        {name: F.expr(f"sum({expr})").over(window) for name, expr in sum_exprs.items()}
    )
    return _add_partition_offsets(local_sums, partitioned, by, sum_exprs)


def with_prefix_suffix_totals(
    df: DataFrame,
    order_by: str,
    by: Sequence[str],
    upto: Mapping[str, tuple[str, str]],
    after: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add prefix and suffix aggregates, like :func:`with_running_totals`. ``by`` must not be empty.

    Each new column is the ``sum`` or ``max`` of a SQL expression. Those in ``upto`` cover the
    group's rows up to and including the current row; those in ``after`` cover the following rows.
    """
    keys = ", ".join(quote_identifiers(by))
    ordered = _range_partition(df, quote_identifiers([*by, order_by]))
    partitioned = pinned(ordered.withColumn("_range", spark_partition_id()))
    subtotal_exprs = {}
    offset_exprs = {}
    total_exprs = {}
    for aggregations, direction, frame_end in (
        (upto, "ASC", "CURRENT ROW"),
        (after, "DESC", "1 PRECEDING"),
    ):
        frame = f"{direction} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        offset_window = (
            f"OVER (PARTITION BY {keys} ORDER BY _range {frame} 1 PRECEDING)"
        )
        local_window = f"OVER (PARTITION BY {keys}, _range ORDER BY {quoted(order_by)} {frame} {frame_end})"
        for name, (function, expr) in aggregations.items():
            subtotal_exprs[f"_{name}"] = f"{function}({expr})"
            offset_exprs[f"_{name}"] = f"{function}(_{name}) {offset_window}"
            total_exprs[name] = _COMBINE_SQL[function].format(
                f"{function}({expr}) {local_window}", f"_{name}"
            )
    offsets = derive_columns(
        aggregate(partitioned, [*by, "_range"], **subtotal_exprs), **offset_exprs
    )
    # Only a partition's first and last groups can cross its boundaries: at most two rows each.
    boundary_offsets = broadcast(offsets.dropna(how="all", subset=list(offset_exprs)))
    return derive_columns(
        join_summary(partitioned, boundary_offsets, [*by, "_range"]), **total_exprs
    ).drop("_range", *offset_exprs)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add consecutive 1-based row numbers, overall or per group."""
    if by:
        return with_running_totals(df, order_by, by, **{name: "1L"})
    sort_columns = [as_column(column) for column in order_by]
    # The low 33 bits of this ID are the row index within the partition, so no window is needed.
    local_row_number = (
        f"(monotonically_increasing_id() & {2**33 - 1}) + 1 AS {quoted(name)}"
    )
    ordered = _range_partition(df, sort_columns).sortWithinPartitions(*sort_columns)
    partitioned = pinned(
        ordered.selectExpr("*", "spark_partition_id() AS _range", local_row_number)
    )
    return _add_partition_offsets(partitioned, partitioned, (), {name: "1L"})


def head(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows in the given order."""
    return df.orderBy(*map(as_column, order_by)).limit(n)


def slice_rows(
    df: DataFrame, start: int, end: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return rows ``start`` to ``end`` (1-based, inclusive) in the given order, with ``row_no``."""
    return with_row_number(df, order_by).filter(col("row_no").between(start, end))


def top_k(
    df: DataFrame, score: str, k: int, ties: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest-scoring rows, overall or per group, with their rank in ``place``.

    Null and NaN scores are excluded. Ties are broken by the ``ties`` columns, ascending.
    """
    scored = df.filter(f"{nan_to_null_sql(df, score)} IS NOT NULL")
    sort_columns = [as_column(score).desc(), *map(as_column, ties)]
    if k > MAP_SIDE_RANK_LIMIT:
        ranked = with_row_number(scored, sort_columns, by, "place").filter(
            f"place <= {k}"
        )
        return ranked.withColumn("place", F.expr("INT(place)"))
    if by:
        rank = row_number().over(
            Window.partitionBy(*quote_identifiers(by)).orderBy(*sort_columns)
        )
        return scored.withColumn("place", rank).filter(f"place <= {k}")
    sort_key = f"struct(-{quoted(score)}, {', '.join(quote_identifiers(ties))})"
    top_rows = head(scored, k, sort_columns).selectExpr(
        f"sort_array(collect_list(struct({sort_key}, struct(*) AS line))).line AS lines"
    )
    return top_rows.selectExpr("posexplode(lines)").selectExpr(
        "col.*", "pos + 1 AS place"
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df``, adding the source partition ID so that tied rows can be split."""
    tagged = df.withColumn("_source", spark_partition_id())
    return tagged.repartitionByRange(*order_by, "_source").drop("_source")


def _add_partition_offsets(
    local_sums: DataFrame,
    partitioned: DataFrame,
    by: Sequence[str],
    sum_exprs: dict[str, str],
) -> DataFrame:
    """Add each group's total from the preceding partitions to its partition-local sums."""
    subtotal_exprs = {
        f"_own{i}": f"coalesce(sum({expr}), 0)"
        for i, expr in enumerate(sum_exprs.values())
    }
    subtotals = aggregate(partitioned, [*by, "_range"], **subtotal_exprs)
    if by:
        offset_window = f"""OVER (PARTITION BY {", ".join(quote_identifiers(by))} ORDER BY _range
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        offsets = subtotals.withColumns(
            {name: F.expr(f"sum({name}) {offset_window}") for name in subtotal_exprs}
        )
        # Only a partition's first group can start in an earlier one: at most one row per partition.
        local_sums = join_summary(
            local_sums, broadcast(offsets.filter("_own0 IS NOT NULL")), [*by, "_range"]
        )
        offset_exprs = [f"coalesce({name}, 0)" for name in subtotal_exprs]
    else:
        rows_by_partition, offset_exprs = {
            row[0]: row for row in subtotals.collect()
        }, []
        for name in subtotal_exprs:
            partition_sums = (
                rows_by_partition[i][name] if i in rows_by_partition else 0
                for i in range(max(rows_by_partition, default=0))
            )
            offset_exprs.append(
                f"{sql_literal(accumulate(partition_sums, initial=0))}[_range]"
            )
    total_exprs = {
        name: f"coalesce({quoted(name)}, 0) + {offset}"
        for name, offset in zip(sum_exprs, offset_exprs, strict=True)
    }
    return derive_columns(local_sums, **total_exprs).drop("_range", *subtotal_exprs)
