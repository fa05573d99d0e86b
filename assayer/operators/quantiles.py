"""Exact order statistics without a full sort or shuffle of the values.

A quantile sketch has a bounded rank error, so one scan yields lower and upper bounds that bracket
each target rank. Each further scan counts the values below a bracket and sketches only those
inside it, narrowing it by a factor of over 100. Once few values remain inside, a final scan
collects them and selects the result. Groups of tens of millions of rows take two scans, and a
trillion rows take four. A very frequent value ends up as a bracket bound, so it is counted rather
than collected.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from assayer.execution import inline_if_small
from assayer.functions.sql import nan_to_null_sql, quote_identifiers, sql_literal
from assayer.operators.columns import aggregate
from assayer.operators.joins import join_summary

GATHERED_VALUES = 1_000_000

_GRID_STEPS = 512
_BRACKET_FRACTION = 4 / _GRID_STEPS
_GRID_PERCENTILES_SQL = f"from_json('{[step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]}', 'array<double>')"


def values_at_ranks(
    df: DataFrame,
    column: str,
    ranks: Sequence[str],
    by: Sequence[str] = (),
    run: int = 1,
    **aggregations: str,
) -> DataFrame:
    """Return the values of a numeric column at the given ascending ranks, per group.

    ``ranks`` are 1-based SQL expressions over the group's count ``n`` and its keys. The result has
    the keys, ``n``, and the array ``picked``, which holds ``run`` consecutive values starting at
    each rank (null for ranks outside 1..n). Null and NaN values are ignored. ``aggregations`` are
    additional SQL aggregates over ``value``.
    """
    keys = quote_identifiers(by)
    rank_indices = range(len(ranks))
    ranks = [f"BIGINT({rank})" for rank in ranks]
    values_df = df.selectExpr(*keys, f"{nan_to_null_sql(df, column)} AS value")
    is_long = isinstance(values_df.schema["value"].dataType, LongType)

    def build_brackets(sketches: DataFrame, bracket_exprs: Iterable[str]) -> DataFrame:
        bounds_df = sketches.selectExpr(
            *keys, "n", f"array({', '.join(bracket_exprs)}) AS ends"
        )
        bound_exprs = [
            f"ends[{i}][{j}] AS {bound}{i}"
            for i in rank_indices
            for j, bound in enumerate(("lo", "hi"))
        ]
        return inline_if_small(bounds_df.selectExpr(*keys, "n AS _size", *bound_exprs))

    brackets = build_brackets(
        aggregate(values_df, by, n="count(value)", grid=_sketch_sql("value")),
        (_bracket_sql(rank, run, "n", "grid", is_long) for rank in ranks),
    )
    in_bracket = [f"value > lo{i} AND value < hi{i}" for i in rank_indices]
    bound_aggs = {
        f"{bound}{i}": f"any_value({bound}{i})"
        for i in rank_indices
        for bound in ("lo", "hi")
    }
    max_group_size = GATHERED_VALUES / _BRACKET_FRACTION / len(ranks)
    while not brackets.filter(f"_size > {max_group_size}D").isEmpty():
        sketches = aggregate(
            join_summary(values_df, brackets, by),
            by,
            n="count(value)",
            **bound_aggs,
            **{f"below{i}": f"count_if(value <= lo{i})" for i in rank_indices},
            **{f"inside{i}": f"count_if({in_bracket[i]})" for i in rank_indices},
            **{
                f"grid{i}": _sketch_sql(f"IF({in_bracket[i]}, value, NULL)")
                for i in rank_indices
            },
        )
        brackets = build_brackets(
            sketches,
            (_narrow_bracket_sql(i, ranks[i], run, is_long) for i in rank_indices),
        )
        max_group_size /= _BRACKET_FRACTION

    candidates = aggregate(
        join_summary(values_df, brackets, by).selectExpr(
            "*", f"IF({' OR '.join(in_bracket)}, value, NULL) AS kept"
        ),
        by,
        n="count(value)",
        gathered="sort_array(collect_list(kept))",
        **bound_aggs,
        **{
            f"skipped{i}": f"count_if(kept IS NULL AND value <= lo{i})"
            for i in rank_indices
        },
        **aggregations,
    )
    values_sql = ", ".join(
        _value_at_rank_sql(i, f"({ranks[i]} + {offset})")
        for i in rank_indices
        for offset in range(run)
    )
    return candidates.selectExpr(
        *keys, "n", *aggregations, f"array({values_sql}) AS picked"
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: dict[str, float],
    by: Sequence[str] = (),
    **aggregations: str,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per ``probabilities`` entry.

    The quantile for probability p is the value at 0-based position p * (n - 1) in sorted order.
    """
    positions = [
        f"({sql_literal(float(probability))} * (n - 1))"
        for probability in probabilities.values()
    ]
    ranks = [f"floor{position} + 1" for position in positions]
    quantiles = [
        f"picked[{2 * i}] + ({position} - floor{position})"
        f" * coalesce(DOUBLE(picked[{2 * i + 1}]) - picked[{2 * i}], 0) AS {name}"
        for i, (name, position) in enumerate(zip(probabilities, positions, strict=True))
    ]
    order_stats = values_at_ranks(df, column, ranks, by, run=2, **aggregations)
    return order_stats.selectExpr(
        *quote_identifiers(by), "n", *aggregations, *quantiles
    )


def _sketch_sql(value: str) -> str:
    return f"percentile_approx({value}, {_GRID_PERCENTILES_SQL}, {4 * _GRID_STEPS})"


def _bracket_sql(rank: str, run: int, count: str, grid: str, is_long: bool) -> str:
    """Build SQL for bounds one grid step (four times the sketch error) either side of the ranks."""
    first_pos, last_pos = (
        f"try_divide({rank} + {offset}, {count}) * {_GRID_STEPS}"
        for offset in (0, run - 1)
    )
    lo = f"get({grid}, INT(least(greatest(floor({first_pos}) - 1, 0), {_GRID_STEPS})))"
    hi = f"get({grid}, INT(greatest(least(ceil({last_pos}) + 1, {_GRID_STEPS}), 0)))"
    if is_long:
        # The sketch stores doubles, which lose precision beyond 53 bits; widen by the maximum error.
        lo = f"coalesce(try_subtract({lo}, abs({lo} div {2**52})), {-(2**63)}L)"
        hi = f"coalesce(try_add({hi}, abs({hi} div {2**52})), {2**63 - 1}L)"
    return f"array({lo}, {hi})"


def _narrow_bracket_sql(i: int, rank: str, run: int, is_long: bool) -> str:
    """Build SQL to narrow bracket ``i``. Ranks not strictly inside it keep the previous bound."""
    relative_rank = f"({rank} - below{i})"
    inner_bracket = _bracket_sql(relative_rank, run, f"inside{i}", f"grid{i}", is_long)
    lo = f"IF({relative_rank} < 1, lo{i}, greatest(lo{i}, {inner_bracket}[0]))"
    hi = f"IF({relative_rank} + {run - 1} > inside{i}, hi{i}, least(hi{i}, {inner_bracket}[1]))"
    return f"array({lo}, {hi})"


def _value_at_rank_sql(i: int, rank: str) -> str:
    """Build SQL for the collected value at ``rank``, clamped to the bounds of bracket ``i``."""
    index = f"INT(least(greatest({rank} - skipped{i} - 1, -1), size(gathered)))"
    value = (
        f"IF({index} < 0, lo{i}, greatest(lo{i}, least(get(gathered, {index}), hi{i})))"
    )
    return f"IF({rank} >= 1 AND {rank} <= n, {value}, NULL)"
