"""Exact-size splits, samples and cross-validation folds.

Rows are randomly ordered by a seeded hash of their unique key, so results do not depend on row
order, partitioning or task retries. A cut point is the hash value at the target rank. Rows are
assigned by comparison with the cut points, without being sorted or shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from assayer.execution import inline_if_small
from assayer.functions.sql import quoted, quote_identifiers, sql_literal
from assayer.operators.joins import join_summary
from assayer.operators.quantiles import values_at_ranks

Proportion = Fraction | float


def ordered_split(
    df: DataFrame,
    key: str,
    train_fraction: Proportion,
    names: tuple[str, str] = ("train", "test"),
    among: str = "TRUE",
) -> DataFrame:
    """Add ``split``, using the first ``train_fraction`` of rows in ``key`` order for training.

    The training size is rounded down. Only rows matching the SQL condition ``among`` are split;
    the others get a null ``split``.
    """
    numerator, denominator = _to_integer_ratio(train_fraction)
    cut_points = values_at_ranks(
        df.filter(among), key, [f"{numerator} * n div {denominator}"]
    )
    split_expr = f"IF({among}, {_split_name_sql(quoted(key), *names)}, NULL) AS split"
    return _with_cut_points(df, cut_points).selectExpr(
        *quote_identifiers(df.columns), split_expr
    )


def random_split(
    df: DataFrame,
    key: str,
    test_fraction: Proportion,
    seed: int,
    names: tuple[str, str] = ("train", "test"),
    among: str = "TRUE",
) -> DataFrame:
    """Add ``split`` and ``test_rows``, assigning a random ``test_fraction`` to ``names[1]``.

    The test size is rounded up. Only rows matching the SQL condition ``among`` are split; the
    others get a null ``split``.
    """
    numerator, denominator = _to_integer_ratio(test_fraction)
    test_size_template = f"({numerator} * {{n}} + {denominator - 1}) div {denominator}"
    hash_expr = _draw(key, seed, "'split'")
    hashed = df.filter(among).selectExpr(f"{hash_expr} AS draw")
    cut_points = values_at_ranks(hashed, "draw", [test_size_template.format(n="n")])
    return _with_cut_points(df, cut_points).selectExpr(
        *quote_identifiers(df.columns),
        f"{test_size_template.format(n='_rows')} AS test_rows",
        f"IF({among}, {_split_name_sql(hash_expr, *reversed(names))}, NULL) AS split",
    )


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    train_fraction: Proportion,
    seed: int,
    names: tuple[str, str] = ("train", "holdout"),
) -> DataFrame:
    """Add ``class_rows``, ``class_train_rows`` and ``split``, sampling each class separately.

    Each class's training size is rounded half up. Unlabelled rows get nulls.
    """
    numerator, denominator = _to_integer_ratio(train_fraction)
    train_size_template = (
        f"({2 * numerator} * {{n}} + {denominator}) div {2 * denominator}"
    )
    hash_expr = _draw(key, seed, "'stratified'")
    hashed = df.filter(f"{quoted(label)} IS NOT NULL").selectExpr(
        quoted(label), f"{hash_expr} AS _draw"
    )
    cut_points = values_at_ranks(
        hashed, "_draw", [train_size_template.format(n="n")], [label]
    )
    return _with_cut_points(df, cut_points, [label]).selectExpr(
        *quote_identifiers(df.columns),
        "_rows AS class_rows",
        f"{train_size_template.format(n='_rows')} AS class_train_rows",
        f"IF(_rows > 0, {_split_name_sql(hash_expr, *names)}, NULL) AS split",
    )


def mark_undersample(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Return the labelled rows with ``class_rows``, ``target_rows`` and a ``kept`` flag.

    Each class is sampled without replacement to exactly the size of the minority class.
    """
    labelled = df.filter(f"{quoted(label)} IS NOT NULL")
    hash_expr = _draw(key, seed, "'undersample'")
    minority_size = (
        labelled.groupBy(quoted(label)).count().agg(F.min("count")).first()[0] or 0
    )
    hashed = labelled.selectExpr(quoted(label), f"{hash_expr} AS _draw")
    cut_points = values_at_ranks(hashed, "_draw", [str(minority_size)], [label])
    return _with_cut_points(labelled, cut_points, [label]).selectExpr(
        *quote_identifiers(df.columns),
        "_rows AS class_rows",
        f"{minority_size}L AS target_rows",
        f"{hash_expr} <= _cuts[0] AS kept",
    )


def undersample(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Balance the classes by randomly undersampling each to the size of the minority class."""
    return (
        mark_undersample(df, label, key, seed)
        .filter("kept")
        .select(*quote_identifiers(df.columns))
    )


def contiguous_folds(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Add a 1-based ``fold`` of contiguous rows in ``key`` order, with the larger folds first."""
    cut_points = values_at_ranks(df, key, _fold_boundaries_sql(num_folds))
    fold_expr = f"{_fold(quoted(key), '_cuts')} AS fold"
    return _with_cut_points(df, cut_points).selectExpr(
        *quote_identifiers(df.columns), fold_expr
    )


def random_folds(df: DataFrame, key: str, num_folds: int, seed: int) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one row."""
    hashed = df.selectExpr("*", f"""{_draw(key, seed, "'folds'")} AS _draw""")
    return contiguous_folds(hashed, "_draw", num_folds).drop("_draw")


def stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int, seed: int, repeats: int = 1
) -> DataFrame:
    """Return the labelled rows with ``folds``, an array of one random 1-based fold per repeat.

    Within each class and repeat, fold sizes differ by at most one row.
    """
    labelled = df.filter(f"{quoted(label)} IS NOT NULL")
    hash_exprs = [_draw(key, seed, f"'folds', {repeat}") for repeat in range(repeats)]
    hashed = labelled.selectExpr(
        quoted(label), f"posexplode(array({', '.join(hash_exprs)})) AS (_repeat, _draw)"
    )
    cut_points = (
        values_at_ranks(
            hashed, "_draw", _fold_boundaries_sql(num_folds), [label, "_repeat"]
        )
        .groupBy(quoted(label), "n")
        .agg(expr("sort_array(collect_list(struct(_repeat, picked))).picked AS picked"))
    )
    folds_sql = ", ".join(
        _fold(hash_expr, f"_cuts[{repeat}]")
        for repeat, hash_expr in enumerate(hash_exprs)
    )
    return _with_cut_points(labelled, cut_points, [label]).selectExpr(
        *quote_identifiers(df.columns), f"array({folds_sql}) AS folds"
    )


def _to_integer_ratio(fraction: Proportion) -> tuple[int, int]:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}")
    return Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()


def _draw(key: str, seed: int, salt: str) -> str:
    """Build SQL for a seeded hash of ``key``.

    ``salt`` keeps samples that share a seed independent. Distinct 64-bit keys never collide.
    """
    return f"xxhash64({salt}, {seed}L, {quoted(key)})"


def _split_name_sql(value: str, lower_name: str, upper_name: str) -> str:
    return (
        f"IF({value} <= _cuts[0], {sql_literal(lower_name)}, {sql_literal(upper_name)})"
    )


def _fold_boundaries_sql(num_folds: int) -> list[str]:
    if num_folds < 2:
        raise ValueError("At least two folds are needed")
    return [
        f"{fold} * (n div {num_folds}) + least({fold}, n % {num_folds})"
        for fold in range(1, num_folds)
    ]


def _fold(value: str, cut_points: str) -> str:
    """Build SQL for the fold number: one plus the number of cut points below ``value``."""
    return f"INT(array_position(sort_array(concat({cut_points}, array({value}))), {value}))"


def _with_cut_points(
    df: DataFrame, cut_points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the group's row count ``_rows`` and cut points ``_cuts`` to every row."""
    cut_points = cut_points.withColumnsRenamed({"n": "_rows", "picked": "_cuts"})
    if by:
        return join_summary(df, inline_if_small(cut_points), by)
    row_count, cut_values = cut_points.first()
    data_type = cut_points.schema["_cuts"].dataType.simpleString()
    return df.selectExpr(
        "*",
        f"{row_count}L AS _rows",
        f"CAST({sql_literal(cut_values)} AS {data_type}) AS _cuts",
    )
