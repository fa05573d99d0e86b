"""Sparse document-term matrices, stored in long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from assayer.functions.sql import quoted, quote_identifiers
from assayer.operators.columns import aggregate
from assayer.operators.joins import keep_keys
from assayer.operators.ranking import top_k, with_row_number

MIN_TERM_LENGTH = 3


def term_occurrences(
    df: DataFrame,
    text_column: str,
    keep_columns: Sequence[str] = (),
    min_length: int = MIN_TERM_LENGTH,
) -> DataFrame:
    """Return one ``term`` row per space-delimited token of at least ``min_length`` characters."""
    tokens = df.selectExpr(
        *quote_identifiers(keep_columns),
        f"explode(split({quoted(text_column)}, ' ')) AS term",
    )
    return tokens.filter(f"length(term) >= {min_length}")


def term_counts(
    df: DataFrame,
    key: Sequence[str],
    text_column: str,
    min_length: int = MIN_TERM_LENGTH,
) -> DataFrame:
    """Count the occurrences ``n`` of each term per document or group of documents."""
    occurrences = term_occurrences(df, text_column, key, min_length)
    return occurrences.groupBy(*quote_identifiers(key), "term").agg(
        expr("count(*) AS n")
    )


def frequent_terms(counts: DataFrame, min_count: int, **aggregations: str) -> DataFrame:
    """Return the terms from :func:`term_counts` whose ``total`` is at least ``min_count``.

    ``aggregations`` are additional SQL aggregates over each term's documents.
    """
    return aggregate(counts, ["term"], total="sum(n)", **aggregations).filter(
        f"total >= {min_count}"
    )


def term_presence(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the document-term pairs for terms in ``vocabulary``. Absent terms have no row."""
    return keep_keys(counts, vocabulary, ["term"]).drop("n")


def top_terms(
    counts: DataFrame, by: Sequence[str] = (), k: int | None = None, min_count: int = 1
) -> DataFrame:
    """Rank terms by ``total`` descending, overall or per group, with the rank in ``place``.

    Returns the top ``k`` terms, or all of them if ``k`` is None.
    """
    totals = counts.groupBy(*quote_identifiers(by), "term").agg(expr("sum(n) AS total"))
    totals = totals.filter(f"total >= {min_count}")
    if k is None:
        return with_row_number(totals, [desc("total"), "term"], by, "place")
    return top_k(totals, "total", k, ["term"], by).withColumn(
        "place", expr("BIGINT(place)")
    )
