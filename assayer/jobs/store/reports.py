"""Sales reports and data profiles for order lines. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last

from assayer.operators.aggregates import sums_by_dimension, yearly_trend
from assayer.operators.columns import union_with_tag
from assayer.operators.correlation import corr_matrix
from assayer.operators.profile import (
    describe_numeric,
    histogram,
    missing_profile,
    pair_density,
)
from assayer.operators.ranking import head, slice_rows, top_k, with_row_number
from assayer.outputs import JobOutput
from assayer.sources.tables import read_table

MEASURES = ("sales", "quantity", "discount", "profit", "shipping_cost")
DIMENSIONS = ("market", "category", "sub_category")


def aggregate_sales_by_market_year(orders_df: DataFrame) -> DataFrame:
    """Count lines and sum sales by market and order year, for batch or streaming input."""
    return yearly_trend(orders_df, ["market"], "order_date", "sales", year="order_year")


def select_line_range(orders_df: DataFrame, first: int, last: int) -> DataFrame:
    """Return the order lines with row numbers ``first`` to ``last`` (inclusive) in date order."""
    return slice_rows(orders_df, first, last, _date_sort_columns())


def store_market_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate sales by market and calendar year."""
    return aggregate_sales_by_market_year(_read_orders(spark, tables_dir))


def store_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute total sales by market, by category and by sub-category."""
    return sums_by_dimension(_read_orders(spark, tables_dir), DIMENSIONS, "sales")


def store_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each column's type, non-missing and missing counts, and the missing-value rate."""
    return missing_profile(_read_orders(spark, tables_dir))


def store_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each measure."""
    return histogram(_read_orders(spark, tables_dir), MEASURES)


def store_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the measures."""
    return corr_matrix(_read_orders(spark, tables_dir), MEASURES)


def store_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 2D histogram of every pair of measures, for use in a scatter matrix."""
    return pair_density(_read_orders(spark, tables_dir), MEASURES)


def store_approx_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles of the measures per market in one scan."""
    return describe_numeric(
        _read_orders(spark, tables_dir), MEASURES, by=["market"], exact=False
    )


def store_top_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten order lines by sales overall, and the top three per customer."""
    lines_df = _read_orders(spark, tables_dir).select("customer_id", "row_id", "sales")
    top_by_scope = {
        "overall": top_k(lines_df, "sales", 10, ties=["row_id"]),
        "customer": top_k(lines_df, "sales", 3, ties=["row_id"], by=["customer_id"]),
    }
    return union_with_tag(top_by_scope, "scope").select(
        "scope", "customer_id", "place", "row_id", "sales"
    )


def store_numbered_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign row numbers to the order lines in date order, globally and per customer.

    The first five rows are reported; use :func:`select_line_range` for any other range.
    """
    lines_df = _read_orders(spark, tables_dir).select(
        "row_id", "customer_id", "order_date"
    )
    numbered_df = with_row_number(lines_df, _date_sort_columns())
    with JobOutput(spark, "store_numbered_lines", output_dir) as output:
        output.report(first_lines=head(numbered_df, 5, ["row_no"]))
    return with_row_number(
        numbered_df, ["row_no"], ["customer_id"], "customer_row_no"
    ).select("row_no", "row_id", "customer_id", "order_date", "customer_row_no")


def _read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_orders")


def _date_sort_columns() -> list[Column]:
    return [asc_nulls_last("order_date"), asc("row_id")]
