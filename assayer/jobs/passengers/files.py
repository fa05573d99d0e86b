"""Ingestion of raw passenger CSVs, with labelled and unlabelled rows in separate files."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import checkpoint_with_metrics, run_concurrently
from assayer.operators.columns import union_with_tag
from assayer.sources.databases import RowCountError
from assayer.sources.delimited import read_csv
from assayer.sources.tables import SCHEMAS

TRAIN_SCHEMA = SCHEMAS["passengers"]
TEST_SCHEMA = TRAIN_SCHEMA.replace("survived INT,", "")


def read_passenger_files(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Read and union the train and test CSV files, setting ``table_name`` to TRAIN or TEST."""
    sources = {
        "TRAIN": read_csv(spark, train_path, schema=TRAIN_SCHEMA, multiline=True),
        "TEST": read_csv(spark, test_path, schema=TEST_SCHEMA, multiline=True),
    }
    count_exprs = {tag: f"count_if(table_name = '{tag}')" for tag in sources}
    (union_df, union_counts), *source_counts = run_concurrently(
        spark,
        lambda: checkpoint_with_metrics(
            union_with_tag(sources, "table_name"), **count_exprs
        ),
        *(df.count for df in sources.values()),
    )
    if [union_counts[tag] for tag in sources] != source_counts:
        raise RowCountError(
            f"Read {source_counts} passengers, but the stack holds {union_counts}"
        )
    return union_df.selectExpr(
        "passenger_id", "table_name", "* EXCEPT (passenger_id, table_name)"
    )
