"""Ingestion of raw SMS messages from one large CSV file with multiline text fields."""

from pyspark.sql import DataFrame, SparkSession

from assayer.sources.delimited import read_numbered_csv
from assayer.sources.tables import SCHEMAS


def read_message_file(
    spark: SparkSession, path: str, chunk_bytes: int | None = None
) -> DataFrame:
    """Read messages with their ``record_no``. NA is parsed as null; empty strings are preserved."""
    messages = read_numbered_csv(
        spark, path, ",", ["NA"], SCHEMAS["sms_messages"], chunk_bytes
    )
    return messages.select("message_id", "record_no", "msg_type", "msg_text")
