"""Text cleaning and term frequencies for SMS messages."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, repartition_if_small
from assayer.functions.text import clean_text
from assayer.operators.columns import union_by_name
from assayer.operators.terms import term_counts, top_terms
from assayer.sources.rules import load_rules
from assayer.sources.tables import read_table

IS_LABELLED = "msg_type IN ('ham', 'spam')"
# The minimum count applies to the overall word cloud; the term limit applies to per-class ones.
WORD_CLOUD_MIN_COUNT = 40
WORD_CLOUD_MAX_TERMS = 40


def read_stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    """Read the stop words from the ``recode_rules`` table."""
    return list(
        load_rules(read_table(spark, tables_dir, "recode_rules"), ["stop_word"])[
            "stop_word"
        ]
    )


def clean_messages(messages_df: DataFrame, stop_words: list[str]) -> DataFrame:
    """Return the id, label and ``clean_text`` of each message."""
    clean_text_col = clean_text("msg_text", stop_words).alias("clean_text")
    return repartition_if_small(messages_df).select(
        "message_id", "msg_type", clean_text_col
    )


def sms_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase each message and remove digits, stop words, punctuation and extra whitespace."""
    return _cleaned(spark, tables_dir).drop("msg_type")


def sms_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sparse document-term matrix of all messages."""
    return term_counts(_cleaned(spark, tables_dir), ["message_id"], "clean_text")


def sms_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most frequent terms overall, in spam and in ham, for use in word clouds."""
    counts_df = pinned(
        term_counts(_cleaned(spark, tables_dir), ["msg_type"], "clean_text")
    )
    overall_df = top_terms(counts_df, min_count=WORD_CLOUD_MIN_COUNT)
    per_class_df = top_terms(
        counts_df.filter(IS_LABELLED), by=["msg_type"], k=WORD_CLOUD_MAX_TERMS
    )
    return union_by_name(
        overall_df.selectExpr("'all' AS scope", "*"),
        per_class_df.withColumnRenamed("msg_type", "scope"),
    )


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages_df = read_table(spark, tables_dir, "sms_messages")
    return clean_messages(messages_df, read_stop_words(spark, tables_dir))
