"""Infer the port of embarkation from the ticket number."""

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs.passengers.features import IS_LABELLED, KEY, read_passengers
from assayer.operators.recoding import learn_rules, match_rules


def passenger_ticket_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each ticket to a port by exact match, falling back to the longest matching prefix.

    The rules map each labelled passenger's ticket, and each prefix of it, to its most frequent port.
    """
    passengers = read_passengers(spark, tables_dir)
    rules = learn_rules(passengers.filter(IS_LABELLED), "ticket", "embarked")
    return match_rules(passengers.select(KEY, "ticket"), "ticket", rules, KEY).drop(
        "ticket"
    )
