"""Parse raw census lines, drop incomplete rows and derive categorical features."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.execution import pinned, run_concurrently, repartition_if_small
from assayer.functions.levels import bin_numeric, case_label, recode, recode_prefix
from assayer.models.features import Features
from assayer.models.multiway import fit_multiway_trees
from assayer.models.splits import split_scores
from assayer.operators.aggregates import class_proportions
from assayer.operators.columns import (
    ValidationResult,
    cast_columns,
    drop_missing,
    require_complete,
)
from assayer.operators.profile import missing_profile
from assayer.operators.ranking import with_row_number
from assayer.operators.sampling import ordered_split
from assayer.outputs import JobOutput
from assayer.sources.delimited import parse_lines
from assayer.sources.rules import audit_rules, load_rules
from assayer.sources.tables import read_table

CENSUS_SCHEMA = """
    age INT, work_class STRING, fnlwgt INT, education STRING, education_num INT,
    marital_status STRING, occupation STRING, relationship STRING, race STRING, sex STRING,
    capital_gain INT, capital_loss INT, hours_per_week INT, country STRING, income STRING"""

RAW_FEATURES = Features(
    categorical=(
        "work_class",
        "education",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "country",
    ),
    numeric=(
        "age",
        "fnlwgt",
        "education_num",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
    ),
)
FEATURES = Features(
    categorical=(
        "age_group",
        "work_class",
        "education",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "hours_band",
        "country",
        "investment",
    )
)

# Fraction of complete rows used for training, taken from the start of the file.
TRAIN_FRACTION = Fraction(20000, 30162)
# Inclusive upper bin edges and bin labels.
AGE_GROUPS = (18, 25, 60), ("Youth", "YoungAdult", "Adult", "SeniorAdult")
HOURS_BANDS = (20, 40, 60), ("LOOSE", "NORMAL", "OVERTIME", "INSANE")
# Recode function for each column, applied with the rule set of the same name.
RECODERS = {
    "education": recode_prefix,
    "work_class": recode_prefix,
    "marital_status": recode,
    "country": recode,
}


def parse_census(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> ValidationResult:
    """Parse valid lines into typed columns and quarantine malformed lines with a reason."""
    lines_df = repartition_if_small(read_table(spark, tables_dir, "census_lines"))
    return parse_lines(lines_df, "raw_line", CENSUS_SCHEMA, strict=strict)


def categorise_features(parsed_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Drop incomplete rows, make every feature categorical and checkpoint the result."""
    mappings = load_rules(rules_df, list(RECODERS))
    investment = [
        (expr("capital_gain > 0"), "Gain"),
        (expr("capital_loss > 0"), "Loss"),
    ]
    features_df = drop_missing(parsed_df).withColumns(
        {
            "age_group": bin_numeric("age", *AGE_GROUPS, closed="right"),
            "hours_band": bin_numeric("hours_per_week", *HOURS_BANDS, closed="right"),
            "investment": case_label(investment, "None"),
            **{
                name: recoder(name, mappings[name])
                for name, recoder in RECODERS.items()
            },
        }
    )
    return pinned(features_df.select("line_no", *FEATURES.names, "income"))


def load_categorised_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the input tables and apply :func:`categorise_features`."""
    rules_df = read_table(spark, tables_dir, "recode_rules")
    return categorise_features(parse_census(spark, tables_dir).valid, rules_df)


def census_parsed(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the headerless, padded lines; quarantine malformed ones, or fail if ``strict``."""
    parsed_df, malformed_df = parse_census(spark, tables_dir, strict)
    with JobOutput(spark, "census_parsed", output_dir) as output:
        output.report(quarantine=malformed_df)
    return parsed_df


def census_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the columns with missing values, to show the impact of dropping incomplete rows."""
    profile_df = missing_profile(
        parse_census(spark, tables_dir).valid, only_missing=True
    )
    return profile_df.select("column_name", "row_count", "missing", "missing_pct")


def census_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return categorical features for complete rows, renumbered and split in file order."""
    df = load_categorised_census(spark, tables_dir)
    numbered_df, count = run_concurrently(
        spark, lambda: with_row_number(df, ["line_no"]), df.count
    )
    split_expr = (
        f"IF(row_no <= {int(TRAIN_FRACTION * count)}, 'train', 'test') AS split"
    )
    validated_df = require_complete(numbered_df, [*FEATURES.names, "income"])
    return validated_df.selectExpr(
        "line_no", "row_no", split_expr, *FEATURES.names, "income"
    )


def census_recode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the recode rules: report each level's mapping, unmapped levels and unused rules."""
    df = drop_missing(parse_census(spark, tables_dir).valid)
    prefix_cols, exact_cols = (
        [name for name in RECODERS if RECODERS[name] is func]
        for func in (recode_prefix, recode)
    )
    return audit_rules(
        df, read_table(spark, tables_dir, "recode_rules"), prefix_cols, exact_cols
    )


def census_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare train and test class proportions to check that the file-order split is unbiased."""
    income_df = pinned(
        drop_missing(parse_census(spark, tables_dir).valid).select("line_no", "income")
    )
    proportions_df = class_proportions(
        ordered_split(income_df, "line_no", TRAIN_FRACTION), "income", ["split"]
    )
    return proportions_df.withColumnRenamed("group_rows", "split_rows")


def census_split_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Gini impurity and error rate for every candidate root split of an income tree."""
    df = pinned(drop_missing(parse_census(spark, tables_dir).valid))
    return cast_columns(split_scores(df, "income", RAW_FEATURES), {"threshold": "INT"})


def census_multiway_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all nodes of two fully grown income trees, split by Gini impurity and error rate."""
    df = parse_census(spark, tables_dir).valid
    nodes_df = fit_multiway_trees(df, "income", RAW_FEATURES, ["gini", "error_rate"])
    return cast_columns(nodes_df, {"threshold": "INT"})
