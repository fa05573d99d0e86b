"""Descriptive reports on the passengers: titles, families, fares, survival and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.functions.levels import bin_numeric
from assayer.functions.sql import sql_literal, stack_sql
from assayer.functions.strings import concat_key, extract_title, split_token
from assayer.jobs.passengers.features import (
    CANDIDATE_FEATURES,
    IS_LABELLED,
    LABEL,
    derive_bands,
    derive_features,
    load_feature_rows,
    read_passengers,
)
from assayer.operators.aggregates import group_mean, target_rate
from assayer.operators.columns import derive_columns, drop_missing, select_columns
from assayer.operators.contingency import cell_residuals, chi_square, crosstab
from assayer.operators.correlation import correlated_pairs, top_correlated
from assayer.operators.encode import encode_labels, lump_rare_levels
from assayer.operators.joins import with_group_totals
from assayer.operators.profile import grouped_distribution

RATE_FEATURES = (
    "sex",
    "age_band",
    "fare_band",
    "pclass",
    "embarked",
    "family_band",
    "title",
)
# Chart name -> (facet column, level column, measure column).
DISTRIBUTION_CHARTS = {
    "fare_by_family": ("age_band", "family_band", "fare"),
    "age_by_class": ("sex", "pclass", "age"),
    "age_by_title": ("sex", "title", "age"),
}


def compute_feature_correlations(features: DataFrame) -> DataFrame:
    """Compute absolute pairwise correlations of the encoded features.

    Above 0.5, one feature of the pair is a candidate for removal.
    """
    candidates = CANDIDATE_FEATURES.without({"pay_no_fare"})
    return correlated_pairs(
        encode_labels(features, candidates.categorical), candidates.names
    )


def passenger_title_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate sex and raw title, including zero counts, marginal totals and proportions."""
    with_title = derive_columns(
        read_passengers(spark, tables_dir), raw_title=extract_title("full_name")
    )
    return crosstab(with_title, "sex", "raw_title").withColumnsRenamed(
        {
            "row_total": "sex_total",
            "column_total": "title_total",
            "row_share": "sex_share",
            "column_share": "title_share",
        }
    )


def passenger_title_survival_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a chi-square test of title against survival, pooling titles with fewer than ten rows."""
    labelled = read_passengers(spark, tables_dir).filter(IS_LABELLED)
    with_title = derive_columns(labelled, title=extract_title("full_name"))
    return chi_square(
        lump_rare_levels(with_title, "title", "RareTitle", min_count=10), LABEL, "title"
    )


def passenger_family_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a chi-square test of family size against survival, with per-cell residuals."""
    family_size = bin_numeric(
        "total_family", (1, 4), ("singleton", "small", "large"), closed="right"
    )
    with_family_size = derive_columns(
        read_passengers(spark, tables_dir), family_size=family_size
    )
    return cell_residuals(with_family_size, "family_size", LABEL)


def passenger_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group passengers into families by surname and stated size, and count distinct surnames."""
    surname = split_token("full_name", "[,.]", 0).alias("surname")
    families = (
        read_passengers(spark, tables_dir)
        .groupBy(surname, expr("total_family AS stated_size"))
        .agg(
            expr("count(*) AS members"),
            expr("count(survived) AS labelled"),
            expr("count_if(survived = 1) AS survivors"),
        )
        .select(concat_key(["surname", "stated_size"]).alias("family_key"), "*")
    )
    return with_group_totals(families, (), surname_count="count(DISTINCT surname)")


def passenger_survival_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the survival rate and its 95% confidence interval per level of seven features."""
    return target_rate(
        derive_bands(read_passengers(spark, tables_dir)), RATE_FEATURES, LABEL
    )


def passenger_age_fare_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute five-number summaries of fare and age by passenger group and survival."""
    stack_rows = [
        (sql_literal(chart), facet, f"STRING({level})", measure)
        for chart, (facet, level, measure) in DISTRIBUTION_CHARTS.items()
    ]
    labelled = derive_bands(read_passengers(spark, tables_dir)).filter(IS_LABELLED)
    unpivoted = labelled.selectExpr(
        stack_sql(stack_rows, "chart", "facet", "level_name", "measure"), LABEL
    )
    return grouped_distribution(
        unpivoted, "measure", ["chart", "facet", "level_name", LABEL]
    )


def passenger_class_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean fare per head and the number of zero-fare passengers in each class."""
    per_head_df = derive_columns(
        read_passengers(spark, tables_dir), per_head="fare / total_family"
    )
    fares = group_mean(
        per_head_df, ["pclass"], "per_head", no_fare="count_if(per_head < 0.01D)"
    )
    return fares.withColumnsRenamed(
        {"missing": "unknown_fares", "mean": "mean_fare_per_head"}
    )


def passenger_age_top_correlates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five features most correlated with known ages, as candidates for imputing age."""
    string_columns = ["sex", "embarked", "title", "social_class"]
    candidates = [
        "total_family",
        "pclass",
        "fare_per_head",
        "pay_no_fare",
        *string_columns,
    ]
    features = derive_features(read_passengers(spark, tables_dir), fill_age=False)
    encoded = encode_labels(
        select_columns(features, ["age", *candidates]), string_columns
    )
    return top_correlated(drop_missing(encoded, ["age"]), "age", candidates)


def passenger_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairwise feature correlations, flagging pairs where one feature may be redundant."""
    return compute_feature_correlations(load_feature_rows(spark, tables_dir))
