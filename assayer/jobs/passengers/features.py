"""Two passenger feature sets, both imputed from the non-null values of all passengers.

*Features* are mostly categorical, for trees and naive Bayes, and can be label-encoded.
*Bands* bin fare, age and family size, and are the basis of nine numeric features.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.execution import pinned
from assayer.functions.levels import (
    bin_numeric,
    map_values,
    presence_flag,
    round_half_even,
)
from assayer.functions.sql import sql_list, sql_literal, stack_sql
from assayer.functions.strings import extract_title, first_char, split_token
from assayer.models.features import Features
from assayer.operators.columns import derive_columns
from assayer.operators.encode import encode_labels, encode_ordinal, minmax, zscore
from assayer.operators.impute import (
    Mean,
    Median,
    Mode,
    ImputeRule,
    fill_constant,
    impute,
)
from assayer.outputs import JobOutput
from assayer.sources.tables import read_table

KEY = "passenger_id"
LABEL = "survived"
IS_LABELLED = "survived IS NOT NULL"
TOTAL_FAMILY_SQL = "sibsp + parch + 1"

# All derived features, and the subset used by the survival models.
CANDIDATE_FEATURES = Features(
    categorical=(
        "pclass",
        "sex",
        "cabin",
        "embarked",
        "family_size",
        "pay_no_fare",
        "title",
        "social_class",
        "age_group",
    ),
    numeric=("fare_per_head",),
)
MODEL_FEATURES = CANDIDATE_FEATURES.without({"pay_no_fare", "social_class"})
ENCODED_FEATURES = Features(numeric=MODEL_FEATURES.names)
NUMERIC_FEATURES = Features(
    numeric=(
        "pclass",
        "sex",
        "embarked",
        "title",
        "deck",
        "age_class",
        "family_z",
        "age_z",
        "fare_z",
    )
)

# Raw titles extracted from names, and the categories they map to.
ROYAL_TITLES = ("Lady", "the Countess", "Sir", "Jonkheer", "Master")
RANK_TITLES = ("Capt", "Col", "Dr", "Major", "Rev")
COMMON_TITLES = {
    "Mr": "Mr",
    "Mrs": "Mrs",
    "Mme": "Mrs",
    "Miss": "Miss",
    "Mlle": "Miss",
    "Ms": "Miss",
}
FEATURE_TITLES = COMMON_TITLES | {"Master": "Master"}
SOCIAL_CLASSES = dict.fromkeys(ROYAL_TITLES, "royal") | dict.fromkeys(
    RANK_TITLES, "rank"
)
BAND_TITLES = (
    COMMON_TITLES
    | {"Don": "Mr", "Dona": "Mrs"}
    | dict.fromkeys(ROYAL_TITLES, "Royal")
    | dict.fromkeys(RANK_TITLES, "Rank")
)

# Bin edges and labels. Age groups exclude their upper edge; all other bins include it.
AGE_GROUPS = (
    (12, 21, 30, 50),
    (
        "YoungChildren",
        "ChildrenAndYoungAdult",
        "Adult",
        "MiddleAgedAdult",
        "SeniorAdult",
    ),
)
FAMILY_SIZES = (1, 4), ("single", "small", "large")
FAMILY_BANDS = (1, 3), ("1.Loner", "2.Small", "3.Big")
FARE_BANDS = (8, 33, 150), ("4.Cheap", "3.Regular", "2.Expensive", "1.Extra")
AGE_BANDS = (10, 18, 50), ("4.Kid", "3.Young", "2.Adult", "1.Senior")

# Ordinal encodings for the band features; unmapped levels are encoded as 0.
BAND_CODES = {
    "sex": {"male": 0, "female": 1},
    "embarked": {"Q": 1, "S": 2, "C": 3},
    "title": {"Mr": 1, "Miss": 2, "Mrs": 3, "Rank": 4, "Royal": 5},
    "deck": {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7, "U": 8, "T": 8},
    "age_band": {"4.Kid": 1, "3.Young": 2, "2.Adult": 3, "1.Senior": 4},
}

_AGE_IMPUTATION_RULE = Median("age", by=("sex", "pclass", "title"))
_IS_UNMAPPED_SQL = {
    name: f"({name} IN ({sql_list(codes)})) IS NOT TRUE"
    for name, codes in BAND_CODES.items()
}


class LevelConfig(NamedTuple):
    """Title mappings, and the bin edges and labels for family size and age group.

    ``fare_peers`` is a SQL predicate selecting the rows whose median is used to impute fares.
    """

    titles: Mapping[str, str] = FEATURE_TITLES
    social_classes: Mapping[str, str] = SOCIAL_CLASSES
    family_sizes: tuple[Sequence[float], Sequence[str]] = FAMILY_SIZES
    age_groups: tuple[Sequence[float], Sequence[str]] = AGE_GROUPS
    fare_peers: str = "pclass = 3 AND embarked = 'S'"


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all passengers, labelled and unlabelled, and add ``total_family``."""
    return derive_columns(
        read_table(spark, tables_dir, "passengers"), total_family=TOTAL_FAMILY_SQL
    )


def with_age_group(df: DataFrame, levels: LevelConfig = LevelConfig()) -> DataFrame:
    """Bin ``age`` into ``age_group``."""
    return df.withColumn(
        "age_group", bin_numeric("age", *levels.age_groups, closed="left")
    )


def with_fare_per_head(df: DataFrame) -> DataFrame:
    """Add ``fare_per_head``, rounded to a whole number, and the ``pay_no_fare`` flag."""
    fare_per_head = round_half_even(expr("fare / total_family"))
    return derive_columns(
        df, fare_per_head=fare_per_head, pay_no_fare=fare_per_head == 0
    )


def derive_base_features(
    passengers: DataFrame, levels: LevelConfig = LevelConfig()
) -> DataFrame:
    """Derive the features that need no imputation: cabin, family size, title and social class."""
    raw_title = extract_title("full_name")
    return passengers.withColumns(
        {
            "cabin": presence_flag("cabin", "ASSIGNED", "UNASSIGNED"),
            "family_size": bin_numeric(
                "total_family", *levels.family_sizes, closed="right"
            ),
            "title": map_values(raw_title, levels.titles, "RareTitle"),
            "social_class": map_values(raw_title, levels.social_classes, "commoner"),
        }
    )


def build_fare_and_port_imputation_rules(
    levels: LevelConfig = LevelConfig(),
) -> list[ImputeRule]:
    """Return the imputation rules for fare and port of embarkation."""
    return [Median("fare", where=levels.fare_peers), Mode("embarked")]


def derive_features(passengers: DataFrame, fill_age: bool = True) -> DataFrame:
    """Impute fare, port and optionally age, and derive family, fare, title and age features."""
    rules = build_fare_and_port_imputation_rules()
    if fill_age:
        rules += [_AGE_IMPUTATION_RULE, Median("age")]
    return with_age_group(
        with_fare_per_head(impute(derive_base_features(passengers), *rules))
    )


def load_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the key, label and candidate features, materialised for reuse across model passes."""
    features = derive_features(read_passengers(spark, tables_dir))
    return pinned(features.select(KEY, LABEL, *CANDIDATE_FEATURES.names))


def encode_features(features: DataFrame) -> DataFrame:
    """Label-encode categorical model features in sorted order, and fill null features with 0."""
    return _fill_missing_with_zero(encode_labels(features, MODEL_FEATURES.categorical))


def scaled(features: DataFrame) -> DataFrame:
    """Like :func:`encode_features`, but with min-max scaling fitted on the labelled rows."""
    return _fill_missing_with_zero(
        _scale_features(encode_labels(features, MODEL_FEATURES.categorical))
    )


def derive_bands(passengers: DataFrame) -> DataFrame:
    """Impute fare, port and age, and derive title, deck and the family, fare and age bands."""
    raw_title = split_token(split_token("full_name", ",", 1), r"\.", 0)
    base_df = derive_columns(
        passengers,
        title=map_values(raw_title, BAND_TITLES, "Other"),
        deck=first_char("cabin", "U"),
        given_fare="fare",
    )
    return derive_columns(
        impute(base_df, Mean("fare"), Mode("embarked"), _AGE_IMPUTATION_RULE),
        family_band=bin_numeric("total_family", *FAMILY_BANDS, closed="right"),
        fare_band=bin_numeric("fare", *FARE_BANDS, closed="right"),
        age_band=bin_numeric("age", *AGE_BANDS, closed="right"),
    )


def derive_numeric(bands: DataFrame, passengers: DataFrame) -> DataFrame:
    """Ordinal-encode the bands, and standardise family size, age and fare.

    The z-score statistics are fitted on the unimputed ``passengers``.
    """
    # Imputed fares equal the mean, so restoring the nulls gives them a z-score of exactly 0.
    flagged = derive_columns(
        bands, has_unlisted=" OR ".join(_IS_UNMAPPED_SQL.values()), fare="given_fare"
    )
    encoded = encode_ordinal(flagged, BAND_CODES, unlisted=0)
    zscore_columns = {"total_family": "family_z", "age": "age_z", "fare": "fare_z"}
    standardised = zscore(encoded, list(zscore_columns), fit_on=passengers)
    numeric_df = fill_constant(
        standardised, dict.fromkeys(zscore_columns, 0.0)
    ).withColumnsRenamed(zscore_columns)
    return derive_columns(numeric_df, age_class="age_band * pclass").select(
        KEY, LABEL, *NUMERIC_FEATURES.names, "has_unlisted"
    )


def load_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the key, label and nine numeric features, materialised for reuse across model passes."""
    passengers = read_passengers(spark, tables_dir)
    return pinned(
        derive_numeric(derive_bands(passengers), passengers).drop("has_unlisted")
    )


def passenger_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return passengers with imputed values and family, fare, title and age features."""
    return derive_features(read_passengers(spark, tables_dir)).select(
        KEY,
        LABEL,
        "pclass",
        "sex",
        "cabin",
        "embarked",
        "family_size",
        "fare_per_head",
        "pay_no_fare",
        "title",
        "social_class",
        "age",
        "age_group",
    )


def passenger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return passengers with imputed values, title, deck, and binned family size, fare and age."""
    return derive_bands(read_passengers(spark, tables_dir)).select(
        KEY,
        LABEL,
        "pclass",
        "sex",
        "embarked",
        "fare",
        "age",
        "total_family",
        "title",
        "deck",
        "family_band",
        "fare_band",
        "age_band",
    )


def passenger_numeric_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the nine numeric features: ordinal codes, z-scores and one interaction term.

    Unmapped levels are reported, and flagged in ``has_unlisted``.
    """
    passengers = read_passengers(spark, tables_dir)
    bands = derive_bands(passengers)
    stack_rows = [
        (sql_literal(name), name, condition)
        for name, condition in _IS_UNMAPPED_SQL.items()
    ]
    levels = bands.selectExpr(
        stack_sql(stack_rows, "feature", "level_name", "has_no_code")
    )
    with JobOutput(spark, "passenger_numeric_features", output_dir) as output:
        unmapped_counts = (
            levels.filter("has_no_code").groupBy("feature", "level_name").count()
        )
        output.report(uncoded_levels=unmapped_counts)
    return derive_numeric(bands, passengers).drop(LABEL)


def passenger_coded_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per passenger and model feature, with its ``code`` and ``scaled`` value.

    Min-max scaling is fitted on the labelled rows.
    """
    encoded = encode_labels(
        load_feature_rows(spark, tables_dir), MODEL_FEATURES.categorical
    )
    names = MODEL_FEATURES.names
    scaled_df = _scale_features(
        derive_columns(encoded, **{f"{name}_code": f"DOUBLE({name})" for name in names})
    )
    stack_rows = [(sql_literal(name), f"{name}_code", name) for name in names]
    return scaled_df.selectExpr(KEY, stack_sql(stack_rows, "feature", "code", "scaled"))


def _scale_features(encoded: DataFrame) -> DataFrame:
    return minmax(encoded, MODEL_FEATURES.names, fit_on=encoded.filter(IS_LABELLED))


def _fill_missing_with_zero(df: DataFrame) -> DataFrame:
    return fill_constant(df, dict.fromkeys(MODEL_FEATURES.names, 0))
