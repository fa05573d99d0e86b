"""Test report jobs on small synthetic tables, with expected values derived in the comments."""

import math

from tests.awkward_rows import (
    NEW_YEAR,
    census,
    complete_graph,
    contact,
    order,
    passenger,
    stops,
)
from tests.support import NAN, assert_same_rows, collect_sorted_rows

ORDERS = [
    order(1, NEW_YEAR, "East", 10.0, profit=0.0),
    order(1, NEW_YEAR, "East", 10.0, profit=0.0),
    order(2, NEW_YEAR, "east", -10.0, profit=4.0),
    order(3, NEW_YEAR, "East", 1.0, profit=NAN),
    order(4, NEW_YEAR, None, NAN, customer=None, profit=1.0),
    order(5, NEW_YEAR, "East", 1.0, customer=None, profit=1.0),
]


def test_store_sales_report(run):
    assert collect_sorted_rows(run("store_sales_report", store_orders=ORDERS)) == [
        ("category", "Interiors", 6, 12.0),
        ("market", None, 1, None),
        ("market", "East", 4, 22.0),
        ("market", "east", 1, -10.0),
        ("sub_category", " Lamps", 6, 12.0),
    ]


def test_store_pair_density(run):
    # Sales span -10 to 10 and profits 0 to 4. Quantity is always 1, the midpoint of 0.5 to 1.5.
    density_df = run("store_pair_density", store_orders=ORDERS)
    pairs_df = density_df.filter(
        "column_a = 'sales' AND column_b IN ('profit', 'quantity')"
    )
    assert collect_sorted_rows(pairs_df, "column_b", "bin_a", "bin_b", "n") == [
        ("profit", 0, 9, 1),
        ("profit", 5, 2, 1),
        ("profit", 9, 0, 2),
        ("quantity", 0, 5, 1),
        ("quantity", 5, 5, 2),
        ("quantity", 9, 5, 2),
    ]


def test_store_top_lines(run):
    assert collect_sorted_rows(run("store_top_lines", store_orders=ORDERS)) == [
        ("customer", None, 1, 5, 1.0),
        ("customer", 1, 1, 1, 10.0),
        ("customer", 1, 2, 1, 10.0),
        ("customer", 1, 3, 3, 1.0),
        ("overall", None, 4, 5, 1.0),
        ("overall", 1, 1, 1, 10.0),
        ("overall", 1, 2, 1, 10.0),
        ("overall", 1, 3, 3, 1.0),
        ("overall", 1, 5, 2, -10.0),
    ]


# `tail` holds the campaign, pdays and previous columns.
CONTACTS = [
    contact(1, "admin.", balance=0, tail=(1, -1, 0)),
    contact(2, "admin.", balance=10, tail=(2, -1, 0)),
    contact(3, "unknown", balance=20, tail=(3, -1, 0)),
    contact(4, "unknown", balance=30, tail=(4, -1, 0)),
    contact(5, " unknown", balance=100, tail=(11, 9, None)),
]


CENSUS_LINES = [
    (1, census()),
    (2, census(age="?", hours="NA")),
    (3, census(income=">50K")),
    (4, "too, short"),
    (5, census(hours="?")),
    *((line, census()) for line in (6, 7, 8)),
    (9, census(income=">50K")),
]


def test_census_missing_profile(run):
    missing_df = run("census_missing_profile", census_lines=CENSUS_LINES)
    assert collect_sorted_rows(missing_df) == [
        ("age", 8, 1, 12.5),
        ("hours_per_week", 8, 2, 25.0),
    ]


def test_census_class_shares(run):
    # Six lines are complete and 66.3% of six is just under four, so the training split is
    # lines 1, 3 and 6.
    shares = [("<=50K", 2, 3, 2 / 3), (">50K", 1, 3, 1 / 3)]
    expected = [(split, *share) for split in ("test", "train") for share in shares]
    assert_same_rows(
        collect_sorted_rows(run("census_class_shares", census_lines=CENSUS_LINES)),
        expected,
    )


MESSAGES = {
    "sms_messages": [
        (1, "spam", "WIN £500, win the prize!"),
        (2, "ham", "The theme: win-win"),
        (3, "ham", "we win win win"),
        (4, "spam", "prize " * 5),
        (5, "SPAM", "prize " * 34),
        (6, "ham", None),
    ],
    "recode_rules": [("stop_word", "the", "")],
}


def test_sms_clean_text(run):
    assert collect_sorted_rows(
        run("sms_clean_text", **MESSAGES).filter("message_id IN (1, 2, 6)")
    ) == [
        (1, "win win prize"),
        (2, " theme winwin"),
        (6, ""),
    ]


def test_sms_term_counts(run):
    assert collect_sorted_rows(run("sms_term_counts", **MESSAGES)) == [
        (1, "prize", 1),
        (1, "win", 2),
        (2, "theme", 1),
        (2, "winwin", 1),
        (3, "win", 3),
        (4, "prize", 5),
        (5, "prize", 34),
    ]


def test_sms_vocabulary(run):
    # The training split has three of the five labelled messages, so "prize" occurs only once.
    assert collect_sorted_rows(run("sms_vocabulary", **MESSAGES)) == [("win", 5, 1, 1)]


def test_sms_top_terms(run):
    # The message with an invalid label counts only towards "all", bringing "prize" to exactly 40.
    assert collect_sorted_rows(run("sms_top_terms", **MESSAGES)) == [
        ("all", "prize", 40, 1),
        ("ham", "theme", 1, 2),
        ("ham", "win", 3, 1),
        ("ham", "winwin", 1, 3),
        ("spam", "prize", 6, 1),
        ("spam", "win", 2, 2),
    ]


PASSENGERS = [
    passenger(1, 0, "male", "Doe, Mr. Al", age=20.0, fare=0.0),
    passenger(2, 0, "male", " Doe , Mr. Bo", age=30.0, fare=16.0, sibsp=1),
    passenger(3, 1, "male", "Doe, Mr. Cy", age=40.0, fare=16.0, sibsp=1),
    passenger(4, 1, "female", "Roe, jun., Mlle. Di", age=50.0, fare=4.0),
    passenger(5, None, "female", "Poe. No title", age=None, fare=NAN, pclass=1),
]


def test_passenger_title_crosstab(run):
    assert_same_rows(
        collect_sorted_rows(run("passenger_title_crosstab", passengers=PASSENGERS)),
        [
            ("female", "Mlle", 1, 2, 1, 5, 0.5, 1.0, 0.2),
            ("female", "Mr", 0, 2, 3, 5, 0.0, 0.0, 0.0),
            ("female", "Poe", 1, 2, 1, 5, 0.5, 1.0, 0.2),
            ("male", "Mlle", 0, 3, 1, 5, 0.0, 0.0, 0.0),
            ("male", "Mr", 3, 3, 3, 5, 1.0, 1.0, 0.6),
            ("male", "Poe", 0, 3, 1, 5, 0.0, 0.0, 0.0),
        ],
    )


def test_passenger_families(run):
    assert collect_sorted_rows(run("passenger_families", passengers=PASSENGERS)) == [
        ("Doe_1", "Doe", 1, 1, 1, 0, 3),
        ("Doe_2", "Doe", 2, 2, 2, 1, 3),
        ("Poe_1", "Poe", 1, 1, 0, 0, 3),
        ("Roe_1", "Roe", 1, 1, 1, 1, 3),
    ]


def test_passenger_survival_rates(run):
    # The male survival labels (0, 0, 1) have variance 1/3, so their mean has standard error 1/3.
    rates_df = run("passenger_survival_rates", passengers=PASSENGERS).filter(
        "feature = 'sex'"
    )
    assert_same_rows(
        collect_sorted_rows(rates_df.drop("feature")),
        [("female", 1, 1.0, None, None), ("male", 3, 1 / 3, -0.96 / 3, 2.96 / 3)],
    )


def test_passenger_age_fare_spread(run):
    charts_df = run("passenger_age_fare_spread", passengers=PASSENGERS)
    assert collect_sorted_rows(
        charts_df.filter("chart = 'age_by_title'").drop("chart")
    ) == [
        ("female", "Other", 1, 1, 50, 50, 50, 50, 50),
        ("male", "Mr", 0, 2, 20, 22.5, 25, 27.5, 30),
        ("male", "Mr", 1, 1, 40, 40, 40, 40, 40),
    ]


def test_passenger_class_fares(run):
    # The third-class fares per person are 0, 8, 8 and 4.
    fares_df = run("passenger_class_fares", passengers=PASSENGERS)
    assert collect_sorted_rows(fares_df) == [(1, 1, 1, None, 0), (3, 4, 0, 5.0, 1)]


def test_passenger_age_top_correlates(run):
    # Ages deviate from their mean by -15, -5, 5 and 15, so a feature that differs only for the
    # first or last passenger has r = 15 / sqrt(500 * 0.75). Fares per person deviate by -5, 3, 3
    # and -1, giving r = 60 / sqrt(500 * 44). Family sizes 1, 2, 2 and 1 give r = 0.
    assert collect_sorted_rows(
        run("passenger_age_top_correlates", passengers=PASSENGERS)
    ) == [
        (1, "pay_no_fare", 0.77),
        (2, "sex", 0.77),
        (3, "title", 0.77),
        (4, "fare_per_head", 0.4),
        (5, "total_family", 0.0),
    ]


def test_passenger_feature_correlations(run):
    # With the deviations above, fare per person has r = 6 / sqrt(44) with family size, and
    # r = 1 / sqrt(44 * 0.75) with sex and title. pclass is constant, so its correlation is null.
    pairs_df = run("passenger_feature_correlations", passengers=PASSENGERS[:4])
    correlations = {(a, b): values for a, b, *values in collect_sorted_rows(pairs_df)}
    assert len(correlations) == 36
    assert correlations["family_size", "fare_per_head"] == [0.9, True]
    assert (
        correlations["fare_per_head", "sex"]
        == correlations["fare_per_head", "title"]
        == [0.17, False]
    )
    assert correlations["sex", "title"] == [1.0, True]
    assert correlations["pclass", "sex"] == [None, False]


def test_route_used_arcs(run):
    arc_values = {(1, 2): 0.99995, (2, 1): 0.5, (2, 3): 0.00005, (3, 1): NAN}
    arcs = complete_graph(
        1, (1, 2, 3), lambda a, b: 10 * (a + b), lambda *arc: arc_values.get(arc)
    )
    assert_same_rows(
        collect_sorted_rows(run("route_used_arcs", route_arcs=arcs)),
        [(1, 1, 2, "full", 29.9985, 44.9985), (1, 2, 1, "fractional", 15.0, 44.9985)],
    )


def test_route_tour_lengths(run):
    # The length of each arc is the product of its two city IDs.
    tours = [[1, 2, 3, 4], [3, 4, 1, 2], [1, 2, 1, 3], [1, 2, 9, 4], [2]]
    stop_rows = [
        row
        for tour_id, tour in enumerate(tours)
        for row in stops(tour_id, 1, "tour", tour, 5, 3)
    ]
    arcs = complete_graph(1, (1, 2, 3, 4), lambda a, b: a * b)
    assert collect_sorted_rows(
        run("route_tour_lengths", route_arcs=arcs, route_stops=stop_rows)
    ) == [
        (0, 1, 4, 0, 2 + 6 + 12 + 4, True, True),
        (1, 1, 4, 0, 12 + 4 + 2 + 6, True, True),
        (2, 1, 4, 0, 2 + 2 + 3 + 3, False, False),
        (3, 1, 4, 2, None, False, False),
        (4, 1, 1, 1, None, False, False),
    ]
