"""Edge-case and invalid rows for each input table.

All names and text are synthetic, and many values are deliberately malformed.
"""

from datetime import datetime

from tests.support import NAN

LARGE_INT = 2**62


def order(row_id, order_date, market, sales, name="Lamp", customer=1, profit=1.0):
    details = (
        "Air",
        customer,
        "Studio",
        "",
        1234,
        market,
        7,
        "Interiors",
        " Lamps",
        name,
    )
    return (
        row_id,
        row_id,
        order_date,
        order_date,
        *details,
        sales,
        1,
        0.0,
        profit,
        2.5,
        "Soon",
    )


def contact(
    contact_id, job="admin.", education="unknown", balance=0, tail=(1, -1, 0), y="no"
):
    person_fields = (
        30,
        job,
        "single",
        education,
        "no",
        balance,
        "yes",
        "no",
        "unknown",
    )
    return (contact_id, *person_fields, 1, "may", 100, *tail, None, y)


def passenger(
    key, survived, sex="male", name="Doe, Mr. Al", age=30.0, fare=8.0, **overrides
):
    fields = {"pclass": 3, "sibsp": 0, "cabin": None, "embarked": "S"} | overrides
    travel_fields = (
        fields["sibsp"],
        0,
        "ticket",
        fare,
        fields["cabin"],
        fields["embarked"],
    )
    return (key, survived, fields["pclass"], name, sex, age, *travel_fields)


def census(age="30", education="Bachelors", hours="40", income="<=50K", pad=" "):
    person_fields = [
        age,
        "Private",
        "1",
        education,
        "9",
        "Divorced",
        "Sales",
        "Wife",
        "White",
        "Female",
    ]
    return f",{pad}".join([*person_fields, "0", "7", hours, "Atlantis", income])


def model(model_id, variables, constraints):
    """Build an ``lp_models`` row.

    Variables are {name: (profit, limit)} and constraints are {name: (rhs, [(name, coef), ...])}.
    """
    constraint_rows = [(name, *spec) for name, spec in constraints.items()]
    return (
        model_id,
        [(name, *spec) for name, spec in variables.items()],
        constraint_rows,
    )


def complete_graph(graph_id, cities, distance_fn, draft_fn=lambda a, b: 0.0):
    return [
        (graph_id, a, b, distance_fn(a, b), draft_fn(a, b))
        for a in cities
        for b in cities
        if a != b
    ]


def stops(list_id, graph_id, kind, cities, first=1, step=1):
    return [
        (list_id, graph_id, kind, first + i * step, city)
        for i, city in enumerate(cities)
    ]


NEW_YEAR = datetime(2020, 12, 31, 23, 59, 59, 700000)

EDGE_CASE_ROWS = {
    "store_orders": [
        *[order(LARGE_INT, NEW_YEAR, "Far Isles ", 99999.0)] * 4,
        order(LARGE_INT + 1, None, None, NAN, customer=None),
        order(LARGE_INT + 2, datetime(2021, 9, 26, 2, 30), "Nowhere", None, name=""),
        order(
            LARGE_INT + 3,
            NEW_YEAR,
            "Nowhere",
            -1e-9,
            name=' <a & "b">\r\n_x0041_ \x01😀 ',
            profit=NAN,
        ),
        order(
            -LARGE_INT,
            datetime(2021, 3, 14, 2, 30),
            "it's ${x}",
            1.0,
            name="long " * 8000,
        ),
    ],
    "player_rows": [
        (LARGE_INT, 1, " 2000-02-29 ", "x" * 64, " -1.50 ", ""),
        (LARGE_INT + 1, 1, "1900-02-29", "", "1", None),
        (LARGE_INT + 2, 1, "1582-10-10", "😀" * 64, "1" * 18, None),
        (LARGE_INT + 3, 1, "0999-01-01", "a", "1", None),
        (LARGE_INT + 4, 1, "2000-01-01\n", "a", "1", None),
        (LARGE_INT + 5, 1, "2000-01-01", "x" * 64 + " ", "1", None),
        (LARGE_INT + 6, 1, "2000-01-01", "a", "1.", None),
        (LARGE_INT + 7, 1, "2000-01-01", "a", "١٢", None),
        (LARGE_INT + 8, None, None, None, None, None),
    ],
    "campaign_contacts": [
        *(
            contact(LARGE_INT + i, balance=boundary)
            for i, boundary in enumerate((-1, 0, 999, 1000, 5000))
        ),
        contact(LARGE_INT + 10, tail=(60, 900, 50), y="yes"),
        contact(LARGE_INT + 11, job='O\'Neil; "the \\ ${boss}"\nÉ '),
        contact(LARGE_INT + 12, job="NA", education="Primary"),
        contact(LARGE_INT + 13, job="", y=None),
        contact(LARGE_INT + 14, job="not unknown"),
        (LARGE_INT + 15, *[None] * 17),
    ],
    "passengers": [
        (LARGE_INT, 1, 1, "No comma or title", "male", NAN, 0, 0, "NA", NAN, "", None),
        (
            LARGE_INT + 1,
            0,
            2,
            'Two, commas, Dona. "Ñ" ',
            "female",
            12.0,
            1,
            0,
            "",
            5.0,
            "T1",
            "X",
        ),
        (
            LARGE_INT + 2,
            None,
            3,
            ",  Mr . Line\nbreak",
            "male",
            18.0,
            1,
            0,
            None,
            7.0,
            " A",
            "Q",
        ),
        (
            LARGE_INT + 3,
            None,
            4,
            "Solo, the Countess. A",
            "other",
            None,
            2,
            2,
            "1",
            9000.0,
            "😀",
            "C",
        ),
        (
            LARGE_INT + 4,
            1,
            3,
            "St. Clair, Mlle. B\r\nC",
            "female",
            50.0,
            0,
            3,
            "2",
            0.0,
            None,
            "S",
        ),
        (-LARGE_INT, 0, 3, "", "male", 0.0, 0, 0, "3", 0.009, None, "S"),
    ],
    "census_lines": [
        *(
            (LARGE_INT + i, census(age=age, hours=age))
            for i, age in enumerate(("18", "20", "25", "60"))
        ),
        (LARGE_INT + 10, None),
        (LARGE_INT + 11, ""),
        (LARGE_INT + 12, census() + ","),
        (LARGE_INT + 13, census(age="1234567890")),
        (LARGE_INT + 14, census(age="+3")),
        (LARGE_INT + 15, census(age="30\n")),
        (LARGE_INT + 16, census(age="-007", education="9th grade", pad="\t ")),
        (LARGE_INT + 17, census(education="NA")),
        (LARGE_INT + 18, census(education='"na"', income=">50K.")),
        (-LARGE_INT, census(income="it's rare")),
    ],
    "sms_messages": [
        (LARGE_INT, "ham", None),
        (LARGE_INT + 1, "spam", "?! 123"),
        (LARGE_INT + 2, "ham", "It'll cost £50, half-past! it's i'm_ t1he ÉTÉ"),
        (LARGE_INT + 3, "spam", "ΟΔΟΣ İstanbul 𠀁the thé the  \tend٣"),
        (LARGE_INT + 4, "SPAM", "the,the the"),
        (-LARGE_INT, "spam", "zzzrepeat " * 3000),
    ],
    "lp_models": [
        model(LARGE_INT, {"x": (1.0, 3)}, {"c": (2.0, [("x", 0.5), ("x", 0.5)])}),
        model(LARGE_INT + 1, {"x": (1.0, 0), "y": (0.0, 2)}, {"c": (0.0, [])}),
        model(LARGE_INT + 2, {"x": (1.0, 2)}, {"c": (-1.0, [])}),
        model(
            LARGE_INT + 3,
            {"x": (1.0, 300), "y": (1.0, 300)},
            {
                "c": (7.5, [("x", 1.0), ("y", 1.0)]),
                "d": (15.0, [("x", 2.0), ("y", 2.0)]),
            },
        ),
    ],
    "lp_proposals": [
        (LARGE_INT, LARGE_INT, "plan", []),
        (LARGE_INT + 1, LARGE_INT, "plan", [("x", 3.0), ("x", -1.0)]),
        (LARGE_INT + 2, LARGE_INT, "plan", [("x", NAN)]),
        (LARGE_INT + 3, LARGE_INT, "plan", [(None, 1.0)]),
        (LARGE_INT + 4, LARGE_INT, "plan", [("x", -0.00005)]),
        (LARGE_INT + 5, -1, "plan", []),
        (LARGE_INT + 6, LARGE_INT, "basis", [("x", None)]),
        (LARGE_INT + 7, LARGE_INT, "basis", [(None, None)]),
        (LARGE_INT + 8, LARGE_INT + 3, "basis", [("x", None), ("y", None)]),
        (LARGE_INT + 9, LARGE_INT + 3, "basis", [("d", None), ("y", None)]),
        (LARGE_INT + 10, LARGE_INT + 3, "basis", [("y", None), ("y", None)]),
        (LARGE_INT + 11, LARGE_INT, "column", [("c", 1.0), ("c", 2.0)]),
        (LARGE_INT + 12, LARGE_INT + 2, "column", []),
        (LARGE_INT + 13, LARGE_INT, "constraint", [("x", 2.0)]),
        (LARGE_INT + 14, LARGE_INT, "constraint", [("c", 2.0)]),
    ],
    "transport_sites": [
        (
            LARGE_INT,
            "DUMMY",
            "source",
            9,
            [("é", -2, 1), ("Z", 0, None), ("DUMMY_", 1, 5), ("?", 1, 5)],
        ),
        (LARGE_INT, "DUMMY_", "source", 0, [("é", -5, None), ("Z", 3, 2)]),
        (LARGE_INT, "é", "sink", 4, None),
        (LARGE_INT, "Z", "sink", 0, [("é", 1, 1)]),
        (LARGE_INT + 1, "only", "sink", None, None),
        (LARGE_INT + 2, "a", "source", -1, [("b", None, 3)]),
        (LARGE_INT + 2, "b", "sink", 0, None),
        (LARGE_INT + 3, "a", "source", 0, [("b", 1, None)]),
        (LARGE_INT + 3, "b", "sink", 0, None),
    ],
    "route_arcs": [
        *complete_graph(
            LARGE_INT,
            [-LARGE_INT, 0, LARGE_INT],
            lambda a, b: 0,
            lambda a, b: NAN if a else 0.00009,
        ),
        *complete_graph(
            LARGE_INT + 1,
            range(7),
            lambda a, b: 5,
            lambda a, b: 0.6 * (abs(a - b) == 1),
        ),
        *complete_graph(LARGE_INT + 2, [1, 2], lambda a, b: 3, lambda a, b: 0.99995),
        (LARGE_INT + 3, 5, 4, 1, None),
    ],
    "route_stops": [
        *stops(
            LARGE_INT,
            LARGE_INT,
            "tour",
            [LARGE_INT, 0, -LARGE_INT],
            first=-(2**31),
            step=2**30,
        ),
        *stops(LARGE_INT + 1, LARGE_INT + 1, "tour", range(7), first=65533),
        *stops(LARGE_INT + 2, LARGE_INT + 1, "tour", [3]),
        *stops(LARGE_INT + 3, -1, "tour", [1, 2]),
        *stops(LARGE_INT + 4, LARGE_INT + 1, "subset", [0, 0, 99]),
        *stops(LARGE_INT + 5, LARGE_INT + 1, "subset", range(8)),
        *stops(LARGE_INT + 6, LARGE_INT + 1, "subset", [99]),
        *stops(LARGE_INT + 7, LARGE_INT + 2, "tour", [2, 1]),
    ],
}
