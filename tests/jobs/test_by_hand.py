"""Job tests on small synthetic inputs, with expected results derived by hand in the comments."""

from tests.awkward_rows import census, complete_graph, model, passenger, stops
from tests.support import assert_same_rows, collect_sorted_rows


def test_spam_filter(run):
    # The first four messages are the training set. Only "win" occurs five times: in both spam
    # messages and in one of the two ham messages.
    samples = [
        ("spam", "Win win!"),
        ("spam", "win WIN"),
        ("ham", "we win"),
        ("ham", "hello"),
    ]
    samples += [("spam", "win now"), ("ham", "hello")]
    messages = [(key, *sample) for key, sample in enumerate(samples)]
    assert_same_rows(
        collect_sorted_rows(
            run("sms_spam_filter", sms_messages=messages, recode_rules=[])
        ),
        [
            (0, 4, "spam", "spam", 1 / (1 + 0.5)),
            (0, 5, "ham", "ham", 0.5 / (0.5 + 0.001)),
            (1, 4, "spam", "spam", 0.75 / (0.75 + 0.5)),
            (1, 5, "ham", "ham", 0.5 / (0.5 + 0.25)),
        ],
    )


CENSUS = {
    "census_lines": [
        (10, census(age="18", hours="20", education="Assoc-voc")),
        (20, census(age="19", hours="21")),
        (25, census(age="?")),
        (30, census(age="25", hours="60", income=">50K")),
        (40, census(age="60", hours="61")),
        (50, census(age="61", education="assoc")),
    ],
    "recode_rules": [
        ("education", "Assoc", "College"),
        ("country", "Atlan", "Sunk"),
        ("marital_status", "Divorced", "Single"),
    ],
}


def test_census_features(run):
    features_df = run("census_features", **CENSUS)
    assert collect_sorted_rows(
        features_df,
        "line_no",
        "row_no",
        "split",
        "age_group",
        "hours_band",
        "education",
    ) == [
        (10, 1, "train", "Youth", "LOOSE", "College-voc"),
        (20, 2, "train", "YoungAdult", "NORMAL", "Bachelors"),
        (30, 3, "train", "YoungAdult", "OVERTIME", "Bachelors"),
        (40, 4, "test", "Adult", "INSANE", "Bachelors"),
        (50, 5, "test", "SeniorAdult", "NORMAL", "assoc"),
    ]
    constant_features = collect_sorted_rows(
        features_df, "marital_status", "country", "investment"
    )
    assert set(constant_features) == {("Single", "Atlantis", "Loss")}


def test_census_bayes_model(run):
    # Two training rows have income <=50K, one of them in the Youth group; there are four age groups.
    youth_df = run("census_bayes_model", **CENSUS).filter("level_name = 'Youth'")
    assert_same_rows(
        collect_sorted_rows(youth_df, "laplace", "income", "n", "prior", "probability"),
        [
            (0, "<=50K", 1, 2 / 3, 1 / 2),
            (0, ">50K", 0, 1 / 3, 0.0),
            (1, "<=50K", 1, 2 / 3, 2 / 6),
            (1, ">50K", 0, 1 / 3, 1 / 5),
        ],
    )


def test_census_recode_audit(run):
    assert collect_sorted_rows(run("census_recode_audit", **CENSUS)) == [
        ("country", "Atlan", "Sunk", "unused", 0, 0),
        ("country", "Atlantis", "Atlantis", "unmatched", 5, 5),
        ("education", "Assoc-voc", "College-voc", "matched", 1, 1),
        ("education", "Bachelors", "Bachelors", "unmatched", 3, 3),
        ("education", "assoc", "assoc", "unmatched", 1, 1),
        ("marital_status", "Divorced", "Single", "matched", 5, 5),
        ("work_class", "Private", "Private", "unmatched", 5, 5),
    ]


def test_passenger_bayes_predictions(run):
    # Only sex varies. In the training set two men died and one woman survived, so the scores for
    # died vs. survived are 2/3 * 3/4 vs. 1/3 * 1/3 for a man and 2/3 * 1/4 vs. 1/3 * 2/3 for a woman.
    samples = [
        (0, "male"),
        (0, "male"),
        (1, "female"),
        (1, "male"),
        (0, "female"),
        (None, "male"),
    ]
    passengers = [passenger(key, *sample) for key, sample in enumerate(samples)]
    expected_male = (0, 9 / 11)
    expected_female = (1, 4 / 7)
    assert_same_rows(
        collect_sorted_rows(run("passenger_bayes_predictions", passengers=passengers)),
        [
            (0, "train", *expected_male),
            (1, "train", *expected_male),
            (2, "train", *expected_female),
            (3, "holdout", *expected_male),
            (4, "holdout", *expected_female),
            (5, "unlabelled", *expected_male),
        ],
    )


def test_passenger_bands(run):
    # The mean fare is 64, ports C and S tie for the mode, and the mean known age for "Mr" is 14.
    passengers = [
        passenger(1, 0, age=10.0, fare=8.0, cabin="B12 B14"),
        passenger(
            2, 1, name="Roe, Don. Bo", age=18.0, fare=33.0, sibsp=2, embarked="C"
        ),
        passenger(3, None, age=None, fare=None, sibsp=3, embarked=None),
        passenger(4, 0, name="No comma", age=None, fare=151.0, embarked=None),
    ]
    assert [
        row[4:]
        for row in collect_sorted_rows(run("passenger_bands", passengers=passengers))
    ] == [
        ("S", 8.0, 10.0, 1, "Mr", "B", "1.Loner", "4.Cheap", "4.Kid"),
        ("C", 33.0, 18.0, 3, "Mr", "U", "2.Small", "3.Regular", "3.Young"),
        ("C", 64.0, 14.0, 4, "Mr", "U", "3.Big", "2.Expensive", "3.Young"),
        ("C", 151.0, None, 1, "Other", "U", "1.Loner", "1.Extra", None),
    ]


def test_passenger_knn_grid_search(run):
    # Only fares differ. Fold 1 has fares 10 (died) and 50; fold 2 has 11 (died) and 52. With k=1
    # every prediction is correct; with two neighbours the vote ties and always predicts "died".
    samples = [(0, 10.0), (0, 11.0), (1, 50.0), (1, 52.0)]
    passengers = [
        passenger(key, survived, fare=fare)
        for key, (survived, fare) in enumerate(samples)
    ]
    expected = [(1, 4, 1.0, True), *((k, 2, 0.5, False) for k in range(2, 25))]
    assert (
        collect_sorted_rows(run("passenger_knn_grid_search", passengers=passengers))
        == expected
    )


def test_cut_violations(run):
    # The draft solution selects the arcs 1 -> 2, 2 -> 1 and 3 -> 4.
    selected_arcs = {(1, 2), (2, 1), (3, 4)}
    arcs = complete_graph(
        1, (1, 2, 3, 4), lambda a, b: 1, lambda a, b: float((a, b) in selected_arcs)
    )
    subsets = stops(8, 1, "subset", [1, 2, 2, 99]) + stops(9, 1, "subset", [1, 3])
    assert collect_sorted_rows(
        run("route_cut_violations", route_arcs=arcs, route_stops=subsets)
    ) == [
        (1, "degree", 3, None, 1),
        (1, "degree", 4, None, 1),
        (1, "pair", 1, 2, 2),
        (1, "subset", 8, None, 0),
    ]
