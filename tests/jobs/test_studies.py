"""Test fitting studies on user-supplied files from a specification and scoring new files."""

import numpy as np
import pandas as pd
import pytest

from assayer.__main__ import main
from assayer.jobs.studies import Specification, fit_study
from assayer.settings import SettingsError

LEADS_CONFIG = """
[files]
sep = ";"

[response]
key = "lead"
label = "bought"
features = ["branch", "spend_band", "calls"]
numbered = ["branch"]
fenced = ["calls"]
codes.bought = { no = 0, yes = 1 }
bands.spend_band = { column = "spend", edges = [50], codes = [0, 1] }

[search]
forest_depths = [3]
forest_sizes = [15]
neighbour_counts = [3]
penalties = ["l2"]
hidden_units = [2]
folds = 2
test_share = 0.25
"""
VOYAGE_CONFIG = """
files.format = "parquet"

[survival]
hidden_units = 2
columns = { passenger_id = "Id", survived = "Lived", full_name = "Full Name" }
"""


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "either"),
        (LEADS_CONFIG + "[survival]", "either"),
        (VOYAGE_CONFIG + "[search]", "either"),
        (LEADS_CONFIG + "fold = 3", "search.fold is unknown"),
        (LEADS_CONFIG + "seed = true", "search.seed must be of type int"),
        (LEADS_CONFIG.replace('key = "lead"', ""), "response.key must be given"),
        (
            LEADS_CONFIG.replace('["calls"]', '"calls"'),
            "response.fenced must be a list",
        ),
        (
            LEADS_CONFIG.replace("[50]", '["50"]'),
            "spend_band.edges must be of type float",
        ),
        (VOYAGE_CONFIG.replace("parquet", "xlsx"), "files.format must be one of"),
        ("survival = 1", "survival must be a table"),
    ],
    ids=lambda text: "toml" if "\n" in text else text,
)
def test_invalid_specification_raises_descriptive_error(text, message):
    with pytest.raises(SettingsError, match=message):
        Specification.parse(text)


def test_writes_predictions_for_passengers_with_custom_column_names(
    spark, small_tables, tmp_path
):
    column_mapping = {
        "passenger_id": "Id",
        "survived": "Lived",
        "full_name": "Full Name",
    }
    passengers_df = spark.read.parquet(
        f"{small_tables}/passengers.parquet"
    ).withColumnsRenamed(column_mapping)
    train_path, unlabelled_path, study_path = (
        str(tmp_path / name) for name in ("train", "later", "study")
    )
    passengers_df.write.parquet(train_path)
    passengers_df.drop("Lived").write.parquet(unlabelled_path)

    fit_study(spark, Specification.parse(VOYAGE_CONFIG), train_path, study_path)
    main(
        [
            "score",
            study_path,
            unlabelled_path,
            str(tmp_path / "out"),
            "--only",
            "bayes_predicted",
        ]
    )
    output_pdf = pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))
    assert list(output_pdf.columns) == ["passenger_id", "bayes_predicted"]
    labels = pd.read_parquet(train_path).set_index("Id").Lived
    assert sorted(output_pdf.passenger_id) == sorted(labels.index)

    metrics = (
        pd.read_parquet(f"{study_path}/accuracy")
        .set_index("model")
        .loc["bayes_predicted"]
    )
    holdout_labels = labels.dropna().sort_index().tail(int(metrics.n))
    predictions = output_pdf.set_index("passenger_id").bayes_predicted[
        holdout_labels.index
    ]
    assert (predictions == holdout_labels).sum() == metrics.correct > metrics.n / 2
