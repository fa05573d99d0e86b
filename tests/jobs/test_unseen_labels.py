"""Test for label leakage: flipping holdout labels must not change a job's predictions."""

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayer.jobs.catalog import find_jobs
from tests.support import assert_same_rows, collect_sorted_rows

JOBS = find_jobs()


def write_flipped_tables(tables_dir, folder, table_name, keys, column, flip_fn):
    """Mirror the tables into ``folder`` with some labels flipped, and return its path.

    ``flip_fn`` is applied to ``column`` in the rows of ``table_name`` whose first column is
    in ``keys``. The other tables are symlinked.
    """
    for path in Path(tables_dir).glob("*.parquet"):
        if path.stem != table_name:
            (folder / path.name).symlink_to(path)
    source_table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    pdf = source_table.to_pandas(types_mapper=pd.ArrowDtype)
    mask = pdf.iloc[:, 0].isin([key for (key,) in keys])
    assert mask.any()
    pdf.loc[mask, column] = [flip_fn(value) for value in pdf.loc[mask, column]]
    pq.write_table(
        pa.Table.from_pandas(pdf, source_table.schema), folder / f"{table_name}.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "passenger_bayes_predictions",
        "passenger_tree_predictions",
        "passenger_network_predictions",
        "passenger_two_layer_network",
        "passenger_survival_study",
    ],
)
def test_holdout_survival_labels_do_not_affect_predictions(
    spark, small_tables, tmp_path, name
):
    result_df = JOBS[name](spark, small_tables)
    holdout_keys = collect_sorted_rows(
        result_df.where("split = 'holdout'"), "passenger_id"
    )
    flipped_dir = write_flipped_tables(
        small_tables, tmp_path, "passengers", holdout_keys, "survived", lambda y: 1 - y
    )
    assert_same_rows(
        collect_sorted_rows(JOBS[name](spark, flipped_dir)),
        collect_sorted_rows(result_df),
    )


def test_holdout_income_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    def flip_income(line):
        fields, _, income = line.rpartition(",")
        return f"{fields}, {'<=50K' if '>' in income else '>50K'}"

    job = JOBS["census_income_bayes"]
    result_df = job(spark, small_tables)
    holdout_keys = collect_sorted_rows(result_df, "line_no")
    flipped_dir = write_flipped_tables(
        small_tables, tmp_path, "census_lines", holdout_keys, "raw_line", flip_income
    )
    assert_same_rows(
        collect_sorted_rows(job(spark, flipped_dir).drop("actual")),
        collect_sorted_rows(result_df.drop("actual")),
    )
