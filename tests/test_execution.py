"""Tests for checkpointing, size limits and the shared directory."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from assayer import execution
from assayer.outputs import JobOutput


def get_query_plan(df, capsys):
    df.explain("extended")
    return capsys.readouterr().out


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 10_000)
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {n}) AS text") for n in (1, 5000)
    )
    assert "strategy=broadcast" in get_query_plan(
        execution.broadcast_if_small(small_df), capsys
    )
    assert "strategy=broadcast" not in get_query_plan(
        execution.broadcast_if_small(large_df), capsys
    )


def test_materialize_resets_plan_size_estimate(spark, capsys):
    df = spark.range(100)
    for _ in range(4):
        df = execution.materialize(df.join(df, "id").join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", capsys.readouterr().out)
    assert df.count() == 100


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(execution.SizeLimitExceededError, match="More than 2 rows"):
        execution.collect_bounded(spark.range(3), 2, "rows")


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert execution.make_unique_path(configured_session, "job").startswith(
        "hdfs:///work/assayer/job-"
    )
    assert checkpoint_dirs == ["hdfs:///work"]


def test_outputs_are_never_overwritten(spark, tmp_path):
    def write_report(num_rows):
        with JobOutput(spark, "job", str(tmp_path)) as output:
            output.report(numbers=spark.range(num_rows))

    write_report(3)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_report(5)
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = execution.LoopState()
    first_df = state.store(spark.range(3))
    first_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent
    second_df = state.store(first_df.selectExpr("id + 1 AS id"))
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
    assert not first_dir.exists() and first_dir.parent.exists()
