"""Tests that streaming jobs write each row exactly once across restarts and mid-batch failures."""

from functools import partial

import pytest

from assayer.jobs.sms import spam
from assayer.jobs.store import reports
from assayer.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def feed(tmp_path):
    """Return a helper that restarts a job for each input batch and returns the output directory."""
    input_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("inbox", "output", "checkpoint")
    )

    def run_batches(start_query, *batches):
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(str(input_dir))
            start_query(
                str(input_dir),
                str(output_dir),
                str(checkpoint_dir),
                until_caught_up=True,
            ).awaitTermination()
            if batch_index == 1:
                # Simulate a crash between writing and committing a batch, so that it is replayed.
                for commit_file in (checkpoint_dir / "commits").glob("*1*"):
                    commit_file.unlink()
        return str(output_dir)

    return run_batches


def split_into_thirds(df, key):
    return [df.filter(f"pmod({key}, 3) = {bucket}") for bucket in range(3)]


def test_streaming_scores_from_saved_model_match_batch_job(
    spark, awkward_tables, feed, tmp_path
):
    messages_df = read_table(spark, awkward_tables, "sms_messages")
    spam_filter = spam.SpamFilter(spark, awkward_tables)
    spam_filter.save(f"{tmp_path}/model")
    start_query = partial(spam.start_spam_scoring, spark, f"{tmp_path}/model")
    scored_df = spark.read.parquet(
        feed(start_query, *split_into_thirds(messages_df, "message_id"))
    )
    expected_df = (
        spam_filter.test_predictions().filter("laplace = 1").select(*scored_df.columns)
    )
    deduplicated_df = scored_df.dropna().dropDuplicates(["message_id"])
    assert scored_df.count() == deduplicated_df.count() == messages_df.count()
    assert_same_rows(
        scored_df.join(expected_df, "message_id", "semi").collect(),
        expected_df.collect(),
    )
