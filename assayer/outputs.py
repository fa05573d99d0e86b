"""Write a job's reports, quarantined rows and prediction files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import make_unique_path, run_concurrently
from assayer.sources.delimited import write_predictions

log = logging.getLogger(__name__)


class JobOutput:
    """Queue a run's side outputs and write them concurrently when the ``with`` block succeeds.

    Each output gets its own subfolder of ``folder``, which defaults to a new folder under
    ``spark.checkpoint.dir``. Existing outputs are never overwritten; writing to one is an error.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self._spark = spark
        self._job = job
        self._writes = []
        self.folder = folder or make_unique_path(spark, job)

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def report(self, **tables: DataFrame) -> None:
        """Queue a Parquet write for each table, using its keyword as the output name."""
        for name, table in tables.items():
            output_df = table.coalesce(1) if table.isLocal() else table
            self._writes.append(partial(output_df.write.parquet, self.path(name)))

    def predictions(self, name: str, df: DataFrame, key: str, prediction: str) -> None:
        """Queue a write of IDs and predicted labels as CSV with a header."""
        self._writes.append(
            partial(write_predictions, df, self.path(name), key, prediction)
        )

    def __enter__(self) -> "JobOutput":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            run_concurrently(self._spark, *self._writes)
            log.info("%s wrote its outputs to %s", self._job, self.folder)
