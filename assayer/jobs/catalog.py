"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from assayer import jobs

# Job names start with the domain of their tables; other functions in a job module are helpers.
JOB_PREFIXES = (
    "store",
    "players",
    "campaign",
    "census",
    "passenger",
    "sms",
    "lp",
    "transport",
    "route",
    "embedding",
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions of ``(spark, tables_dir)`` that have a job prefix, sorted by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            parameters = list(inspect.signature(function).parameters)
            if name.startswith(JOB_PREFIXES) and parameters[:2] == [
                "spark",
                "tables_dir",
            ]:
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
