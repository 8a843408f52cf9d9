"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from peerloom.plans import (
    analytics,
    changes,
    coded_reports,
    learning,
    live,
    loading,
    nightly,
    quality,
    reports,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        reports,
        coded_reports,
        analytics,
        quality,
        loading,
        changes,
        upkeep,
        nightly,
        live,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's optional parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]
