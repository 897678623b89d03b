"""Job registry used by the CLI and by tools that iterate over all jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradesift.plans import (
    analytics,
    checks,
    cleaning,
    estimates,
    files,
    fires,
    loading,
    reports,
    revisions,
    steps,
    workflows,
)
from tradesift.streaming import reports as live_reports
from tradesift.streaming import tables as live_tables

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    cleaning,
    reports,
    workflows,
    files,
    loading,
    revisions,
    checks,
    analytics,
    estimates,
    live_reports,
    live_tables,
    fires,
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``(spark, source, ...)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
