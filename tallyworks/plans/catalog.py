"""Registry of the predefined queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans import (
    activity,
    charts,
    estimates,
    forecasts,
    ingest,
    matrices,
    streams,
    user_code,
    words,
)
from tallyworks.plans.steps import cells, comments, counts, documents, texts

JOB_MODULES = (
    ingest,
    charts,
    activity,
    words,
    user_code,
    matrices,
    forecasts,
    streams,
    estimates,
)
STEP_MODULES = (comments, counts, texts, cells, documents)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (*JOB_MODULES, *STEP_MODULES)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
