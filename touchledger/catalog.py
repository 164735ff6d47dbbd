"""Registry of predefined queries by name, for the CLI and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import queries as analytics
from touchledger.jobs import queries as jobs
from touchledger.models import queries as models
from touchledger.operators import queries as operators

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (operators, jobs, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
