"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formhouse.queries import (
    audits,
    cleansing,
    files,
    loads,
    models,
    reports,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loads, files, cleansing, warehouse, audits, reports, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
