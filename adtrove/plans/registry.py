"""Registry that maps query names to their functions."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtrove.plans import (
    activity,
    collection,
    duplicates,
    estimates,
    files,
    inventory,
    queue,
    steps,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        queue,
        collection,
        inventory,
        files,
        duplicates,
        activity,
        streams,
        estimates,
        steps,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
