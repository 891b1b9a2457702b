"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonemill.plans import (
    archive,
    evaluation,
    jobs,
    opinions,
    scoring,
    selection,
    streams,
    text,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        jobs,
        selection,
        text,
        training,
        scoring,
        evaluation,
        opinions,
        archive,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
