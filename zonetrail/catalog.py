"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.activity import queries as activity
from zonetrail.plans.incremental import queries as incremental
from zonetrail.plans.ingest import queries as ingest
from zonetrail.plans.learning import queries as learning
from zonetrail.plans.location import queries as location
from zonetrail.plans.publishing import queries as publishing
from zonetrail.plans.social import queries as social
from zonetrail.plans.travel import queries as travel
from zonetrail.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        publishing,
        ingest,
        location,
        travel,
        activity,
        social,
        incremental,
        streaming,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
