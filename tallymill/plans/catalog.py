"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.analytics import queries as analytics
from tallymill.plans.estimates import queries as estimates
from tallymill.plans.exports import queries as exports
from tallymill.plans.ingest import queries as ingest
from tallymill.plans.jobs import queries as jobs
from tallymill.plans.streams import queries as streams
from tallymill.plans.tidying import queries as tidying

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (analytics, estimates, tidying, ingest, exports, jobs, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
