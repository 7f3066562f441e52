"""Query registry for the CLI and other callers that look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringledger.audits import queries as audit_queries
from ringledger.estimates import queries as estimate_queries
from ringledger.kpis import queries as kpi_queries
from ringledger.kpis import steps as kpi_steps
from ringledger.plans import queries as job_trials
from ringledger.plans import steps as load_steps
from ringledger.streaming import queries as stream_replays
from ringledger.traffic import queries as traffic_queries

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is a query that takes (spark, folder).
_MODULES = (
    kpi_queries,
    traffic_queries,
    audit_queries,
    estimate_queries,
    job_trials,
    stream_replays,
    kpi_steps,
    load_steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
