"""Registry of named queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stormledger.queries import (
    alerts,
    audits,
    cleaning,
    dashboard,
    examples,
    ingest,
    loading,
    models,
    publishing,
    recovery,
    revisions,
    scoring,
    streams,
)

_JOBS = (ingest, cleaning, scoring, loading, recovery, publishing, streams)
_REPORTS = (audits, dashboard, alerts, revisions, models, examples)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_JOBS, *_REPORTS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
