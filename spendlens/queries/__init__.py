"""Entry points for all jobs and queries, grouped by subject area.

Each function takes a Spark session, a folder of raw tables and, where applicable, ``settings``. If the folder
parameter is named ``source``, it also accepts a ``Store`` with a loaded warehouse, which skips cleaning. Jobs that
write also take ``output``, the folder to publish to, which defaults to a new folder under ``spark.checkpoint.dir``.
Queries that can be expressed in plain SQL have an equivalent ``.sql`` file of the same name in their package, and
the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendlens.queries import (
    campaigns,
    estimates,
    live,
    preparation,
    publishing,
    reporting,
    sales,
    segments,
)

QUERY_MODULES = (
    preparation,
    sales,
    segments,
    campaigns,
    reporting,
    publishing,
    live,
    estimates,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
