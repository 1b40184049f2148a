"""Built-in jobs for the metering data lake.

Each job takes a Spark session and the lake's Parquet directory, and returns a DataFrame.
Time-dependent jobs take ``as_of``. Jobs that persist tables take a ``store`` directory; if it is
omitted, they start from empty state under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with the DuckDB reference queries used by the tests.
"""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyward.jobs import (
    catalog,
    estimates,
    history,
    learning,
    lineage,
    readings,
    spot_checks,
    streams,
    suites,
    warehouse,
)

MODULES = (
    suites,
    spot_checks,
    catalog,
    readings,
    warehouse,
    history,
    lineage,
    streams,
    estimates,
    learning,
)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
