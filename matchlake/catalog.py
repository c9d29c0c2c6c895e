"""Registry of the jobs that run over a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import matchlake.bronze.queries
import matchlake.bronze.steps
import matchlake.estimates.queries
import matchlake.gold.queries
import matchlake.gold.steps
import matchlake.models.queries
import matchlake.network.queries
import matchlake.plans.queries
import matchlake.plans.steps
import matchlake.silver.queries
import matchlake.silver.steps
import matchlake.streaming.queries

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    matchlake.plans.queries,
    matchlake.bronze.queries,
    matchlake.silver.queries,
    matchlake.gold.queries,
    matchlake.streaming.queries,
    matchlake.network.queries,
    matchlake.estimates.queries,
    matchlake.models.queries,
    matchlake.plans.steps,
    matchlake.bronze.steps,
    matchlake.silver.steps,
    matchlake.gold.steps,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the ``queries`` and ``steps`` modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_")
    }
