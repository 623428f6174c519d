"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hireloom.plans import (
    applicants,
    crawl,
    estimates,
    funnel,
    loading,
    openings,
    predictions,
    progress,
    quality,
    retention,
    scoring,
    screening,
    sourcing,
    storage,
)
from hireloom.streaming import crawl as live_crawl
from hireloom.streaming import hiring as live_hiring
from hireloom.streaming import screening as live_screening

_JOB_MODULES = (
    loading,
    retention,
    storage,
    quality,
    funnel,
    progress,
    applicants,
    crawl,
    scoring,
    sourcing,
    screening,
    openings,
    estimates,
    predictions,
    live_hiring,
    live_crawl,
    live_screening,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that are annotated to return a DataFrame.

    Each job takes a SparkSession and a directory as its first two arguments.
    """
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        if member.__annotations__.get("return") is DataFrame
    }


JOBS = discover_jobs(*_JOB_MODULES)
