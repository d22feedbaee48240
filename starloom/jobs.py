"""Registry of built-in jobs: the public functions of each package's ``queries`` module, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "staging",
    "reconcile",
    "warehouse",
    "quality",
    "incremental",
    "reports",
    "streaming",
    "models",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs by name. Each takes a SparkSession and a data directory."""
    module = import_module(f"starloom.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = {
    name: job for package in PACKAGES for name, job in get_package_jobs(package).items()
}


def with_date(job: Job, as_of_date: date) -> Job:
    """Return the job with its load date (or training cutoff, for a model) overridden."""
    parameters = inspect.signature(job).parameters.values()
    date_params = [
        parameter.name
        for parameter in parameters
        if isinstance(parameter.default, date)
    ]
    if not date_params:
        raise StarloomError(f"{job.__name__} takes no single date")
    return partial(job, **dict.fromkeys(date_params, as_of_date))
