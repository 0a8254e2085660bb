"""Job registry. A job takes a SparkSession and a data directory, and can be run by name from the CLI."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.operators.skew import remembering_hot_keys

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tillroll.plans", "tillroll.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register `function(spark, data_dir)` under its name. Hot keys are detected only once per table in each run."""
    _jobs[function.__name__] = remembering_hot_keys()(function)
    return _jobs[function.__name__]


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
