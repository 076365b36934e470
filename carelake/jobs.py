"""Job discovery. A job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.daily",
    "plans.extract",
    "plans.transform",
    "plans.publish",
    "plans.validate",
    "plans.exports",
    "plans.star_schema",
    "quality.queries",
    "analytics.queries",
    "incremental.queries",
    "streaming.queries",
    "sketches.queries",
    "models.queries",
    "inspection.contents",
    "inspection.cleaning_steps",
    "inspection.single_checks",
    "inspection.figures",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return, by name, the public functions in `JOB_MODULES` that take `spark, data_dir` first."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"carelake.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            parameters = list(inspect.signature(function).parameters)
            if is_public and parameters[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs
