"""Query registry. Each query is a function that takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PLAN_PACKAGES = (
    "loading",
    "cleaning",
    "quality",
    "changes",
    "reporting",
    "monitoring",
    "network",
    "estimates",
    "models",
    "steps",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of the ``queries`` modules, keyed by name."""
    queries = {}
    for package in (*[f"plans.{name}" for name in PLAN_PACKAGES], "streaming"):
        module = importlib.import_module(f"bankloom.{package}.queries")
        for name, function in vars(module).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries
