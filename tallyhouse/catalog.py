"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "models",
    "plans",
    "streaming",
    "history",
    "quality",
    "attribution",
    "reports",
    "estimates",
    "learning",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in the area's `queries` module, keyed by name."""
    module = importlib.import_module(f"tallyhouse.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
