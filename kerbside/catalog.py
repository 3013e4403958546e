"""Registry of built-in queries: the public functions of each area's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "ingest",
    "network",
    "trips",
    "reports",
    "service",
    "anomalies",
    "models",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries by name. Each takes a session, data directory and keyword options."""
    module = importlib.import_module(f"kerbside.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
