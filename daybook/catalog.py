"""Catalog of named queries that can run on a directory of exported tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook import models, plans, reports

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the ``run_<name>`` functions in plans, reports and models, keyed by ``<name>``."""
    queries = {}
    for package in (plans, reports, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_") and member.__module__ == module_info.name:
                    queries[name.removeprefix("run_")] = member
    return queries
