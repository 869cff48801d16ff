"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "warehouse",
    "sources",
    "quality",
    "star",
    "reports",
    "streaming",
    "insights",
)


def discover_queries() -> dict[str, Query]:
    """Return the ``(spark, data_dir) -> DataFrame`` functions in all ``queries`` modules."""
    modules = (
        importlib.import_module(f"meterhouse.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"
