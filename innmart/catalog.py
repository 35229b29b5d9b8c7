"""Registry of queries and reports that can be run by name, discovered from public function signatures."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from innmart import insights, plans, quality, reports, streaming
from innmart.operators.star import Star


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions that take `(spark, data_dir)`, each of which runs one job on a dataset."""
    return _discover_functions(
        ["spark", "data_dir"], plans, quality, reports, insights, streaming
    )


def star_reports() -> dict[str, Callable[[Star], DataFrame]]:
    """Return the checks and reports whose only required input is a star schema, such as a warehouse's."""
    return _discover_functions(["star"], quality, reports)


def _discover_functions(
    expected_params: list[str], *packages: ModuleType
) -> dict[str, Callable]:
    """Return the packages' public functions that require exactly `expected_params`, keyed by name."""
    functions = {}
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and required == expected_params
                ):
                    functions[name] = function
    return functions
