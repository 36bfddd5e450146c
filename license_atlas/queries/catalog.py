"""CLI registry of the queries that require only the input tables, keyed by name."""

import inspect
from collections.abc import Callable

from license_atlas.queries import (
    changes,
    feeds,
    gold,
    maps,
    market,
    matching,
    models,
    quality,
    streams,
)


def _needs_only_tables(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


QUERIES = {
    name: function
    for module in (
        gold,
        feeds,
        maps,
        changes,
        quality,
        matching,
        market,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if _needs_only_tables(function)
}
