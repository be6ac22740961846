"""Registry for looking up queries by name at runtime."""

from __future__ import annotations

import datetime
import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from gamerank.queries import archives, games, graph, live, models, rankings, reports

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (archives, games, graph, live, models, rankings, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_PARSERS = {
    int: int,
    datetime.date: datetime.date.fromisoformat,
    tuple: lambda text: text.split() or None,
}


def parse_arguments(query_name: str, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse a query's optional arguments from strings, inferring each type from the parameter's default.

    Raise ValueError if an argument is unknown or cannot be parsed.
    """
    optional_params = list(inspect.signature(QUERIES[query_name]).parameters.values())[
        2:
    ]
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if unknown_args := raw_args.keys() - defaults.keys():
        raise ValueError(
            f"{query_name} takes no {min(unknown_args)}; it takes {', '.join(defaults) or 'no arguments'}"
        )
    return {
        key: _PARSERS.get(type(defaults[key]), str)(value)
        for key, value in raw_args.items()
    }
