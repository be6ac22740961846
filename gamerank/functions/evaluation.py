"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(**values: Column) -> Column:
    """Return an expression that expands to the named columns in a `select`, evaluating each once per row.

    Catalyst inlines projected expressions into every filter that references them, which would parse the same
    text repeatedly. It does not inline through a generator, so the columns are wrapped in a single-row generator.
    """
    return inline(array(struct(*(value.alias(name) for name, value in values.items()))))
