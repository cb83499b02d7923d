"""Helpers that prevent Spark from evaluating an expression repeatedly."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def evaluate_once_per_row(**columns: Column) -> Column:
    """Wrap named columns for ``select`` so that downstream filters do not re-evaluate them.

    Catalyst inlines a projected expression into every predicate that it pushes down. That repeats
    the work and can make the generated code too large for the JVM to compile. Generators block
    predicate pushdown, so the columns are returned as a single-row generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` iterates over an array."""
    return transform(array(value), lambda x: func(x))[0]
