"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, regardless of how many downstream filters reference it.

    Catalyst inlines a projected expression into each filter during predicate pushdown, which would parse a document
    several times. It does not push filters through a generator. Use at most one ``evaluate_once`` per ``select``.
    """
    return explode(array(expression))


def bind_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expression)``, evaluating ``expression`` once. Use where no intermediate column can be added."""
    return transform(array(expression), func)[0]
