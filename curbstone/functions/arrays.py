"""Helpers for array expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_array(values: Sequence[str]) -> Column:
    """Return a literal of type ``array<string>``, even if ``values`` is empty."""
    return F.lit(list(values)).cast("array<string>")
