"""Column expressions on texts, shared by the operators that stay in Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where ``body`` uses it
    inside a loop over an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, unchanged; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def share(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 where there is no whole."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")


def running_sums(numbers: Column) -> Column:
    """Each number plus all before it, by adding over distances that double:
    n log n steps for up to 2**30 numbers."""
    def added(distance: int) -> Callable[[Column], Column]:
        return lambda sums: F.when(F.size(sums) <= distance, sums).otherwise(F.transform(
            sums, lambda x, i: x + F.when(i >= distance, F.get(sums, i - distance)).otherwise(0)))

    for power in range(30):
        numbers = let(numbers, added(1 << power))
    return numbers
