"""Array expressions whose time stays in proportion to the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are summed up as one short list.
BLOCK = 512


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """For each number of an array, the sum of all up to it, as bigint.

    Appending copies a list, so the sums are gathered in lists of BLOCK.
    """

    def block_sums(found: Column, values: Column) -> Column:
        before = F.coalesce(F.try_element_at(F.try_element_at(found, F.lit(-1)), F.lit(-1)), F.lit(0).cast("bigint"))
        add = lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value)
        return F.array_append(found, F.aggregate(values, F.array(before), add, lambda sums: F.slice(sums, 2, BLOCK)))

    def total(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        none = F.expr("cast(array() as array<array<bigint>>)")
        return F.flatten(F.aggregate(starts, none, lambda found, at: block_sums(found, F.slice(numbers, at, F.lit(BLOCK)))))

    return once(numbers, total)
