"""Column expression helpers for working with arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of ``numbers``, with a leading 0.

    Appending copies the array, so long arrays are summed in blocks.
    """

    def compute_prefix_sums(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            totals = F.aggregate(
                F.slice(values, start, _BLOCK_SIZE),
                F.slice(F.element_at(blocks, -1), -1, 1),
                lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
            )
            return F.array_append(blocks, F.slice(totals, 2, _BLOCK_SIZE))

        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        initial_value = F.expr("cast(array(array(0)) AS array<array<long>>)")
        return F.flatten(F.aggregate(block_starts, initial_value, append_block))

    return bind_once(numbers, compute_prefix_sums)
