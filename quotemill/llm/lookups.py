"""In-row lookups using built-in functions, for cases where a join would shuffle the text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    split,
    when,
)

from quotemill.functions.arrays import let


def literal_array(values: Iterable[int]) -> Column:
    """Embed an integer array in the plan, passed as one string to avoid a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check by binary search whether an ascending array contains ``value``; false on null input."""

    def binary_search(target: Column) -> Column:
        def advance(low: Column, bit: Column) -> Column:
            probe = low + call_function("shiftleft", lit(1), bit)
            return when(get(sorted_array, probe) <= target, probe).otherwise(low)

        bits = sequence(log2(array_size(sorted_array)).cast("int"), lit(0))
        return get(sorted_array, aggregate(bits, lit(0), advance)) == target

    return coalesce(let(value, binary_search), lit(False))
