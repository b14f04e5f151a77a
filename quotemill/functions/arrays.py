"""Array column helpers for processing a page, table or CSV file stored in a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat_ws,
    explode,
    get,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression referenced in a lambda for every array element, and the
    optimizer freely inlines earlier projections into lambdas. Binding the value keeps the cost
    linear in the size of the array.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def once(value: Column) -> Column:
    """Wrap a ``select`` expression so it is evaluated once, regardless of downstream operations.

    Predicate pushdown inlines a projected expression into the filter, however expensive it is.
    The optimizer cannot do that with the output of a generator.
    """
    return explode(array(value))


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def length(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def index_range(count: Column) -> Column:
    """Return ``[0, 1, ..., count - 1]``. Unlike ``sequence``, the result can be empty."""
    return transform(array_repeat(lit(0), count), lambda _, index: index)


def index_of(items: Column, value: str | bool) -> Column:
    """Return the zero-based index of the first element equal to ``value``, or null if not found."""
    return (nullif(array_position(items, value), lit(0)) - 1).cast("int")


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that match the predicate. Returns 0 for a null array."""
    return length(F.filter(items, lambda item: predicate(item))).cast("long")


def total(
    items: Column, value_fn: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    """Sum ``value_fn`` over the elements. Returns 0 for an empty array."""
    return aggregate(
        items, lit(0).cast(data_type), lambda acc, item: acc + value_fn(item)
    )


def distinct_with_positions(items: Column, position_field: str) -> Column:
    """Deduplicate an array's non-null structs in order, adding each one's first-occurrence index.

    Sorting makes duplicates adjacent, avoiding the pairwise comparison in ``array_distinct``. The
    index is appended as the last field because Spark compares nested structs far more slowly.
    """

    def get_first_positions(sorted_items: Column) -> Column:
        def is_first(item: Column, index: Column) -> Column:
            previous = get(sorted_items, index - 1)
            return ~item.dropFields(position_field).eqNullSafe(
                previous.dropFields(position_field)
            )

        return sort_array(F.filter(sorted_items, is_first)[position_field])

    def deduplicate(indexed_items: Column) -> Column:
        first_positions = let(sort_array(indexed_items), get_first_positions)
        return transform(first_positions, lambda position: get(indexed_items, position))

    return let(
        transform(items, lambda item, i: item.withField(position_field, i)), deduplicate
    )


def deduplicate_names(
    names: Column, is_reserved: Callable[[Column, Column], Column] | None = None
) -> Column:
    """Make names unique by giving duplicates the lowest unused suffix (``_2``, ``_3``, ...).

    A name is also suffixed when ``is_reserved(name, index)`` is true.
    """

    def append_unique(used: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(used) + 2)
        available = array_except(
            transform(suffixes, lambda n: concat_ws("_", name, n)), used
        )
        is_taken = array_contains(used, name)
        if is_reserved:
            is_taken |= is_reserved(name, size(used))
        return array_append(used, when(is_taken, available[0]).otherwise(name))

    return aggregate(names, array().cast("array<string>"), append_unique)
