"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact key that distinguishes documents even when ids are null or duplicated."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer may inline a named column into a lambda, where it would be recomputed for
    every array element. Lambda arguments are not inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
