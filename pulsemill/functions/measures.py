"""Shared definitions of the core metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

# Actions are matched exactly: any other value counts as activity, but not as a view or a like.
IS_VIEW = "action = 'view'"
IS_LIKE = "action = 'like'"
VIEWS_AND_LIKES = {"views": f"count_if({IS_VIEW})", "likes": f"count_if({IS_LIKE})"}


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of column names to SQL expressions."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def view_and_like_counts() -> list[Column]:
    """Return aggregate expressions that count `views` and `likes` in feed rows."""
    return named(VIEWS_AND_LIKES)


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return named({column: f"sum({column})" for column in columns})


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ctr() -> Column:
    """Return the CTR (likes per view), or null if there are no views."""
    return expr("try_divide(likes, views) AS ctr")


def ctr_or_zero() -> Column:
    """Return the CTR (likes per view), or 0 if there are no views. Used to average over users."""
    return ratio_or_zero("likes", "views").alias("ctr")


def relative_change(value: str, previous: str) -> Column:
    """Return the change as a fraction of `previous`, or null if `previous` is 0 or null."""
    return expr(f"try_divide({value} - {previous}, {previous})")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, or null if either is null or `end` is earlier."""
    seconds = f"(unix_micros({end}) - unix_micros({start})) / 1e6"
    return expr(f"CASE WHEN {end} >= {start} THEN {seconds} END")


def mean_interval_seconds(first: str, last: str, count: str) -> Column:
    """Return the mean seconds between `count` consecutive events, or null for fewer than two.

    Consecutive intervals sum to `last - first`, so the individual events never need to be sorted
    or shuffled to the same partition.
    """
    return try_divide(seconds_between(first, last), expr(f"{count} - 1"))


def sorted_quantile(values: str, level: str | float) -> Column:
    """Return the linearly interpolated quantile of a sorted array; `level` may be a column name."""
    position = f"(size({values}) - 1) * double({level})"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
