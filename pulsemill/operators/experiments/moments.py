"""Aggregate both arms of a comparison into one row of sufficient statistics (sums or moments).

Every parametric test is computed from such a row, regardless of the number of users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from pulsemill.operators.combine import columns_except
from pulsemill.operators.experiments.units import EXPERIMENT_KEYS, per_arm
from pulsemill.operators.ranking import get_frequency_expr

# Per-unit terms of the six sums from which all pooled CTR statistics are derived.
RATIO_TERMS = {
    "users": "1L",
    "likes": "{likes}",
    "views": "{views}",
    "likes_squared": "double({likes}) * {likes}",
    "views_squared": "double({views}) * {views}",
    "likes_by_views": "double({likes}) * {views}",
}

# Relative tolerance below which a difference of sums is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-14


def ratio_terms(likes: str = "likes", views: str = "views") -> dict[str, str]:
    """Render `RATIO_TERMS` as SQL for the given like and view count expressions."""
    return {
        name: term.format(likes=likes, views=views)
        for name, term in RATIO_TERMS.items()
    }


def group_moments(
    units: DataFrame, column: str, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute each arm's `users`, `mean` and sample `variance` for a column, ignoring nulls.

    An arm whose values differ only by floating-point error has a variance of exactly 0.
    """
    frequency = get_frequency_expr(units)
    value = f"double({column})"
    user_count = f"sum(if({value} IS NULL, 0, {frequency})) {{in_arm}}"
    total = f"sum({value} * {frequency}) {{in_arm}}"
    if "frequency" in units.columns:
        sum_sq_dev = f"sum({value} * {value} * {frequency}) {{in_arm}} - try_divide(pow({total}, 2), {user_count})"
        variance = f"try_divide(abs({sum_sq_dev}), {user_count} - 1)"
    else:
        variance = f"var_samp({value}) {{in_arm}}"
    min_value = f"min({value}) {{in_arm}}"
    max_value = f"max({value}) {{in_arm}}"
    moments = {
        "users": f"coalesce({user_count}, 0)",
        "mean": f"try_divide({total}, {user_count})",
        "variance": f"{variance} * int({max_value} - {min_value} > 1e-12 * abs({max_value}))",
    }
    return units.groupBy(*by).agg(*per_arm(moments))


def ratio_sums(units: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Sum the `RATIO_TERMS` for each arm."""
    frequency = get_frequency_expr(units)
    totals = {
        name: f"coalesce(sum({term} * {frequency}) {{in_arm}}, 0)"
        for name, term in ratio_terms().items()
    }
    return units.groupBy(*by).agg(*per_arm(totals))


def cumulative_ratio_sums(
    user_days: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute `ratio_sums` over the units' running totals for each date in the input.

    Each user-day contributes only the delta to its unit's terms, and the deltas are accumulated
    over dates. This avoids forward-filling units on days when they are inactive.
    """
    unit_window = Window.partitionBy(*by, "arm", "user_id").orderBy("date")
    running_totals = user_days.withColumns(
        {
            "all_likes": F.sum("likes").over(unit_window),
            "all_views": F.sum("views").over(unit_window),
            "day_number": row_number().over(unit_window),
        }
    )
    current = ratio_terms("all_likes", "all_views")
    previous = ratio_terms("(all_likes - likes)", "(all_views - views)")
    deltas = {
        name: f"coalesce(sum({current[name]} - if(day_number = 1, 0, {previous[name]})) {{in_arm}}, 0)"
        for name in RATIO_TERMS
    }
    daily = running_totals.groupBy(*by, "date").agg(*per_arm(deltas))
    cumulative_window = Window.partitionBy(*by).orderBy("date")
    return daily.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in columns_except(daily, *by, "date")
        }
    )


def with_pooled_ctr(sums: DataFrame) -> DataFrame:
    """Add each arm's pooled `ctr` and their difference, `ctr_diff`, to `ratio_sums` output."""
    rates = sums.select("*", *per_arm({"ctr": "try_divide({arm}_likes, {arm}_views)"}))
    return rates.selectExpr("*", "test_ctr - control_ctr AS ctr_diff")


def with_linearized_moments(sums: DataFrame, rate: str = "control_ctr") -> DataFrame:
    """Add pooled CTRs and the `group_moments` of likes - `rate` * views to `ratio_sums` output."""
    total = f"({{arm}}_likes - {rate} * {{arm}}_views)"
    scale = f"({{arm}}_likes_squared + pow({rate}, 2) * {{arm}}_views_squared)"
    cross_term = f"2 * {rate} * {{arm}}_likes_by_views"
    sum_sq_dev = f"{scale} - {cross_term} - try_divide(pow({total}, 2), {{arm}}_users)"
    moments = {
        "mean": f"try_divide({total}, {{arm}}_users)",
        "variance": sample_variance(sum_sq_dev, scale),
    }
    return with_pooled_ctr(sums).select("*", *per_arm(moments))


def sample_variance(sum_sq_dev: str, scale: str) -> str:
    """Return a `per_arm` SQL template for sample variance, given the sum of squared deviations.

    `scale` is the magnitude of the underlying sums, used to clamp floating-point error to zero.
    """
    return f"try_divide(if({sum_sq_dev} <= {_VARIANCE_TOLERANCE} * {scale}, 0, {sum_sq_dev}), {{arm}}_users - 1)"
