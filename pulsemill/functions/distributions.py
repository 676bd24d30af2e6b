"""Tail probabilities and critical values for the statistical tests.

Spark SQL has no error or beta function, so these call Apache Commons Math (bundled with Spark)
through `java_method`, which avoids a Python worker. Spark treats such calls as non-deterministic:
add them as columns first, then aggregate or join on those columns.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    isnan,
    java_method,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

_NEWTON_STEPS = 4


def _eval_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, method_name = qualified_name.split(".")
    result = java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *(arg.cast("double") for arg in args),
    )
    is_valid = ~isnan(sum(args[1:], args[0]))
    for arg in args:
        is_valid &= arg.isNotNull()
    return when(is_valid, result.cast("double"))


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF, P(Z <= z)."""
    return _eval_special_function("Erf.erfc", z / -math.sqrt(2)) / 2


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile, the inverse of `normal_cdf`."""
    return _eval_special_function("Erf.erfInv", probability * 2 - 1) * math.sqrt(2)


def normal_two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value P(|Z| >= |z|), equal to the chi-square(1) tail at z squared."""
    return _eval_special_function("Erf.erfc", F.abs(z) / math.sqrt(2))


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value P(|T| >= |t|), equal to the F(1, `dof`) tail at t squared."""
    return _eval_special_function(
        "Beta.regularizedBeta", try_divide(dof, dof + t * t), dof / 2, lit(0.5)
    )


def with_t_critical(
    df: DataFrame, output_column: str, dof_column: str, alpha: float
) -> DataFrame:
    """Add a column with the two-sided critical t value at significance level `alpha`.

    The Cornish-Fisher expansion is accurate to double precision for large samples. For small ones
    it is refined by Newton's method on log p as a function of log t, which is nearly linear.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2)
    series = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    initial_guess = " + ".join(
        f"{term!r}d / pow({dof_column}, {k})" for k, term in enumerate(series)
    )

    t = col(output_column)
    dof = col(dof_column)
    tail = col("_tail")
    log_scale = _eval_special_function("Beta.logBeta", dof / 2, lit(0.5)) + log(dof) / 2
    density = exp(-(dof + 1) / 2 * log1p(t * t / dof) - col("_log_scale"))
    refined_t = t * exp(log(tail / alpha) * tail / (2 * t * density))
    current_tail = t_two_sided_p(t, dof)
    next_t = when(dof < 10_000, refined_t).otherwise(t)

    df = df.withColumns({output_column: expr(initial_guess), "_log_scale": log_scale})
    for _ in range(_NEWTON_STEPS):
        df = df.withColumn("_tail", current_tail).withColumn(output_column, next_t)
    return df.drop("_tail", "_log_scale")
