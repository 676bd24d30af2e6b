"""Split time series into windows of training days and forecast days.

A window is one row with the array columns `train` and `ahead`. Folds are array slices of the
collected series, so they need neither a join nor a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, size

from pulsemill.operators.forecasting.series import SERIES_KEYS

HORIZON = 7
EXPANDING, ROLLING = "expanding", "rolling"


@dataclass(frozen=True)
class Backtest:
    """Backtest settings: folds are `step` days apart and each forecasts `horizon` days.

    The last fold ends on the last day of the series. An expanding fold trains on all earlier days,
    and a rolling fold on the last `train_days`.
    """

    window_types: Sequence[str] = (EXPANDING, ROLLING)
    train_days: int = 28
    step: int = 7
    horizon: int = HORIZON


def future_windows(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build windows that train on all days and forecast `horizon` more, assuming no events."""
    future_day_expr = """named_struct(
        'date', date_add(element_at(days, -1).date, step),
        'value', bigint(NULL),
        'events', CAST(array() AS array<string>),
        'audience', bigint(NULL)
    )"""
    ahead_expr = (
        f"transform(sequence(1, {horizon:d}, 1), step -> {future_day_expr}) AS ahead"
    )
    return _collect_series(series).selectExpr(*SERIES_KEYS, "days AS train", ahead_expr)


def holdout_windows(series: DataFrame, held_out: int = HORIZON) -> DataFrame:
    """Build windows that forecast the last `held_out` days and train on the rest."""
    return (
        _collect_series(series)
        .filter(size("days") > held_out)
        .selectExpr(
            *SERIES_KEYS,
            f"slice(days, 1, size(days) - {held_out:d}) AS train",
            f"slice(days, size(days) - {held_out:d} + 1, {held_out:d}) AS ahead",
        )
    )


def backtest_windows(series: DataFrame, backtest: Backtest) -> DataFrame:
    """Build one window per series, `window_type` and `fold`. Folds are numbered from 1."""
    extra_days = f"(size(days) - {backtest.train_days + backtest.horizon})"
    folds = (
        _collect_series(series)
        .filter(f"{extra_days} >= 0")
        .withColumn(
            "fold",
            expr(f"explode(sequence(1, int({extra_days} div {backtest.step}) + 1))"),
        )
        .withColumn("window_type", explode(lit(list(backtest.window_types))))
    )
    train_end = f"{backtest.train_days} + {extra_days} % {backtest.step} + (fold - 1) * {backtest.step}"
    train_length = f"if(window_type = '{ROLLING}', {backtest.train_days}, {train_end})"
    return folds.selectExpr(
        *SERIES_KEYS,
        "window_type",
        "fold",
        f"slice(days, {train_end} - {train_length} + 1, {train_length}) AS train",
        f"slice(days, {train_end} + 1, {backtest.horizon}) AS ahead",
    )


def _collect_series(series: DataFrame) -> DataFrame:
    days_expr = (
        "sort_array(collect_list(struct(date, value, events, audience))) AS days"
    )
    return series.groupBy(*SERIES_KEYS).agg(expr(days_expr))
