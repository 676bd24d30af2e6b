"""Extract predictions from fitted windows, compute error metrics and rank models."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number

from pulsemill.functions.measures import named
from pulsemill.operators.combine import columns_except
from pulsemill.operators.forecasting.models import (
    DLT,
    LAST_VALUE,
    SETTING_COLUMNS,
    Model,
    damping_grid,
    fit_models,
)
from pulsemill.operators.forecasting.series import SERIES_KEYS
from pulsemill.operators.forecasting.windows import (
    EXPANDING,
    HORIZON,
    Backtest,
    backtest_windows,
    future_windows,
    holdout_windows,
)

_ABS_ERROR = "abs(actual - prediction)"
_SYMMETRIC_ERROR = (
    f"coalesce(try_divide(2 * {_ABS_ERROR}, abs(actual) + abs(prediction)), 0)"
)

# `{rows}` is a placeholder for an optional FILTER clause on each aggregate.
_ERROR_METRICS = {
    "mse": f"avg(pow({_ABS_ERROR}, 2)) {{rows}}",
    "mae": f"avg({_ABS_ERROR}) {{rows}}",
    "mape": f"avg(try_divide({_ABS_ERROR}, abs(actual))) {{rows}}",
    # Models are ranked by SMAPE. Decimal sums are order-independent, so ties are preserved.
    "smape": f"double(avg(CAST({_SYMMETRIC_ERROR} AS decimal(17, 16))) {{rows}})",
    "wmape": f"try_divide(sum({_ABS_ERROR}) {{rows}}, sum(abs(actual)) {{rows}})",
    "wsmape": (
        f"try_divide(sum(abs(actual) * {_SYMMETRIC_ERROR}) {{rows}}, sum(abs(actual)) {{rows}})"
    ),
    "rmsse": f"sqrt(try_divide(avg(pow({_ABS_ERROR}, 2)) {{rows}}, avg(naive_mse) {{rows}}))",
}

_WINDOW_STATS = {
    "train_start": "train[0].date",
    "train_end": "element_at(train, -1).date",
    "last_actual": "element_at(train, -1).value",
    "sse": """aggregate(
        zip_with(train.value, slice(fit.path, 1, size(train)), (y, fitted) -> y - fitted),
        0d, (total, error) -> total + error * error
    )""",
    "naive_mse": """aggregate(
        sequence(1, size(train) - 1),
        0d, (total, day) -> total + pow(train[day].value - train[day - 1].value, 2)
    ) / (size(train) - 1)""",
}


def explode_predictions(
    fits: DataFrame, with_training: bool = False, coverage: float = 0.9
) -> DataFrame:
    """Explode fitted windows into one row per forecast day, plus training days if `with_training`.

    Each row has `actual`, `prediction`, `event_effect` and a prediction interval that widens with
    the horizon. The window's parameters, `sse`, `bic` and training dates are repeated on every row.
    """
    keys = columns_except(fits, "train", "ahead", "fit")
    start_index = "0" if with_training else "size(train)"
    exploded = (
        fits.select("*", *named(_WINDOW_STATS))
        .selectExpr(
            "*", f"explode(sequence({start_index}, size(fit.path) - 1, 1)) AS at"
        )
        .selectExpr(
            "*",
            "coalesce(get(train, at), get(ahead, at - size(train))) AS day",
            f"""{NormalDist().inv_cdf(0.5 + coverage / 2)}d
                * sqrt(sse / greatest(size(train) - fit.complexity, 1))
                * coalesce(get(fit.spread, at - size(train)), 1) AS margin""",
        )
    )
    return exploded.selectExpr(
        *keys,
        "day.date",
        "at >= size(train) AS held_out",
        "day.value AS actual",
        "fit.path[at] AS prediction",
        "fit.path[at] - margin AS lower_bound",
        "fit.path[at] + margin AS upper_bound",
        "fit.event_effect[at] AS event_effect",
        "fit.parameters",
        *_WINDOW_STATS,
        "size(train) * ln(sse / size(train)) + fit.complexity * ln(size(train)) AS bic",
    )


def clip_negative_predictions(predictions: DataFrame) -> DataFrame:
    """Clip negative predictions and bounds to 0, since load and audience metrics are counts."""
    columns = ("prediction", "lower_bound", "upper_bound")
    return predictions.withColumns(
        {name: F.expr(f"greatest({name}, 0)") for name in columns}
    )


def backtest(
    series: DataFrame, models: Sequence[Model], backtest_config: Backtest = Backtest()
) -> DataFrame:
    """Refit every model on each backtest fold and return the predictions."""
    return clip_negative_predictions(
        explode_predictions(
            fit_models(backtest_windows(series, backtest_config), models)
        )
    )


def forecast_future(
    series: DataFrame, models: Sequence[Model], horizon: int = HORIZON
) -> DataFrame:
    """Fit the models on the full history and predict the next `horizon` days."""
    return explode_predictions(fit_models(future_windows(series, horizon), models))


def holdout_forecast(
    series: DataFrame, models: Sequence[Model], holdout_days: int = HORIZON
) -> DataFrame:
    """Fit on all but the last `holdout_days` days and return in-sample and holdout predictions."""
    return explode_predictions(
        fit_models(holdout_windows(series, holdout_days), models), with_training=True
    )


def forecast_errors(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute seven forecast error metrics per group.

    MAPE skips days whose actual is 0. The weighted metrics weight each day by its actual. RMSSE is
    scaled by the error of a one-step naive forecast on the training data.
    """
    return predictions.groupBy(*by).agg(*named(_error_metric_exprs()))


def model_leaderboard(
    series: DataFrame, models: Sequence[Model], backtest_config: Backtest = Backtest()
) -> DataFrame:
    """Rank each series' models by rolling SMAPE, with error metrics for both backtest types.

    `bic` comes from a fit on the full history. Models not applicable to the full series are
    excluded. Scans `series` twice.
    """
    windows = backtest_windows(series, backtest_config).unionByName(
        future_windows(series, horizon=1), allowMissingColumns=True
    )
    score_exprs = {"bic": "max(bic) FILTER (WHERE fold IS NULL)"}
    for window_type in backtest_config.window_types:
        error_exprs = _error_metric_exprs(f"window_type = '{window_type}'")
        score_exprs |= {
            f"{window_type}_{name}": expr for name, expr in error_exprs.items()
        }
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        asc_nulls_last("rolling_smape"), "model"
    )
    return (
        clip_negative_predictions(explode_predictions(fit_models(windows, models)))
        .groupBy(*SERIES_KEYS, *SETTING_COLUMNS)
        .agg(*named(score_exprs), F.expr("bool_or(fold IS NULL) AS suits"))
        .filter("suits")
        .select(
            *SERIES_KEYS,
            row_number().over(rank_window).alias("rank"),
            *SETTING_COLUMNS,
            *score_exprs,
        )
    )


def forecast_with_best_model(
    series: DataFrame,
    leaderboard: DataFrame,
    models: Sequence[Model],
    horizon: int = HORIZON,
) -> DataFrame:
    """Refit each series' top model from `model_leaderboard` on the full history and forecast."""
    best_models = leaderboard.filter("rank = 1").selectExpr(
        *SERIES_KEYS, "model AS winner", "rolling_smape AS backtest_smape"
    )
    windows = future_windows(series, horizon).join(best_models, list(SERIES_KEYS))
    return clip_negative_predictions(
        explode_predictions(fit_models(windows, models, only="model = winner"))
    )


def tune_damping(series: DataFrame, model: Model = DLT) -> DataFrame:
    """Grid-search damping by expanding-window backtest SMAPE, with a last-value baseline."""
    predictions = backtest(
        series, [LAST_VALUE, *damping_grid(model)], Backtest([EXPANDING])
    )
    scores = forecast_errors(predictions, [*SERIES_KEYS, "damping"])
    series_window = Window.partitionBy(*SERIES_KEYS)
    baseline_smape = F.expr("max(if(damping IS NULL, smape, NULL))").over(series_window)
    rank = row_number().over(series_window.orderBy(asc_nulls_last("smape"), "damping"))
    return (
        scores.withColumn("baseline_smape", baseline_smape)
        .filter("damping IS NOT NULL")
        .select(
            *SERIES_KEYS,
            F.expr("int(rint(damping * 10)) AS damping_tenths"),
            "smape",
            "baseline_smape",
            (rank == 1).alias("is_best"),
        )
    )


def _error_metric_exprs(condition: str | None = None) -> dict[str, str]:
    filter_clause = f"FILTER (WHERE {condition})" if condition else ""
    return {
        name: template.format(rows=filter_clause)
        for name, template in _ERROR_METRICS.items()
    }
