"""Jobs that forecast the app's load and active users.

Each series spans the complete days from `first_day` to the day before `run_date`. Each job covers
the metrics `actions` and `users`, overall and for every value of the user attribute `dimension`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.defaults import LAUNCH_DATE, RUN_DATE
from pulsemill.functions.dates import DAY, Period
from pulsemill.operators.forecasting import (
    evaluation,
    exploration,
    models,
    series,
    windows,
)
from pulsemill.operators.forecasting.series import SERIES_KEYS
from pulsemill.operators.forecasting.windows import HORIZON
from pulsemill.runtime import materialize
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore

_INTERVAL = ("prediction", "lower_bound", "upper_bound")


def load_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Forecast each series with the best model from its rolling backtest.

    The candidates are the standard models plus a grid of damped trend models, with and without event
    regressors. Writes the `run_date` partition of `daily_series`, `leaderboard` and `forecast`.
    """
    store = TableStore(spark, target)
    partition = f"run_date={run_date}"
    daily_load = _load_with_events(spark, source, first_day, run_date, dimension)
    daily_series = series.unpivot_to_series(
        store.replace(f"daily_series/{partition}", series.with_flags(daily_load))
    )

    candidates = [
        *models.STANDARD_MODELS,
        *models.damping_grid(models.DLT),
        *models.damping_grid(models.DLT.with_events()),
    ]
    ranking = evaluation.model_leaderboard(daily_series, candidates)
    leaderboard = store.replace(f"leaderboard/{partition}", ranking)
    forecast = evaluation.forecast_with_best_model(
        daily_series, leaderboard, candidates, horizon
    ).select(*SERIES_KEYS, "date", "last_actual", "model", "backtest_smape", *_INTERVAL)
    return store.replace(f"forecast/{partition}", forecast)


def load_series(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "city",
) -> DataFrame:
    """Return daily actions and active users with calendar and event flags, ready for forecasting."""
    daily_load = _load_with_events(spark, source, first_day, run_date, dimension)
    return series.with_flags(daily_load).drop("events")


def weekday_profile(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Profile weekly seasonality: mean and median by weekday, with and without the flash mob days."""
    daily_load = _load_with_events(spark, source, first_day, run_date, dimension)
    return exploration.weekday_profile(series.unpivot_to_series(daily_load))


def seasonal_matrix(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Pivot each series into a week-by-weekday matrix to check for weekly seasonality."""
    daily_load = _load(spark, source, first_day, run_date, dimension)
    return exploration.seasonal_matrix(series.unpivot_to_series(daily_load))


def series_correlations(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Compute three correlation measures among actions, users and flags per segment, to select regressors."""
    daily_load = series.with_flags(
        _load_with_events(spark, source, first_day, run_date, dimension)
    )
    variables = ["actions", "users", "is_weekend", "is_friday", "is_flashmob"]
    return exploration.compute_correlations(daily_load, variables, by=["segment"])


def forecast_errors(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Compute seven error metrics per backtest fold for the naive last-value baseline."""
    daily_series = series.unpivot_to_series(
        _load(spark, source, first_day, run_date, dimension)
    )
    predictions = evaluation.backtest(daily_series, [models.LAST_VALUE])
    return evaluation.forecast_errors(
        predictions, [*SERIES_KEYS, "window_type", "fold"]
    )


def forecast_ets(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON,
    first_day: date = LAUNCH_DATE,
    dimension: str = "city",
) -> DataFrame:
    """Forecast each series with simple (level-only) exponential smoothing."""
    daily_series = series.unpivot_to_series(
        _load(spark, source, first_day, run_date, dimension)
    )
    return evaluation.forecast_future(daily_series, [models.ETS], horizon).select(
        *SERIES_KEYS, "date", "last_actual", "parameters.alpha", "sse", "prediction"
    )


def forecast_lgt(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Forecast each strictly positive series with the local and global trend (LGT) model."""
    daily_series = series.unpivot_to_series(
        _load(spark, source, first_day, run_date, dimension)
    )
    param_columns = _parameter_columns(
        "alpha", "beta", "local_weight", "global_weight", "global_power"
    )
    forecast = evaluation.forecast_future(daily_series, [models.LGT], horizon)
    return forecast.select(*SERIES_KEYS, "date", *param_columns, "sse", "prediction")


def forecast_dlt_holdout(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    held_out: int = HORIZON,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Fit both damped trend models without the last `held_out` days; return fitted and holdout values."""
    daily_series = series.unpivot_to_series(
        _load(spark, source, first_day, run_date, dimension)
    )
    predictions = evaluation.holdout_forecast(
        daily_series, [models.DLT, models.DLT_LOGLINEAR], held_out
    )
    param_columns = _parameter_columns("intercept", "slope", "alpha", "beta")
    return predictions.select(
        *SERIES_KEYS, "trend", "date", "held_out", "actual", *param_columns, *_INTERVAL
    )


def forecast_with_regressors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
    use_audience: bool = False,
) -> DataFrame:
    """Estimate the effect of each event type on each series under three regularization penalties.

    With `use_audience`, daily active users are an additional regressor for `actions`. Each model's
    coefficients and penalty strength are written to `regression_coefficients`.
    """
    daily_series = series.unpivot_to_series(
        _load_with_events(spark, source, first_day, run_date, dimension)
    )
    candidates = [
        models.DLT.with_events(penalty, uses_audience)
        for penalty in models.PENALTIES
        for uses_audience in (False, use_audience)
    ]
    model_filter = f"uses_audience = ({use_audience} AND metric = 'actions')"
    training_windows = windows.holdout_windows(daily_series, held_out=0)
    fits = materialize(
        models.fit_models(training_windows, candidates, only=model_filter)
    )
    coefficients = fits.select(
        *SERIES_KEYS, "penalty", "fit.parameters.penalty_strength", "fit.coefficients"
    )
    TableStore(spark, target).replace("regression_coefficients", coefficients)
    return evaluation.explode_predictions(fits, with_training=True).selectExpr(
        *SERIES_KEYS,
        "penalty",
        "date",
        "actual",
        "prediction AS fitted",
        "event_effect",
    )


def forecast_ktr(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Forecast each series with a time-varying level and time-varying event effects.

    The result includes the fitted components for past days; future days are flagged `is_forecast`.
    """
    daily_series = series.unpivot_to_series(
        _load_with_events(spark, source, first_day, run_date, dimension)
    )
    fits = models.fit_models(
        windows.future_windows(daily_series, horizon), [models.KTR_EVENTS]
    )
    predictions = evaluation.explode_predictions(fits, with_training=True)
    decomposed = predictions.selectExpr("*", "prediction - event_effect AS level")
    return evaluation.clip_negative_predictions(decomposed).selectExpr(
        *SERIES_KEYS,
        "date",
        "held_out AS is_forecast",
        "actual",
        "level",
        "event_effect",
        *_INTERVAL,
    )


def forecast_backtest(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Backtest the damped trend model over expanding and rolling windows, refitting on each fold."""
    daily_series = series.unpivot_to_series(
        _load(spark, source, first_day, run_date, dimension)
    )
    return evaluation.backtest(daily_series, [models.DLT]).select(
        *SERIES_KEYS,
        "window_type",
        "date",
        "fold",
        "train_start",
        "train_end",
        "actual",
        "prediction",
    )


def tune_damping(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Grid-search each series' trend damping factor from 0.1 to 0.9, scored by backtest error."""
    daily_series = series.unpivot_to_series(
        _load(spark, source, first_day, run_date, dimension)
    )
    return evaluation.tune_damping(daily_series)


def model_leaderboard(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    first_day: date = LAUNCH_DATE,
    dimension: str = "country",
) -> DataFrame:
    """Rank the standard models per series, with hyperparameters, BIC and errors from both backtests."""
    daily_load = materialize(
        _load_with_events(spark, source, first_day, run_date, dimension)
    )
    return evaluation.model_leaderboard(
        series.unpivot_to_series(daily_load), models.STANDARD_MODELS
    )


def _load(
    spark: SparkSession, source: str, first_day: date, run_date: date, dimension: str
) -> DataFrame:
    period = Period(first_day, run_date - DAY)
    return series.daily_load(*logs.read_logs(spark, source, period), period, dimension)


def _load_with_events(
    spark: SparkSession, source: str, first_day: date, run_date: date, dimension: str
) -> DataFrame:
    daily_load = _load(spark, source, first_day, run_date, dimension)
    special_days = logs.read_special_days(spark, source)
    return series.with_events(
        daily_load, special_days, Period(first_day, run_date - DAY)
    )


def _parameter_columns(*names: str) -> list[str]:
    return [f"parameters.{name}" for name in names]
