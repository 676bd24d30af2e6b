"""Tests for forecasting models: parameter consistency, known-series recovery and data leakage."""

from datetime import date

import numpy as np
import pytest

from pulsemill.functions.dates import DAY
from pulsemill.operators.forecasting import evaluation, least_squares, models, windows
from pulsemill.operators.forecasting.models import Model
from pulsemill.plans import forecasts, forecasts_sql
from tests.comparing import assert_same_rows, index_by_key, run_sql

SERIES = ["metric", "segment"]
START = date(2025, 1, 1)


@pytest.fixture(scope="module")
def history(source):
    return values_by_series(source, forecasts_sql.COUNTRY_SERIES)


def values_by_series(source, query):
    daily_pdf = run_sql(source, query).to_pandas().sort_values("date")
    return {key: rows.value.to_numpy(float) for key, rows in daily_pdf.groupby(SERIES)}


def group_by_series(df, *extra_keys):
    return df.toPandas().sort_values("date").groupby([*SERIES, *extra_keys])


def make_series_table(spark, values_by_segment, event_days=()):
    rows = [
        (
            "actions",
            segment,
            START + day * DAY,
            int(value),
            ["sale"] * (day in event_days),
            day % 3,
        )
        for segment, values in values_by_segment.items()
        for day, value in enumerate(values)
    ]
    day_schema = "date date, value long, events array<string>, audience long"
    return spark.createDataFrame(rows, f"metric string, segment string, {day_schema}")


def exponential_smoothing(values, alpha):
    level, sse = values[0], 0.0
    for value in values[1:]:
        sse += (value - level) ** 2
        level = alpha * value + (1 - alpha) * level
    return sse, level


def min_smoothing_sse(values):
    return min(exponential_smoothing(values, tenths / 10)[0] for tenths in range(1, 10))


def linear_fit_sse(values, x):
    return ((values - np.polyval(np.polyfit(x, values, 1), x)) ** 2).sum()


def smape(actual, predicted):
    scale = abs(actual) + abs(predicted)
    return np.mean(2 * abs(actual - predicted) / np.where(scale == 0, 1, scale))


def naive_forecast_smape(values):
    return smape(values[28:], np.repeat(values[27:-1:7], 7))


def test_ets_forecast_matches_fitted_alpha(spark, source):
    history = values_by_series(source, forecasts_sql.CITY_SERIES)
    results = group_by_series(forecasts.forecast_ets(spark, source))
    assert len(results) == len(history)
    for key, rows in results:
        sse, level = exponential_smoothing(history[key], rows.alpha.iloc[0])
        assert list(rows.date) == [date(2025, 9, day) for day in range(9, 16)]
        assert set(rows.last_actual) == {history[key][-1]}
        assert [*rows.sse, *rows.prediction] == pytest.approx([sse] * 7 + [level] * 7)
        assert sse <= min_smoothing_sse(history[key]) * (1 + 1e-9)


def test_lgt_forecast_matches_fitted_parameters(spark, source, history):
    results = group_by_series(forecasts.forecast_lgt(spark, source))
    assert {key for key, _ in results} == {
        key for key in history if history[key].min() > 0
    }
    for key, rows in results:
        fit = rows.iloc[0]
        values = history[key]
        expected = []
        level, slope = values[0], 0.0
        for value in [*values[1:], *[None] * 7]:
            global_trend = fit.global_weight * level**fit.global_power
            expected.append(level + fit.local_weight * slope + global_trend)
            step = fit.alpha * ((expected[-1] if value is None else value) - level)
            level = level + step
            slope = fit.beta * step + (1 - fit.beta) * slope
        assert list(rows.prediction) == pytest.approx(expected[-7:])
        assert fit.sse == pytest.approx(((values[1:] - expected[:-7]) ** 2).sum())
        assert fit.sse <= min_smoothing_sse(values)
        assert (
            fit[["alpha", "beta", "local_weight", "global_power"]].between(0, 1).all()
        )


def test_dlt_forecast_matches_fitted_parameters(spark, source, history):
    results = group_by_series(forecasts.forecast_dlt_holdout(spark, source), "trend")
    assert len(results) == 2 * len(history)
    for (*key, trend), rows in results:
        fit = rows.iloc[0]
        values = history[tuple(key)]
        expected = []
        x = np.arange(1.0, 71) if trend == "linear" else np.log(np.arange(1, 71))
        level = slope = 0.0
        for day, value in enumerate(values):
            expected.append(fit.intercept + fit.slope * x[day] + level + 0.8 * slope)
            error = value - expected[-1] if day < 63 else 0
            level += 0.8 * slope + fit.alpha * error
            slope = 0.8 * slope + fit.alpha * fit.beta * error
        assert list(rows.held_out) == [False] * 63 + [True] * 7
        assert list(rows.actual) == list(values)
        assert list(rows.prediction) == pytest.approx(expected, abs=1e-8)
        assert (rows.lower_bound <= rows.prediction).all()
        assert (rows.prediction <= rows.upper_bound).all()
        assert ((values - expected)[:63] ** 2).sum() <= linear_fit_sse(
            values[:63], x[:63]
        ) + 1e-6


def test_event_effects_apply_only_on_event_days_and_improve_fit(
    spark, source, history, target
):
    query = """SELECT day::DATE AS date, string_agg(kind ORDER BY kind) AS kinds
        FROM special_days, generate_series(start_date, end_date, INTERVAL 1 DAY) AS days(day)
        GROUP BY ALL"""
    kinds = {
        day: row["kinds"]
        for day, row in index_by_key(run_sql(source, query), "date").items()
    }
    results = group_by_series(
        forecasts.forecast_with_regressors(spark, source, target), "penalty"
    )
    assert len(results) == 3 * len(history)
    for (metric, segment, _), rows in results:
        values = history[metric, segment]
        event_kinds = rows.date.map(kinds)
        assert (rows.event_effect[event_kinds.isna()] == 0).all()
        assert (rows.event_effect.groupby(event_kinds).nunique() == 1).all()
        sse = ((values - rows.fitted) ** 2).sum()
        assert sse <= linear_fit_sse(values, np.arange(70)) + 1e-6
        if segment == "all":
            assert sse <= 1.01 * ((values - rows.fitted + rows.event_effect) ** 2).sum()
    stored = spark.read.parquet(f"{target}/regression_coefficients").collect()
    assert len(stored) == len(results)
    assert all(
        "is_flashmob" in row.coefficients and row.penalty_strength >= 0
        for row in stored
    )


def test_audience_regressor_applies_only_to_actions(spark, sample, target):
    forecasts.forecast_with_regressors(spark, sample, target, use_audience=True)
    for row in spark.read.parquet(f"{target}/regression_coefficients").collect():
        assert ("audience" in row.coefficients) == (row.metric == "actions")
        assert row.segment != "all" or row.coefficients.get("audience", 1) > 0


def test_backtest_folds_and_accuracy(spark, source, history):
    results = group_by_series(forecasts.forecast_backtest(spark, source), "window_type")
    assert len(results) == 2 * len(history)
    ends = [date(2025, 7, 28) + 7 * (day // 7) * DAY for day in range(42)]
    for (metric, segment, window_type), rows in results:
        values = history[metric, segment]
        starts = [
            end - 27 * DAY if window_type == "rolling" else date(2025, 7, 1)
            for end in ends
        ]
        assert list(rows.fold) == list(np.repeat(range(1, 7), 7))
        assert (list(rows.train_start), list(rows.train_end)) == (starts, ends)
        assert list(rows.actual) == list(values[28:])
        if segment == "all":
            assert (
                smape(rows.actual, rows.prediction)
                <= 1.5 * naive_forecast_smape(values) + 0.05
            )


def test_tune_damping_selects_lowest_smape(spark, source, history):
    backtests = group_by_series(
        forecasts.forecast_backtest(spark, source), "window_type"
    )
    for key, rows in forecasts.tune_damping(spark, source).toPandas().groupby(SERIES):
        rows = rows.set_index("damping_tenths").sort_index()
        expanding = backtests.get_group((*key, "expanding"))
        assert list(rows.index) == list(range(1, 10))
        assert list(rows.index[rows.is_best]) == [rows.smape.idxmin()]
        assert rows.smape[8] == pytest.approx(
            smape(expanding.actual, expanding.prediction)
        )
        assert list(rows.baseline_smape) == pytest.approx(
            [naive_forecast_smape(history[key])] * 9
        )


def test_forecast_uses_top_ranked_model(spark, source, history, target):
    results = group_by_series(forecasts.load_forecast(spark, source, target))
    leaderboards = (
        spark.read.parquet(f"{target}/leaderboard").toPandas().sort_values("rank")
    )
    assert len(results) == len(history)
    for key, leaderboard in leaderboards.groupby(SERIES):
        rows = results.get_group(key)
        values = history[key]
        best = leaderboard.iloc[0]
        assert leaderboard.rolling_smape.is_monotonic_increasing
        assert leaderboard.damping.nunique() == 9
        assert ("lgt" in set(leaderboard.family)) == (values.min() > 0)
        assert leaderboard.uses_audience.any() == (key[0] == "actions")
        assert best.rolling_smape <= naive_forecast_smape(values) + 1e-12
        assert (set(rows.model), set(rows.backtest_smape)) == (
            {best.model},
            {best.rolling_smape},
        )
        assert list(rows.last_actual) == [values[-1]] * 7
        assert rows.prediction.between(rows.lower_bound, rows.upper_bound).all()
        if key[1] == "all":
            assert rows.prediction.between(
                values[-28:].min() / 2, 1.5 * values[-28:].max()
            ).all()


def test_leaderboard_ets_scores_match_reference_implementation(spark, source, history):
    def fit_ets(values):
        return min(
            (exponential_smoothing(values, step / 20) for step in range(1, 20)),
            key=lambda fit: fit[0],
        )

    leaderboard = forecasts.model_leaderboard(spark, source).toPandas()
    for key, rows in leaderboard.groupby(SERIES):
        assert sorted(rows["rank"]) == list(range(1, len(rows) + 1))
        if key[1] != "all":
            continue
        values, row = history[key], rows.set_index("model").loc["ets"]
        assert row.bic == pytest.approx(
            70 * np.log(fit_ets(values)[0] / 70) + np.log(70)
        )
        for window_type, length in (("expanding", 70), ("rolling", 28)):
            levels = [fit_ets(values[:end][-length:])[1] for end in range(28, 70, 7)]
            predicted = np.repeat(levels, 7)
            actual = values[28:]
            assert row[f"{window_type}_smape"] == pytest.approx(
                smape(actual, predicted)
            )
            assert row[f"{window_type}_mae"] == pytest.approx(
                abs(actual - predicted).mean()
            )


def test_models_recover_constant_and_linear_series(spark):
    series_df = make_series_table(
        spark, {"flat": [40] * 35, "line": 100 + 3 * np.arange(35)}
    )
    predictions_df = evaluation.forecast_future(series_df, models.STANDARD_MODELS)
    results = group_by_series(predictions_df, "model")
    assert len(results) == 2 * len(models.STANDARD_MODELS)
    for (_, segment, model), rows in results:
        if segment == "flat":
            assert list(rows.prediction) == pytest.approx([40] * 7), model
        elif model.startswith(("dlt_linear", "lgt")):
            assert list(rows.prediction) == pytest.approx(
                100 + 3 * np.arange(35, 42)
            ), model


def test_holdout_values_do_not_leak_into_predictions(spark):
    values = np.random.default_rng(2).poisson(50, 42)
    perturbed = np.concatenate([values[:35], values[35:] * 9])

    def predict_holdout(series):
        windows_df = windows.holdout_windows(
            make_series_table(spark, {"all": series}, event_days=[5, 38])
        )
        predictions_df = evaluation.explode_predictions(
            models.fit_models(windows_df, models.STANDARD_MODELS)
        )
        return predictions_df.select(
            "model", "date", "prediction", "lower_bound", "upper_bound"
        )

    assert_same_rows(predict_holdout(perturbed), predict_holdout(values))


def test_folds_align_to_series_end_and_skip_short_series(spark):
    series_df = make_series_table(spark, {"long": range(45), "short": range(34)})
    folds_df = windows.backtest_windows(series_df, windows.Backtest()).selectExpr(
        "segment",
        "window_type",
        "fold",
        "train[0].value",
        "size(train)",
        "ahead[6].value",
    )
    assert {tuple(row) for row in folds_df.collect()} == {
        ("long", "expanding", 1, 0, 31, 37),
        ("long", "expanding", 2, 0, 38, 44),
        ("long", "rolling", 1, 3, 28, 37),
        ("long", "rolling", 2, 10, 28, 44),
    }


def test_prediction_interval_coverage_is_near_90_percent(spark):
    rng = np.random.default_rng(6)
    noisy_series = {
        str(n): 1_000 + rng.normal(0, 8, 70).cumsum() + rng.normal(0, 20, 70)
        for n in range(150)
    }
    windows_df = windows.holdout_windows(make_series_table(spark, noisy_series))
    fits_df = models.fit_models(
        windows_df, [models.ETS, models.LGT, models.DLT, Model("ktr")]
    )
    rows = evaluation.explode_predictions(fits_df).toPandas()
    coverage = (
        rows.actual.between(rows.lower_bound, rows.upper_bound)
        .groupby(rows.model)
        .mean()
    )
    assert coverage.between(0.8, 0.97).all(), coverage


@pytest.mark.parametrize("penalty", models.PENALTIES)
def test_dlt_recovers_known_event_effect(penalty):
    flags = np.zeros((70, 2))
    flags[[10, 11, 12, 40, 41, 55], 0], flags[[20, 30], 1] = 1, 1
    noise = np.random.default_rng(8).normal(0, 3, 70) * (1 - flags[:, 1])
    values = 200 + 2 * np.arange(70) + 90 * flags[:, 0] + noise
    fit = least_squares.fit_dlt(values, flags, "linear", 0.8, penalty)
    assert fit.coefficients == pytest.approx([90, 0], abs=5)
    assert (fit.coefficients[1] == 0) == (penalty == "lasso")


@pytest.mark.parametrize("days", [2, 3, 9, 70, 400])
def test_fits_are_finite_for_extreme_series_and_degenerate_regressors(days):
    rng = np.random.default_rng(days)
    all_ones = np.ones(days + 7)
    first_day = np.arange(days + 7) == 0
    flags = np.column_stack([all_ones, all_ones, first_day, 0 * all_ones])
    sharp_drop = np.append(np.full(days - 1, 1e12), 1)
    for values in (
        np.ones(days),
        sharp_drop,
        sharp_drop[::-1],
        np.ceil(rng.lognormal(0, 6, days)),
    ):
        fits = [
            least_squares.fit_lgt(values, flags),
            least_squares.fit_lgt(values, flags[:, :0]),
            least_squares.fit_ktr(values, flags),
            *(
                least_squares.fit_dlt(values, flags, "linear", 1, p)
                for p in models.PENALTIES
            ),
        ]
        assert all(
            np.isfinite(fit.path).all() and (fit.spread >= 1).all() for fit in fits
        )


def test_ktr_tracks_time_varying_level_and_effect():
    days = np.arange(91)
    flags = (days % 4 == 0).astype(float)[:, None]
    level = 300 + 60 * np.tanh((days - 40) / 8)
    effect = np.minimum(days, 70)
    values = (level + effect * flags[:, 0] + np.random.default_rng(9).normal(0, 2, 91))[
        :84
    ]
    fit = least_squares.fit_ktr(values, flags)
    assert fit.effects[[8, 40, 76], 0] == pytest.approx([8, 40, 70], abs=8)
    assert fit.path[84:] == pytest.approx((level + effect * flags[:, 0])[84:], abs=8)


def test_ktr_forecast_extends_each_series(spark, source, history):
    for key, rows in group_by_series(forecasts.forecast_ktr(spark, source)):
        forecast_rows = rows[rows.is_forecast]
        values = history[key]
        assert list(rows.actual[~rows.is_forecast]) == list(values)
        assert len(forecast_rows) == 7 and (forecast_rows.event_effect == 0).all()
        assert forecast_rows.prediction.between(0, 1.5 * values.max()).all()


def test_forecast_error_metrics(spark):
    rows = [("a", 100, 110.0, 50.0), ("a", 200, 180.0, 50.0)]
    predictions_df = spark.createDataFrame(
        rows, ["key", "actual", "prediction", "naive_mse"]
    )
    errors = index_by_key(evaluation.forecast_errors(predictions_df, ["key"]), "key")[
        "a"
    ]
    expected = {"mae": 15, "mse": 250, "mape": 0.1, "smape": 0.1002506, "rmsse": 5**0.5}
    assert {name: errors[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    "settings",
    [
        ("arima",),
        ("dlt", "cubic", 0.8),
        ("dlt", "linear", 1.5),
        ("dlt", "linear", 0.8, True),
    ],
)
def test_model_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Model(*settings)
