"""Forecasting model definitions and functions to fit them to windows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from pulsemill.operators.combine import union_all
from pulsemill.operators.forecasting.least_squares import fit_dlt, fit_ktr, fit_lgt
from pulsemill.runtime import register_pickle_by_value, repartition_across_cores

register_pickle_by_value(__name__)

PENALTIES = ("fixed_ridge", "auto_ridge", "lasso")
SETTING_COLUMNS = (
    "model",
    "family",
    "trend",
    "damping",
    "uses_events",
    "uses_audience",
    "penalty",
)

_SQL_FAMILIES = ("last_value", "ets")
_NUMPY_FAMILIES = ("lgt", "dlt", "ktr")

_IS_MODEL_APPLICABLE = """size(train) >= 2
    AND (family <> 'lgt' OR array_min(train.value) > 0)
    AND (NOT uses_audience OR train[0].audience IS NOT NULL)"""

_FIT_SCHEMA = """struct<
    path: array<double>,
    event_effect: array<double>,
    spread: array<double>,
    complexity: double,
    parameters: map<string, double>,
    coefficients: map<string, double>
>"""


@dataclass(frozen=True)
class Model:
    """A model family and its settings. No family models seasonality.

    last_value: a naive baseline that repeats the last training value.
    ets: simple exponential smoothing.
    lgt: local and global trend, for strictly positive series.
    dlt: a local trend with `damping` around a 'linear' or 'loglinear' global `trend`.
    ktr: kernel regression with a time-varying level and coefficients.

    The last three support regressors for each event kind and for the `audience`; `penalty`
    selects how a dlt model regularizes them. The audience is unknown over the forecast horizon,
    so its last value is forward-filled.
    """

    family: str
    trend: str | None = None
    damping: float | None = None
    uses_events: bool = False
    uses_audience: bool = False
    penalty: str | None = None

    def __post_init__(self) -> None:
        if self.family not in _SQL_FAMILIES + _NUMPY_FAMILIES:
            raise ValueError(f"there is no model family {self.family!r}")
        if self.family != "dlt":
            return
        if (
            self.trend not in ("linear", "loglinear")
            or not 0 < (self.damping or 0) <= 1
        ):
            raise ValueError(
                f"{self} needs a linear or loglinear trend and a damping in (0, 1]"
            )
        if (self.uses_events or self.uses_audience) != (self.penalty in PENALTIES):
            raise ValueError(
                f"{self} needs one of {PENALTIES} if and only if it has regressors"
            )

    @property
    def name(self) -> str:
        """The model name, built from its settings, such as 'dlt_linear_0.8_events_lasso'."""
        regressors = ["events"] * self.uses_events + ["audience"] * self.uses_audience
        parts = [self.family, self.trend, self.damping, *regressors, self.penalty]
        return "_".join(str(part) for part in parts if part)

    def with_events(
        self, penalty: str = "fixed_ridge", audience: bool = False
    ) -> "Model":
        """Return a copy of this dlt model with event and, optionally, audience regressors."""
        return replace(self, uses_events=True, uses_audience=audience, penalty=penalty)


LAST_VALUE = Model("last_value")
ETS = Model("ets")
LGT = Model("lgt")
DLT = Model("dlt", "linear", 0.8)
DLT_LOGLINEAR = replace(DLT, trend="loglinear")
KTR_EVENTS = Model("ktr", uses_events=True)

STANDARD_MODELS = (
    LAST_VALUE,
    ETS,
    LGT,
    Model("lgt", uses_events=True),
    DLT,
    DLT_LOGLINEAR,
    *(DLT.with_events(penalty) for penalty in PENALTIES),
    DLT_LOGLINEAR.with_events(),
    DLT.with_events("fixed_ridge", audience=True),
    DLT.with_events("auto_ridge", audience=True),
    Model("ktr"),
    KTR_EVENTS,
)


def damping_grid(model: Model) -> list[Model]:
    """Return a copy of a dlt model for each damping factor from 0.1 to 0.9."""
    return [replace(model, damping=tenths / 10) for tenths in range(1, 10)]


def fit_models(
    windows: DataFrame, models: Sequence[Model], only: str = "true"
) -> DataFrame:
    """Return one row per window and applicable model, with `SETTING_COLUMNS` and a `fit` struct.

    `only` is an additional SQL predicate on the window and setting columns. `fit` holds the fitted
    and predicted values (`path`), their `event_effect`, the forecast standard errors (`spread`) and
    the learned parameters. Actual values from the forecast horizon never leak into the fit.
    """
    windows = repartition_across_cores(windows)
    fits = []
    if sql_models := [model for model in models if model.family in _SQL_FAMILIES]:
        fits.append(_fit_sql_models(_explode_models(windows, sql_models).where(only)))
    if numpy_models := [model for model in models if model.family in _NUMPY_FAMILIES]:
        fits.append(
            _fit_numpy_models(
                _explode_models(_with_event_flags(windows), numpy_models).where(only)
            )
        )
    return union_all(fits)


def _explode_models(windows: DataFrame, models: Sequence[Model]) -> DataFrame:
    structs_sql = ", ".join(map(_settings_struct_sql, dict.fromkeys(models)))
    settings_expr = f"inline(array({structs_sql})) AS ({', '.join(SETTING_COLUMNS)})"
    return windows.selectExpr("*", settings_expr).where(_IS_MODEL_APPLICABLE)


def _settings_struct_sql(model: Model) -> str:
    def to_literal(value: str | None) -> str:
        return "string(NULL)" if value is None else f"'{value}'"

    return (
        f"struct({to_literal(model.name)}, {to_literal(model.family)}, {to_literal(model.trend)}, "
        f"double({model.damping or 'NULL'}), {model.uses_events}, {model.uses_audience}, "
        f"{to_literal(model.penalty)})"
    )


def _fit_sql_models(tasks: DataFrame) -> DataFrame:
    """Fit exponential smoothing in SQL, selecting the alpha with the lowest one-step-ahead SSE.

    The last-value baseline is the same model with alpha fixed at 1.
    """
    alpha_grid = (
        "if(family = 'ets', transform(sequence(1, 19), k -> k / 20), array(1d))"
    )
    best_alpha = f"""array_min(transform({alpha_grid}, alpha -> aggregate(
        train.value,
        named_struct('sse', 0d, 'level', double(train[0].value)),
        (s, y) -> named_struct(
            'sse', s.sse + (y - s.level) * (y - s.level), 'level', s.level + alpha * (y - s.level)
        ),
        s -> named_struct('sse', s.sse, 'alpha', alpha)
    ))).alpha"""
    level = "element_at(levels, -1)"
    fit_expr = f"""aggregate(
        train.value,
        array(double(train[0].value)),
        (levels, y) -> concat(levels, array({level} + alpha * (y - {level}))),
        levels -> named_struct(
            'path', concat(slice(levels, 1, size(train)), array_repeat({level}, size(ahead))),
            'event_effect', array_repeat(0d, size(train) + size(ahead)),
            'spread', transform(ahead, (day, step) -> sqrt(1 + step * alpha * alpha)),
            'complexity', double(family = 'ets'),
            'parameters', map('alpha', alpha),
            'coefficients', CAST(map() AS map<string, double>)
        )
    )"""
    return (
        tasks.withColumn("alpha", expr(best_alpha))
        .withColumn("fit", expr(fit_expr))
        .drop("alpha")
    )


def _with_event_flags(windows: DataFrame) -> DataFrame:
    """Add the event `kinds` seen in training and their daily `flags`, flattened kind by kind."""
    flags_expr = """flatten(transform(kinds, kind ->
        transform(concat(train.events, ahead.events), events -> array_contains(events, kind))
    ))"""
    kinds_expr = "sort_array(array_distinct(flatten(train.events)))"
    return windows.withColumn("kinds", expr(kinds_expr)).withColumn(
        "flags", expr(flags_expr)
    )


def _fit_numpy_models(tasks: DataFrame) -> DataFrame:
    task_expr = """struct(
        family, trend, damping, penalty,
        train.value AS history,
        size(ahead) AS horizon,
        if(uses_events, kinds, array()) AS kinds,
        if(uses_events, flags, array()) AS flags,
        if(uses_audience, train.audience, NULL) AS audience
    )"""
    # The UDF is deterministic, but is marked otherwise so Spark does not rerun it per reference.
    fit_udf = pandas_udf(_fit_batch, _FIT_SCHEMA).asNondeterministic()
    return tasks.withColumn("fit", fit_udf(expr(task_expr))).drop("kinds", "flags")


def _fit_batch(tasks: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([_fit_task(task) for task in tasks.itertuples()])


def _fit_task(task: tuple) -> dict:
    values = task.history.astype(float)
    horizon = int(task.horizon)
    regressor_names = [f"is_{kind}" for kind in task.kinds]
    regressors = (
        task.flags.astype(float).reshape(len(regressor_names), len(values) + horizon).T
    )
    scales = np.ones(len(regressor_names))
    if task.audience is not None:
        # Standardize the audience so the same penalty works for it and the event flags.
        scale = task.audience.std() or 1.0
        audience = np.pad(
            (task.audience - task.audience.mean()) / scale, (0, horizon), mode="edge"
        )
        regressors = np.column_stack([regressors, audience])
        regressor_names = [*regressor_names, "audience"]
        scales = np.append(scales, scale)

    if task.family == "dlt":
        fit = fit_dlt(values, regressors, task.trend, task.damping, task.penalty)
    elif task.family == "lgt":
        fit = fit_lgt(values, regressors)
    else:
        fit = fit_ktr(values, regressors)
    return {
        "path": fit.path,
        "event_effect": fit.effects[:, : len(task.kinds)].sum(axis=1),
        "spread": fit.spread,
        "complexity": float(fit.complexity),
        "parameters": fit.parameters,
        "coefficients": dict(zip(regressor_names, fit.coefficients / scales)),
    }
