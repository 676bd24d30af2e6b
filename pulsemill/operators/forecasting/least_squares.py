"""The fits that need linear algebra, each for one window inside one task.

`values` holds the training days. `regressors` has a row for each of those and for each day ahead.
Smoothing rates are chosen from a grid, all candidates at once, and everything else is solved for
in closed form, so fits are deterministic.
"""

from typing import NamedTuple

import numpy as np

from pulsemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ALPHA, _BETA = (
    grid.ravel() for grid in np.meshgrid(np.linspace(0, 1, 11), [0, 0.1, 0.3])
)
_GLOBAL_TREND_EXPONENTS = np.array([0, 0.25, 0.5, 0.75, 1])
_RIDGE_STRENGTHS = {
    "fixed_ridge": [0.1],
    "auto_ridge": [0.01, 0.1, 1, 10, 100],
    None: [0.0],
}
_SMOOTHING_PENALTIES = (0.1, 0.3, 1, 3, 10, 30, 100)
_KNOT_SPACING_DAYS = 7


class FitResult(NamedTuple):
    """A fitted window.

    path: the fitted value of each training day, then the prediction for each day ahead.
    effects: each regressor's part of the path, a column per regressor.
    spread: the standard error of each day ahead, in units of the training error.
    complexity: the effective number of learned parameters.
    parameters: what was learned, apart from the regressors' `coefficients`.
    """

    path: np.ndarray
    effects: np.ndarray
    spread: np.ndarray
    complexity: float
    parameters: dict[str, float]
    coefficients: np.ndarray


def fit_dlt(
    values: np.ndarray,
    regressors: np.ndarray,
    trend: str,
    damping: float,
    penalty: str | None,
) -> FitResult:
    """A damped local trend around a linear or log-linear global one, plus regression effects.

    The local recursion is a linear filter. Passing the values and every design column through it
    turns the least one-step error into an ordinary penalized regression.
    """
    n = len(values)
    days = np.arange(1.0, len(regressors) + 1)
    growth = np.log(days) if trend == "loglinear" else days
    design = np.column_stack([np.ones_like(days), growth, regressors])

    columns = np.column_stack([values, design[:n]])
    errors = np.empty((len(_ALPHA), n, columns.shape[1]))
    level, slope = np.zeros((2, len(_ALPHA), columns.shape[1]))
    level_gain = _ALPHA[:, None]
    slope_gain = (_ALPHA * _BETA)[:, None]
    for day, observed in enumerate(columns):
        slope *= damping
        level += slope
        errors[:, day] = error = observed - level
        level += level_gain * error
        slope += slope_gain * error

    best, weights, strength = _fit_penalized_regression(
        errors[..., 1:], errors[..., 0], penalty
    )
    alpha = _ALPHA[best]
    beta = _BETA[best]
    residual = np.append(1, -weights)
    reach = np.cumsum(damping ** days[: len(days) - n])
    ahead = (
        design[n:] @ weights + level[best] @ residual + reach * (slope[best] @ residual)
    )
    return FitResult(
        path=np.append(values - errors[best] @ residual, ahead),
        effects=regressors * weights[2:],
        spread=_forecast_std_errors(alpha * (1 + beta * reach)),
        complexity=4 + np.count_nonzero(weights[2:]),
        parameters={
            "intercept": weights[0],
            "slope": weights[1],
            "alpha": alpha,
            "beta": beta,
            "penalty_strength": strength,
        },
        coefficients=weights[2:],
    )


def _fit_penalized_regression(
    designs: np.ndarray, targets: np.ndarray, penalty: str | None
) -> tuple[int, np.ndarray, float]:
    """The best of several candidate regressions, its weights, and the penalty's strength.

    The first two columns go unpenalized. Several ridge strengths compete by generalized
    cross-validation; the lasso's is half the standard error of the fit without a penalty.
    """
    n, width = designs.shape[1:]
    gram = designs.mT @ designs
    moments = designs.mT @ targets[..., None]
    strengths = np.array(_RIDGE_STRENGTHS.get(penalty, [1e-6]))
    ridges = strengths[:, None, None, None] * np.diag(np.arange(width) >= 2)
    solved = np.linalg.solve(gram + ridges, np.concatenate([moments, gram], axis=-1))
    weights = solved[..., :1]
    used = np.trace(solved[..., 1:], axis1=-2, axis2=-1)

    def squared_errors(candidates: np.ndarray) -> np.ndarray:
        return ((targets - (designs @ candidates)[..., 0]) ** 2).sum(axis=-1)

    if penalty == "lasso":
        strengths = np.sqrt(squared_errors(weights).min(axis=1) / n) / 2
        weights = _fit_lasso(gram, moments, strengths[0])[None]
    errors = squared_errors(weights)
    each = np.arange(len(strengths))
    winners = errors.argmin(axis=1)
    chosen = (errors / np.maximum(n - used, 1) ** 2)[each, winners].argmin()
    return winners[chosen], weights[chosen, winners[chosen], :, 0], strengths[chosen]


def _fit_lasso(gram: np.ndarray, moments: np.ndarray, strength: float) -> np.ndarray:
    """Coordinate descent, after the two unpenalized columns have been solved out."""
    free = np.linalg.solve(
        gram[:, :2, :2], np.concatenate([moments[:, :2], gram[:, :2, 2:]], -1)
    )
    reduced = gram[:, 2:, 2:] - gram[:, 2:, :2] @ free[..., 1:]
    pull = (moments[:, 2:] - gram[:, 2:, :2] @ free[..., :1])[..., 0]
    weights = np.zeros_like(pull)
    for _ in range(200):
        before = weights.copy()
        for j in range(weights.shape[1]):
            own = np.maximum(reduced[:, j, j], 1e-9)
            wanted = (
                pull[:, j] - (reduced[:, j] * weights).sum(axis=1) + own * weights[:, j]
            )
            weights[:, j] = (
                np.sign(wanted) * np.maximum(abs(wanted) - strength, 0) / own
            )
        if (abs(weights - before) <= 1e-6 * abs(before)).all():
            break
    weights = weights[..., None]
    return np.concatenate([free[..., :1] - free[..., 1:] @ weights, weights], axis=1)


def fit_lgt(values: np.ndarray, regressors: np.ndarray) -> FitResult:
    """A smoothed level, plus a share of the local slope, plus growth by a power of the level.

    Regression effects are taken from a damped trend fit and removed first. Given the rates and the
    power, the two weights follow by least squares.
    """
    n = len(values)
    effects = regressors
    coefficients = np.empty(0)
    if regressors.size:
        explained = fit_dlt(values, regressors, "linear", 0.8, "fixed_ridge")
        effects = explained.effects
        coefficients = explained.coefficients
    adjusted = values - effects[:n].sum(axis=1)

    moving = _ALPHA > 0
    alpha, beta = (
        np.tile(rate[moving], len(_GLOBAL_TREND_EXPONENTS)) for rate in (_ALPHA, _BETA)
    )
    power = np.repeat(_GLOBAL_TREND_EXPONENTS, moving.sum())
    level, slope = np.zeros((2, len(regressors) + 1, len(alpha)))
    level[0] = adjusted[0]

    def observe(day: int, value: np.ndarray) -> None:
        step = alpha * (value - level[day])
        level[day + 1], slope[day + 1] = level[day] + step, slope[day] + beta * (
            step - slope[day]
        )

    def regress(target: np.ndarray, column: np.ndarray) -> np.ndarray:
        return (target * column).sum(axis=0) / np.maximum(
            (column * column).sum(axis=0), 1e-12
        )

    for day, value in enumerate(adjusted):
        observe(day, value)
    with np.errstate(invalid="ignore"):
        gap = adjusted[1:, None] - level[1:n]
        local = slope[1:n]
        growth = level[1:n] ** power
        local_weight = regress(gap, local - growth * regress(local, growth)).clip(0, 1)
        global_weight = regress(gap - local_weight * local, growth)
        path = level[:-1].copy()
        path[1:n] += local_weight * local + global_weight * growth
        for day in range(n, len(path)):
            path[day] = (
                level[day]
                + local_weight * slope[day]
                + global_weight * level[day] ** power
            )
            observe(day, path[day])
    # A candidate whose level turns negative under a fractional power has no forecast.
    errors = ((adjusted[:, None] - path[:n]) ** 2).sum(axis=0)
    best = np.where(np.isfinite(path).all(axis=0), errors, np.inf).argmin()
    return FitResult(
        path=path[:, best] + effects.sum(axis=1),
        effects=effects,
        spread=_forecast_std_errors(np.full(len(path) - n, alpha[best])),
        complexity=5 + len(coefficients),
        parameters={
            "alpha": alpha[best],
            "beta": beta[best],
            "local_weight": local_weight[best],
            "global_weight": global_weight[best],
            "global_power": power[best],
        },
        coefficients=coefficients,
    )


def fit_ktr(values: np.ndarray, regressors: np.ndarray) -> FitResult:
    """A level and coefficients that vary over time, as kernel-weighted blends of weekly knots.

    Steps between neighbouring knots are penalized, by as much as generalized cross-validation
    asks for. So beyond the data the knots stay where they were, with growing uncertainty.
    """
    n, days = len(values), np.arange(len(regressors))
    knots = np.arange(
        (n - 1) % _KNOT_SPACING_DAYS - _KNOT_SPACING_DAYS,
        len(days) + _KNOT_SPACING_DAYS,
        _KNOT_SPACING_DAYS,
    )
    kernel = np.exp(-2 * ((days[:, None] - knots) / _KNOT_SPACING_DAYS) ** 2)
    kernel /= kernel.sum(axis=1, keepdims=True)

    inputs = np.column_stack([np.ones(len(days)), regressors])
    design = (inputs[:, :, None] * kernel[:, None, :]).reshape(len(days), -1)
    steps = np.diff(np.eye(len(knots)), axis=0)
    roughness = np.kron(np.eye(inputs.shape[1]), steps.T @ steps)
    ridge = np.diag(np.arange(design.shape[1]) >= len(knots)) * 0.1 / len(knots)
    known = design[:n]
    gram = design[:n].T @ design[:n]

    inverses = np.linalg.inv(
        gram + ridge + np.multiply.outer(_SMOOTHING_PENALTIES, roughness)
    )
    candidates = inverses @ (known.T @ values)
    used = (inverses * gram).sum(axis=(1, 2))
    errors = ((values - candidates @ known.T) ** 2).sum(axis=1)
    best = (errors / np.maximum(n - used, 1) ** 2).argmin()
    varying = kernel @ candidates[best].reshape(-1, len(knots)).T
    return FitResult(
        path=(inputs * varying).sum(axis=1),
        effects=regressors * varying[:, 1:],
        spread=np.sqrt(1 + (design[n:] @ inverses[best] * design[n:]).sum(axis=1)),
        complexity=used[best],
        parameters={"smoothness": _SMOOTHING_PENALTIES[best]},
        coefficients=varying[n - 1, 1:],
    )


def _forecast_std_errors(carry_over: np.ndarray) -> np.ndarray:
    """Standard errors ahead, given how much of an error is carried 1, 2, ... days on."""
    return np.sqrt(np.cumsum(np.append(1, carry_over) ** 2)[:-1])
