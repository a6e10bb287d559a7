"""Forecast a single daily time series with an ensemble of simple models, weighted by backtest error."""

from typing import NamedTuple

import numpy as np

HALF_LIFE_DAYS = 120
BACKTEST_WEEKS = 12

# Exponent for inverse-error weighting: a forecast with 10% more error gets about a seventh of the weight.
BLEND_SHARPNESS = 20
ERROR_TOLERANCE = 3

# Poisson noise alone gives counts a variance equal to their mean, so the MSE is floored at this fraction of the mean.
MIN_ERROR_RATIO = 0.25

# A change point must reduce the squared error by more than this multiple of the daily residual variance.
CHANGE_POINT_THRESHOLD = 25


class _ForecastFit(NamedTuple):
    values: np.ndarray
    misfit: float
    has_one_level: bool


def blended_forecast(history: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Forecast ``history`` to the end of ``baseline``, the expected marketplace demand starting on the same day."""
    history_days = len(history)
    horizon = len(baseline) - len(history)
    forecasts = _candidate_forecasts(history, baseline)
    errors = np.full(len(forecasts), 1e-9)
    for weeks_ago, origin in zip(range(BACKTEST_WEEKS), range(history_days - 7, 0, -7)):
        actual = history[origin : origin + horizon]
        predicted = _candidate_forecasts(
            history[:origin], baseline[: origin + len(actual)]
        )[:, origin:]
        mse = (
            np.maximum(
                ((predicted - actual) ** 2).mean(axis=1),
                MIN_ERROR_RATIO * actual.mean(),
            )
            + 1e-9
        )
        # Use relative errors so a week that every candidate missed doesn't dominate the weeks that distinguish them.
        errors += 0.85**weeks_ago * mse / mse.mean()

    # No backtest trains on the last week, so penalise candidates that fit that week poorly.
    # The first two are built from that week alone, so they are excluded from the reference error.
    last_week_mse = ((forecasts[:, :history_days] - history)[:, -7:] ** 2).mean(
        axis=1
    ) + 1e-9
    errors *= np.maximum(last_week_mse / last_week_mse[2:].min() / ERROR_TOLERANCE, 1)
    weights = (errors.min() / errors) ** BLEND_SHARPNESS
    return np.maximum(weights @ forecasts[:, history_days:] / weights.sum(), 0)


def _candidate_forecasts(history: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return each candidate model's values over both the history and the forecast horizon.

    The candidates are seasonal naive, the last week's mean, and flat and market baseline curves, each fitted without
    and with the series' own weekly seasonality.

    A level shift biases the market trend, which would extrapolate the shift into every future week. The trend is
    therefore kept only if it fits better and explains the history without a change point.
    """
    history_days = len(history)
    days = np.arange(len(baseline))
    weights = 0.5 ** (days[:history_days][::-1] / HALF_LIFE_DAYS)

    def fit_curve(curve: np.ndarray, fit_seasonality: bool) -> _ForecastFit:
        seasonal_curve = curve
        levels = np.ones(history_days)
        for _ in range(3 if fit_seasonality else 1):
            if fit_seasonality:
                expected = levels * curve[:history_days]
                sums = (
                    np.bincount(days[:history_days] % 7, weights * expected * values, 7)
                    for values in (history, expected)
                )
                seasonal_curve = curve * _safe_divide(*sums)[days % 7]
            levels = _fit_levels(history, seasonal_curve[:history_days], weights)
        values = seasonal_curve * levels[np.minimum(days, history_days - 1)]
        return _ForecastFit(
            values,
            weights @ (values[:history_days] - history) ** 2,
            levels[0] == levels[-1],
        )

    detrended = _safe_divide(baseline, np.polyval(np.polyfit(days, baseline, 1), days))
    candidates = [
        history[-7:][(days - history_days) % min(history_days, 7)],
        np.full(len(days), history[-7:].mean()),
    ]
    for fit_seasonality in (False, history_days >= 7):
        flat_fit, detrended_fit, trend_fit = (
            fit_curve(curve, fit_seasonality)
            for curve in (np.ones(len(days)), detrended, baseline)
        )
        use_trend = trend_fit.has_one_level and trend_fit.misfit < detrended_fit.misfit
        candidates += [
            flat_fit.values,
            (trend_fit if use_trend else detrended_fit).values,
        ]
    return np.array(candidates)


def _fit_levels(
    history: np.ndarray, curve: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each day's scale factor from a weighted least squares fit of ``curve`` to ``history``.

    Fits a single level, or two if there is a significant change point.
    """
    sum_xy = np.cumsum(weights * curve * history)
    sum_xx = np.cumsum(weights * curve**2)
    level_before = _safe_divide(sum_xy, sum_xx)
    level_after = _safe_divide(sum_xy[-1] - sum_xy, sum_xx[-1] - sum_xx)
    gains = (
        (level_after - level_before) ** 2
        * sum_xx
        * (sum_xx[-1] - sum_xx)
        / max(sum_xx[-1], 1e-9)
    )
    change_point = gains.argmax()
    levels = np.where(
        np.arange(len(history)) <= change_point,
        level_before[change_point],
        level_after[change_point],
    )
    variance = np.average((history - levels * curve) ** 2, weights=weights)
    is_sustained = change_point < len(history) - 3
    return (
        levels
        if is_sustained and gains[change_point] > CHANGE_POINT_THRESHOLD * variance
        else np.full_like(levels, level_before[-1])
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.ones(len(numerator)), where=denominator > 1e-12
    )
