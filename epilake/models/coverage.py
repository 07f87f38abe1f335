"""Logistic curve fits of full vaccination coverage: ``ceiling_pct / (1 + exp(-pace * (day - midpoint_day)))``."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.analysis.series import full_vaccination_reports
from epilake.session import register_modules_by_value

register_modules_by_value(__name__)

REFERENCE_DATE = date(2021, 1, 1)

# Curve parameters and their bounds.
PARAMETERS = ("ceiling_pct", "pace", "midpoint_day")
LOWER_BOUNDS = np.array([0.0, 0.0, -1000.0])
UPPER_BOUNDS = np.array([200.0, 1.0, 2000.0])

_GROWTH_RATE_GRID = np.geomspace(0.001, 1, 13)
_MIDPOINT_GRID = np.arange(-1000.0, 2001.0, 8.0)
_CURVE_BATCH_SIZE = 256
_REFINING_STEPS = 30


def fit_coverage_curves(
    vaccination: DataFrame, countries: DataFrame, min_points: int = 10
) -> DataFrame:
    """Fit a logistic curve per ISO code with at least ``min_points`` reports and return its parameters and RMSE.

    Spark aggregates each code to at most one point per plausible day, then each task fits many curves in batches.
    """
    point = F.struct(
        F.datediff("date", F.lit(REFERENCE_DATE)).alias("day"),
        F.col("people_fully_vaccinated").alias("people"),
    )
    series = (
        full_vaccination_reports(vaccination)
        .groupBy("iso_code")
        .agg(F.collect_list(point).alias("points"))
    )
    eligible = series.filter(F.size("points") >= min_points).join(
        countries.filter("population > 0"), "iso_code"
    )
    schema = "iso_code string, n_points long, ceiling_pct double, pace double, midpoint_day double, rmse double"
    return eligible.select(
        "iso_code", "population", "points.day", "points.people"
    ).mapInArrow(_fit_batches, schema)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CURVE_BATCH_SIZE):
            yield _fit(batch.slice(start, _CURVE_BATCH_SIZE))


def _fit(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Align all series on a shared day axis, with weight 0 for missing reports, and run a vectorized fit."""
    days, col_idx = np.unique(batch["day"].flatten().to_numpy(), return_inverse=True)
    n_points = batch["day"].value_lengths().to_numpy().astype(np.int64)
    row_idx = np.repeat(np.arange(len(batch)), n_points)
    coverage, mask = np.zeros((2, len(batch), len(days)))
    coverage[row_idx, col_idx] = (
        batch["people"].flatten().to_numpy()
        * 100.0
        / batch["population"].to_numpy()[row_idx]
    )
    mask[row_idx, col_idx] = 1

    params, squared_error = _refine(
        _grid_search(days, coverage, mask), days, coverage, mask
    )
    arrays = [batch["iso_code"], n_points, *params.T, np.sqrt(squared_error / n_points)]
    return pa.record_batch(arrays, names=["iso_code", "n_points", *PARAMETERS, "rmse"])


def _logistic_curve(
    growth_rate: np.ndarray, midpoint: np.ndarray, days: np.ndarray
) -> np.ndarray:
    return 1 / (
        1 + np.exp(np.minimum(-growth_rate[:, None] * (days - midpoint[:, None]), 100))
    )


def _best_ceiling(dot_product: np.ndarray, squared_norm: np.ndarray) -> np.ndarray:
    return np.clip(dot_product / squared_norm, LOWER_BOUNDS[0], UPPER_BOUNDS[0])


def _grid_search(
    days: np.ndarray, coverage: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Grid-search growth rates and midpoints, solving for the optimal ceiling of each pair in closed form."""
    growth_rates, midpoints = (
        axis.ravel() for axis in np.meshgrid(_GROWTH_RATE_GRID, _MIDPOINT_GRID)
    )
    sigmoids = _logistic_curve(growth_rates, midpoints, days)
    dot_product = coverage @ sigmoids.T
    squared_norm = mask @ np.square(sigmoids).T
    ceilings = _best_ceiling(dot_product, squared_norm)
    best_idx = np.argmin(ceilings * (ceilings * squared_norm - 2 * dot_product), axis=1)
    return np.column_stack(
        [
            ceilings[np.arange(len(best_idx)), best_idx],
            growth_rates[best_idx],
            midpoints[best_idx],
        ]
    )


def _refine(
    params: np.ndarray, days: np.ndarray, coverage: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the parameters with bounded Levenberg-Marquardt, re-solving for the optimal ceiling after each step.

    A step is accepted only for curves whose squared error decreases. Returns the parameters and squared errors.
    """
    trial = params
    error = np.full(len(params), np.inf)
    damping = np.full(len(params), 1e-3)
    sigmoid = np.zeros_like(coverage)
    for _ in range(_REFINING_STEPS):
        trial_sigmoid = _logistic_curve(trial[:, 1], trial[:, 2], days) * mask
        trial[:, 0] = _best_ceiling(
            (trial_sigmoid * coverage).sum(axis=1), np.square(trial_sigmoid).sum(axis=1)
        )
        trial_error = np.square(coverage - trial[:, :1] * trial_sigmoid).sum(axis=1)
        improved = trial_error < error
        params[improved], sigmoid[improved], error[improved] = (
            trial[improved],
            trial_sigmoid[improved],
            trial_error[improved],
        )
        damping = np.clip(np.where(improved, damping / 5, damping * 4), 1e-9, 1e9)
        trial = np.clip(
            params + _step(params, sigmoid, days, coverage, damping),
            LOWER_BOUNDS,
            UPPER_BOUNDS,
        )
    return params, error


def _step(
    params: np.ndarray,
    sigmoid: np.ndarray,
    days: np.ndarray,
    coverage: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Compute a damped Gauss-Newton step, holding parameters with an active bound constraint fixed."""
    ceiling, growth_rate, midpoint = np.hsplit(params, 3)
    derivative = ceiling * sigmoid * (1 - sigmoid)
    jacobian = np.stack(
        [sigmoid, derivative * (days - midpoint), -derivative * growth_rate], axis=1
    )
    neg_gradient = (jacobian @ (coverage - ceiling * sigmoid)[:, :, None])[:, :, 0]
    is_free = np.where(neg_gradient < 0, params > LOWER_BOUNDS, params < UPPER_BOUNDS)
    hessian = (
        jacobian
        @ jacobian.transpose(0, 2, 1)
        * is_free[:, :, None]
        * is_free[:, None, :]
    )
    damped_hessian = hessian + np.eye(3) * (hessian * damping[:, None, None] + 1e-12)
    return np.linalg.solve(damped_hessian, (neg_gradient * is_free)[:, :, None])[
        :, :, 0
    ]
