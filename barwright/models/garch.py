"""Per-ticker GARCH(1,1) volatility models, with long-run variance fixed at the sample variance.

Tickers are independent, so each is fitted inside the task that already holds its history.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barwright.operators.returns import collect_return_series

MAX_PERSISTENCE = 0.999

# Search the full parameter range at this step size, since the likelihood can have several local
# maxima. Then refine the grid around the best point, reducing the step size each time.
_COARSE_STEP = 0.05
_GRID_REFINEMENTS = 5
_REFINEMENT_FACTOR = 3


def _variance_responses(shocks: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """For each beta, compute the decayed sum of past shocks for each day and one day ahead.

    The variance, relative to its long-run level, is one plus alpha times this sum. Recursive
    doubling evaluates the recurrence in log2(days) vectorized steps.
    """
    sums = np.tile(np.concatenate([[0.0], shocks]), (len(betas), 1))
    decay, lag = betas[:, None], 1
    while lag < len(shocks):
        sums[:, lag:] += decay * sums[:, :-lag]
        decay = np.where(decay > 1e-20, decay * decay, 0)
        lag = lag * 2
    return sums


def _grid_search(
    sq_residuals: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the best feasible alpha and beta, with their log-likelihood and next-day variance.

    The residuals must be scaled to unit variance.
    """
    alphas = alphas[alphas >= 0]
    betas = betas[(betas >= 0) & (betas <= MAX_PERSISTENCE)]
    alpha_idx, beta_idx = np.nonzero(alphas[:, None] + betas <= MAX_PERSISTENCE)
    variances = (
        1
        + alphas[alpha_idx, None]
        * _variance_responses(sq_residuals - 1, betas)[beta_idx]
    )
    fitted_variances = variances[:, :-1]
    log_liks = -0.5 * (np.log(fitted_variances) + sq_residuals / fitted_variances).sum(
        axis=1
    )
    best = log_liks.argmax()
    return (
        alphas[alpha_idx[best]],
        betas[beta_idx[best]],
        log_liks[best],
        variances[best, -1],
    )


def fit_garch(returns: np.ndarray) -> dict[str, float]:
    """Fit GARCH(1,1) by maximum likelihood to one return series, ordered oldest first."""
    sq_residuals = (returns - returns.mean()) ** 2
    sample_variance = sq_residuals.mean()
    sq_residuals /= sample_variance
    grid = np.arange(0, 1, _COARSE_STEP)
    alpha, beta, log_lik, variance = _grid_search(sq_residuals, grid, grid)
    for iteration in range(1, _GRID_REFINEMENTS + 1):
        offsets = (
            np.arange(-_REFINEMENT_FACTOR, _REFINEMENT_FACTOR + 1)
            * _COARSE_STEP
            / _REFINEMENT_FACTOR**iteration
        )
        alpha, beta, log_lik, variance = _grid_search(
            sq_residuals, alpha + offsets, beta + offsets
        )
    return {
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": log_lik - 0.5 * len(returns) * np.log(sample_variance),
        "next_volatility": np.sqrt(variance * sample_variance),
    }


def garch_volatility(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Return each ticker's fitted GARCH parameters and next-day volatility forecast."""

    @arrow_udf(
        "alpha double, beta double, log_likelihood double, next_volatility double"
    )
    def fit(histories: pa.Array) -> pa.Array:
        return pa.array(
            [fit_garch(np.asarray(history.values)) for history in histories]
        )

    fitted = collect_return_series(returns, min_returns).withColumn(
        "fit", fit("returns")
    )
    return fitted.selectExpr("ticker", "bigint(size(returns)) AS return_count", "fit.*")
