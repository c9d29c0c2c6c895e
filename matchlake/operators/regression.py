"""Logistic regression using Newton's method, with one distributed pass over the data per iteration.

Newton's method converges to machine precision in about six passes, whereas MLlib's gradient-based
solver needs dozens to get close. On a large table these passes dominate the cost.
"""

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import logistic, weighted_sum
from matchlake.functions.columns import ColumnOrName, as_column
from matchlake.operators.matrices import SparseRows, sum_over_batches
from matchlake.sources.workspace import materialize_with

# Features from this index on use a diagonal approximation, which bounds the size of the Hessian.
# The optimum is the same but takes more iterations, so put the most common features first.
DENSE_SLOTS = 512

# Number of previous steps that L-BFGS uses to correct the diagonal approximation, when it applies.
_LBFGS_HISTORY_SIZE = 10
_MAX_STEPS = 200
# The fit has converged once a step's predicted reduction in total loss falls below this.
_MIN_IMPROVEMENT = 1e-11
# Approximate relative precision of the total loss.
_LOSS_TOLERANCE = 1e-12


def fit_weights(train_df: DataFrame, penalties: Sequence[float]) -> np.ndarray:
    """Return the weights that minimise the total log loss plus ``sum(penalties * weights ** 2)``.

    ``train_df`` is scanned once per iteration. It holds sparse features as arrays of distinct
    indices (``slots``) and values (``amounts``), plus ``successes`` and ``trials`` counts. Raises
    ``ArithmeticError`` if the fit does not converge.
    """
    penalties = np.asarray(penalties, dtype=float)
    num_features = len(penalties)
    num_dense = min(num_features, DENSE_SLOTS)
    end_offsets = np.cumsum([1, num_features, num_features, num_dense**2])
    history = deque(maxlen=_LBFGS_HISTORY_SIZE if num_dense < num_features else 0)
    weights, step, gradient = np.zeros((3, num_features))
    best_loss = np.inf
    for _ in range(_MAX_STEPS):
        new_weights = weights + step
        sums = sum_over_batches(
            train_df,
            partial(_compute_derivatives, new_weights, num_dense),
            end_offsets[-1],
        )
        (loss,), new_gradient, curvature, hessian = np.split(sums, end_offsets[:-1])
        loss += penalties @ new_weights**2
        new_gradient += 2 * penalties * new_weights
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step = step / 2
            continue
        if step.any():
            history.append((step, new_gradient - gradient))
        weights = new_weights
        gradient = new_gradient
        best_loss = loss
        solve = partial(
            _solve, curvature + 2 * penalties, hessian.reshape(num_dense, num_dense)
        )
        step = -_solve_with_bfgs_updates(solve, list(history), gradient)
        if -gradient @ step < _MIN_IMPROVEMENT:
            return weights + step
    raise ArithmeticError(f"The fit has not converged after {_MAX_STEPS} steps")


def fit_probability(
    train_df: DataFrame,
    features: Sequence[ColumnOrName],
    successes: ColumnOrName,
    trials: ColumnOrName,
    penalty: float,
) -> Column:
    """Fit a model with an intercept and return its probability as an expression over ``features``.

    ``penalty`` is the L2 regularization strength and does not apply to the intercept. The
    expression is null if the training data has no successes or no failures.
    """
    feature_cols = [
        F.lit(1.0),
        *(as_column(feature).cast("double") for feature in features),
    ]
    materialized_df, metrics = materialize_with(
        train_df.select(
            F.array(*feature_cols).alias("amounts"),
            as_column(successes).cast("double").alias("successes"),
            as_column(trials).cast("double").alias("trials"),
        ),
        is_mixed=F.expr("sum(successes) > 0 AND sum(successes) < sum(trials)"),
    )
    if not metrics["is_mixed"]:
        return F.lit(None).cast("double")
    indexed_df = materialized_df.withColumn(
        "slots", F.lit(list(range(len(feature_cols))))
    )
    weights = fit_weights(indexed_df, [0, *(penalty for _ in features)])
    return logistic(weighted_sum(weights, feature_cols))


def _compute_derivatives(
    weights: np.ndarray, dense: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Return a batch's loss, gradient, Hessian diagonal and dense Hessian block as one vector."""
    features = SparseRows.of(batch)
    successes = batch["successes"].to_numpy()
    trials = batch["trials"].to_numpy()
    log_odds = np.bincount(
        features.row, features.amount * weights[features.slot], features.count
    )
    failure_loss = np.logaddexp(0, log_odds)
    success_loss = np.logaddexp(0, -log_odds)
    residual = trials * np.exp(-success_loss) - successes
    variance = trials * np.exp(-success_loss - failure_loss)
    dense_features = features.dense(dense)
    return np.concatenate(
        [
            [successes @ success_loss + (trials - successes) @ failure_loss],
            np.bincount(
                features.slot, features.amount * residual[features.row], len(weights)
            ),
            np.bincount(
                features.slot, features.amount**2 * variance[features.row], len(weights)
            ),
            ((dense_features.T * variance) @ dense_features).ravel(),
        ]
    )


def _solve(
    curvature: np.ndarray, hessian: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Apply the inverse Hessian to ``vector``, with diagonal scaling for scale invariance."""
    scale = np.sqrt(np.where(curvature > 0, curvature, 1))
    solution = vector / scale
    num_dense = len(hessian)
    scaled_hessian = hessian / np.outer(scale[:num_dense], scale[:num_dense])
    np.fill_diagonal(scaled_hessian, 1)
    solution[:num_dense] = np.linalg.lstsq(scaled_hessian, solution[:num_dense])[0]
    return solution / scale


def _solve_with_bfgs_updates(
    solve: Callable[[np.ndarray], np.ndarray],
    history: list[tuple[np.ndarray, np.ndarray]],
    vector: np.ndarray,
) -> np.ndarray:
    """Apply ``solve`` with a BFGS update for each (step, gradient change) pair in ``history``."""
    if not history:
        return solve(vector)
    *older_history, (step, gradient_delta) = history
    alpha = step @ vector / (step @ gradient_delta)
    solution = _solve_with_bfgs_updates(
        solve, older_history, vector - alpha * gradient_delta
    )
    return (
        solution + (alpha - gradient_delta @ solution / (step @ gradient_delta)) * step
    )
