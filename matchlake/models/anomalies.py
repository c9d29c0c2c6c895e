"""Outlier detection on game stats."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import varies, weighted_sum
from matchlake.schemas import STATS
from matchlake.sources.workspace import materialize

# A correlation matrix with a smaller eigenvalue is numerically singular in double precision.
_SINGULARITY_TOLERANCE = 1e-12


def unusual_games(games: DataFrame, threshold: float = 30) -> DataFrame:
    """Return games whose stats have a squared Mahalanobis distance (``score``) above ``threshold``.

    The result is empty if the covariance matrix is singular.
    """
    id_cols = ["puuid", "gameCreation", "championName"]
    game_stats = materialize(games.select(*id_cols, *STATS))
    means, covariance = _compute_moments(game_stats)
    whitening_matrix = _compute_whitening_matrix(covariance)
    if whitening_matrix is None:
        score = F.lit(None).cast("double")
    else:
        centred_stats = [F.col(stat) - mean for stat, mean in zip(STATS, means)]
        score = sum(
            weighted_sum(weights, centred_stats) ** 2 for weights in whitening_matrix
        )
    return game_stats.select(*id_cols, score.alias("score")).filter(
        F.col("score") > threshold
    )


def _compute_moments(game_stats: DataFrame) -> tuple[list[float], np.ndarray]:
    """Return the means and sample covariance. The covariance is all zero if any stat is constant."""
    pairs = combinations_with_replacement(STATS, 2)
    means, has_variance, upper_triangle = game_stats.agg(
        F.array(*map(F.avg, STATS)),
        F.array(*map(varies, STATS)),
        F.array(*(F.covar_samp(*pair) for pair in pairs)),
    ).first()
    covariance = np.zeros((len(STATS), len(STATS)))
    if all(has_variance):
        rows, columns = np.triu_indices(len(STATS))
        covariance[rows, columns] = covariance[columns, rows] = upper_triangle
    return means, covariance


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the matrix that whitens centred stats, or ``None`` if ``covariance`` is singular."""
    stddevs = np.sqrt(covariance.diagonal())
    if not stddevs.all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
