"""Bootstrap confidence intervals for each player's KDA.

The bootstrap runs on aggregates, so a player's individual games are never collected. Spark sums the
games into a few buckets per player, by magnitude of takedowns and deaths. Each resample then draws
a game count per bucket and uses a normal approximation for the bucket's totals, which is reasonable
because a bucket has no outliers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import kda_ratio
from matchlake.gold.figures import terms

# With this many resamples, each bound's Monte Carlo error is about 2% of the interval width.
_NUM_RESAMPLES = 1000

# A bucket's resampled game count is Poisson up to this bucket size, and normal above it.
_SMALL_SAMPLE_GAMES = 40

_NUM_RANDOM_SETS = 16
_PLAYER_BATCH_SIZE = 32

_TOTALS = ("games", "takedowns", "total_deaths")


def kda_intervals(
    games: DataFrame, min_games: int = 30, level: float = 0.95
) -> DataFrame:
    """Return KDA and a deterministic bootstrap interval per player with at least ``min_games``."""

    @F.arrow_udf("array<double>")
    def compute_bounds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = _BootstrapSampler()
        for batch in batches:
            offsets = range(0, len(batch), _PLAYER_BATCH_SIZE)
            bounds = [
                sampler.intervals(batch.slice(k, _PLAYER_BATCH_SIZE), level)
                for k in offsets
            ]
            yield pa.ListArray.from_arrays(
                2 * np.arange(len(batch) + 1), np.vstack(bounds).ravel()
            )

    # Decimal sums are exact, so they do not depend on row order.
    takedowns, deaths = (
        F.col(name).cast("decimal(11)") for name in ("takedowns", "total_deaths")
    )
    moments = [*_TOTALS, takedowns * takedowns, takedowns * deaths, deaths * deaths]
    totals = [F.sum(name).alias(name) for name in _TOTALS]
    return (
        games.withColumns(terms())
        .groupBy(
            "puuid", _magnitude_bucket("takedowns"), _magnitude_bucket("total_deaths")
        )
        .agg(
            *totals,
            F.array(*(F.sum(term).cast("double") for term in moments)).alias("moments")
        )
        .groupBy("puuid")
        .agg(*totals, F.sort_array(F.collect_list("moments")).alias("classes"))
        .filter(F.col("games") >= min_games)
        .withColumns(
            {
                "kda": kda_ratio("takedowns", "total_deaths"),
                "ends": compute_bounds("classes"),
            }
        )
        .selectExpr(
            "puuid", "games", "kda", "ends[0] AS kda_low", "ends[1] AS kda_high"
        )
    )


def _magnitude_bucket(col_name: str) -> Column:
    """Assign one of 23 signed magnitude buckets: 0 for 0, 1 for 1 to 7, 2 for 8 to 63, etc."""
    return F.sign(col_name) * F.length(F.conv(F.abs(col_name), 10, 8))


class _BootstrapSampler:
    """Reuses the same random draws for all players, so one's bounds never depend on the others."""

    def __init__(self):
        rng = np.random.default_rng(0)
        sizes = np.arange(_SMALL_SAMPLE_GAMES + 1)[:, None, None]
        self._few = rng.poisson(
            sizes, (_SMALL_SAMPLE_GAMES + 1, _NUM_RANDOM_SETS, _NUM_RESAMPLES)
        )
        self._many = rng.standard_normal((_NUM_RANDOM_SETS, _NUM_RESAMPLES))
        self._shared_luck, self._own_luck = rng.standard_normal((2, _NUM_RESAMPLES))

    def intervals(self, player_buckets: pa.ListArray, level: float) -> np.ndarray:
        """Return each player's percentile interval of resampled KDAs at confidence ``level``."""
        bucket_counts = player_buckets.value_lengths().to_numpy()
        bucket_idx = np.arange(bucket_counts.max())
        moments = np.zeros((len(player_buckets), len(bucket_idx), 6))
        moments[bucket_idx < bucket_counts[:, None]] = (
            player_buckets.flatten().flatten().to_numpy().reshape(-1, 6)
        )
        games, takedowns, deaths, takedown_squares, cross_products, death_squares = (
            moments.T
        )
        scatter = [
            takedown_squares - takedowns**2 / games.clip(1),
            cross_products - takedowns * deaths / games.clip(1),
            death_squares - deaths**2 / games.clip(1),
        ]
        per_game = np.array([games, takedowns, deaths, *scatter]) / games.clip(1)

        sizes = games.T[..., None]
        set_idx = bucket_idx % _NUM_RANDOM_SETS
        poisson_counts = self._few[
            games.T.clip(0, _SMALL_SAMPLE_GAMES).astype(int), set_idx
        ]
        sampled_counts = np.where(
            sizes > _SMALL_SAMPLE_GAMES,
            sizes + np.sqrt(sizes) * self._many[set_idx],
            poisson_counts,
        )
        sampled_games, *sums = (per_game.transpose(2, 0, 1) @ sampled_counts).transpose(
            1, 0, 2
        )
        # Buckets are sampled independently, then rescaled to the player's game count.
        takedowns, deaths, takedown_variance, covariance, death_variance = (
            sums * sizes.sum(axis=1) / sampled_games.clip(1)
        )

        death_std = np.sqrt(death_variance.clip(0))
        correlated_scale = covariance / np.where(death_std, death_std, np.inf)
        residual_std = np.sqrt((takedown_variance - correlated_scale**2).clip(0))
        deaths = np.rint(deaths + death_std * self._shared_luck)
        takedowns = (
            takedowns
            + correlated_scale * self._shared_luck
            + residual_std * self._own_luck
        )
        kdas = np.sort(np.rint(takedowns) / np.where(deaths, deaths, 1))
        tail_idx = round((1 - level) / 2 * (_NUM_RESAMPLES - 1))
        return kdas[:, [tail_idx, -1 - tail_idx]]
