"""Champion recommendations by collaborative filtering on players' champion pools."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.gold.champions import compute_champion_totals
from matchlake.models.champions import assign_champion_slots
from matchlake.operators.matrices import SparseRows, sum_over_batches
from matchlake.sources.workspace import materialize

# Maximum number of latent factors, which limits the model to about a kilobyte per champion.
RANK = 128

_POWER_ITERATIONS = 4
_MAX_CELLS_PER_CHUNK = 1 << 21


def champion_recommendations(
    games: DataFrame, count: int = 3, rank: int = RANK
) -> DataFrame:
    """Recommend the top ``count`` unplayed champions for each player, ranked by score.

    The model predicts the preference for each champion from the rest of a player's pool, using
    closed-form ridge regression (Steck, "Embarrassingly shallow autoencoders", 2019). With up to
    ``rank`` champions it is exact and takes one pass. With more, it uses a low-rank approximation
    from the top ``rank`` latent factors, which still covers every champion.
    """
    play_counts = materialize(
        compute_champion_totals(games).select("puuid", "championName", "games")
    )
    slots = assign_champion_slots(
        play_counts.groupBy("championName").agg(F.count("*").alias("uses"))
    )
    preferences = materialize(
        slots.join_to(play_counts, ["championName"])
        .groupBy("puuid")
        .agg(
            F.collect_list(F.struct("slot", F.log1p("games").alias("liking"))).alias(
                "pool"
            )
        )
        .selectExpr("puuid", "pool.slot AS slots", "pool.liking AS amounts")
    )
    factors = _fit_item_factors(preferences, slots.count, min(slots.count, rank))
    recommendations = preferences.mapInArrow(
        lambda batches: _recommend_batches(batches, factors, count),
        "puuid string, slots array<bigint>",
    )
    ranked_slots = recommendations.selectExpr(
        "puuid", "posexplode(slots) AS (offset, slot)"
    )
    ranked_champions = slots.join_to(ranked_slots, ["slot"])
    return ranked_champions.selectExpr("puuid", "offset + 1 AS place", "championName")


def _fit_item_factors(
    preferences: DataFrame, n_champions: int, rank: int
) -> np.ndarray:
    """Fit one row of latent factors per champion. Their dot products give item-item similarity."""

    def multiply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            products = (
                rows.T @ (rows @ basis)
                for _, rows in _iter_preference_chunks(batch, n_champions)
            )
            return sum(products).ravel()

        return sum_over_batches(preferences, multiply_batch, basis.size).reshape(
            basis.shape
        )

    sketch = np.random.default_rng(0).standard_normal((n_champions, rank))
    for _ in range(1 if rank == n_champions else _POWER_ITERATIONS):
        basis = np.linalg.qr(sketch)[0]
        sketch = multiply_gram_matrix(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    l2_penalty = 2 * eigenvalues.sum() / max(rank, 1)
    return (
        basis @ eigenvectors * np.sqrt(eigenvalues.clip(0) / (eigenvalues + l2_penalty))
    )


def _iter_preference_chunks(
    batch: pa.RecordBatch, n_champions: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of player ids with their dense player-by-champion preference matrix."""
    chunk_size = max(_MAX_CELLS_PER_CHUNK // n_champions, 1)
    for start in range(0, len(batch), chunk_size):
        chunk = batch.slice(start, chunk_size)
        yield chunk["puuid"], SparseRows.of(chunk).dense(n_champions)


def _recommend_batches(
    batches: Iterator[pa.RecordBatch], factors: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    normaliser = 1 - np.sum(factors**2, axis=1)
    for puuids, preferences in (
        chunk
        for batch in batches
        for chunk in _iter_preference_chunks(batch, len(factors))
    ):
        # Round off floating-point noise so ties go to the lower slot, the more popular champion.
        scores = np.where(
            preferences > 0, -np.inf, preferences @ factors @ factors.T / normaliser
        ).round(9)
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        is_unplayed = np.take_along_axis(preferences, top_k, axis=1) == 0
        slots = pa.ListArray.from_arrays(
            np.append(0, is_unplayed.sum(axis=1).cumsum()), top_k[is_unplayed]
        )
        yield pa.record_batch({"puuid": puuids, "slots": slots})
