"""Approximate nearest-neighbour search over champion pools, without an all-pairs comparison.

Players are sorted by their top champions, which puts similar pools close together, and are compared
only within fixed-size blocks. This is repeated with different champion weights, so that near ties
are broken both ways. The cost is linear in the number of players, even when many of them have the
same pool.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.gold.champions import compute_champion_totals
from matchlake.operators.matrices import SparseRows
from matchlake.operators.ranking import top_n_per_key
from matchlake.operators.sequences import Sequences
from matchlake.sources.workspace import get_shuffle_partitions

_NUM_TOP_CHAMPIONS = 5


def similar_players(
    games: DataFrame,
    neighbours: int = 5,
    min_games: int = 20,
    orderings: int = 6,
    stretch: int = 128,
) -> DataFrame:
    """Return approximate nearest neighbours for each player with at least ``min_games``.

    Scores are exact cosine similarities of games per champion. More sort passes (``orderings``)
    or a larger block size (``stretch``) improve recall.
    """
    entry = F.struct(F.xxhash64("championName").alias("champion"), "games")
    pools = (
        compute_champion_totals(games)
        .groupBy("puuid")
        .agg(
            F.sum("games").alias("games"),
            F.sort_array(F.collect_list(entry)).alias("pool"),
        )
        .filter(F.col("games") >= min_games)
        .withColumn("ordering", F.explode(F.lit(list(range(orderings)))))
        .withColumn("favourites", _top_champions())
    )
    candidates = (
        Sequences.of(
            pools, ["ordering"], ["favourites", F.xxhash64("puuid", "ordering")]
        )
        .numbered("position")
        .rows.selectExpr(
            "ordering",
            f"(position - 1) div {stretch} AS stretch",
            "puuid",
            "pool.champion AS slots",
            "pool.games AS amounts",
        )
        # The data is small but compute-heavy, so fix the partition count to prevent coalescing.
        .repartition(get_shuffle_partitions(games.sparkSession), "ordering", "stretch")
        .groupBy("ordering", "stretch")
        .applyInArrow(
            lambda players: _find_nearest_neighbours(players, neighbours),
            "puuid string, neighbour string, similarity double",
        )
        .repartition("puuid")
        .groupBy("puuid", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    order_by = [F.desc("similarity"), "neighbour"]
    top_neighbours = top_n_per_key(candidates, ["puuid"], order_by, neighbours, "place")
    return top_neighbours.select("puuid", "place", "neighbour", "similarity")


def _top_champions() -> Column:
    """Return the pool's top champions, after scaling each game count by a factor from 1/2 to 2.

    The factor depends on the champion and the ordering, but not on the player.
    """

    def apply_weight(entry: Column) -> Column:
        factor = F.pow(2.0, F.xxhash64(entry["champion"], "ordering") / 2.0**63)
        return F.struct(
            (entry["games"] * factor).alias("weight"), entry["champion"].alias("id")
        )

    return F.slice(
        F.sort_array(F.transform("pool", apply_weight), asc=False),
        1,
        _NUM_TOP_CHAMPIONS,
    )["id"]


def _find_nearest_neighbours(players: pa.Table, neighbours: int) -> pa.Table:
    """Return each player's nearest neighbours by cosine similarity within one block."""
    (batch,) = players.sort_by("puuid").combine_chunks().to_batches()
    pools = SparseRows.of(batch)
    champions, column_idx = np.unique(pools.slot, return_inverse=True)
    counts = replace(pools, slot=column_idx).dense(len(champions))

    dot_products = counts @ counts.T
    similarities = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    np.fill_diagonal(similarities, -1)
    top_k_idx = np.argsort(-similarities, axis=1, kind="stable")[
        :, : min(neighbours, pools.count - 1)
    ]
    player_idx = np.repeat(np.arange(pools.count), top_k_idx.shape[1])
    neighbour_idx = top_k_idx.ravel()
    return pa.table(
        {
            "puuid": batch["puuid"].take(player_idx),
            "neighbour": batch["puuid"].take(neighbour_idx),
            "similarity": similarities[player_idx, neighbour_idx],
        }
    )
