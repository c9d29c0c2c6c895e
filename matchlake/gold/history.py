"""Reports that depend on the order of each player's games.

They use ``Sequences`` to avoid skew by splitting a very active account's history across many tasks.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.clock import HOUR_MS
from matchlake.gold.figures import (
    RECENCY_COLUMNS,
    RECENT_GAMES,
    metric_columns,
    metrics_with_deltas,
    newest_first,
    oldest_first,
    terms,
    total_aggregates,
)
from matchlake.operators.ranking import top_n_per_key
from matchlake.operators.sequences import Sequences

# Maximum gap between the start times of consecutive games in the same session.
SESSION_GAP_MS = 2 * HOUR_MS


def build_player_histories(games: DataFrame, sort_order: list[Column]) -> Sequences:
    """Sequence each player's games by ``sort_order``, keeping only the columns the metrics need."""
    return Sequences.of(games.select("puuid", *RECENCY_COLUMNS), ["puuid"], sort_order)


def moving_sum(column: Column, start: int, end: int) -> Callable[[WindowSpec], Column]:
    """Build a rolling sum over row offsets ``start`` to ``end`` for ``Sequences.looking_back``."""
    return lambda window: F.sum(column).over(window.rowsBetween(start, end))


def get_latest_games(games: DataFrame, limit: int = RECENT_GAMES) -> DataFrame:
    """Return a preview of each player's latest ``limit`` games."""
    sort_order = [*newest_first(), "championName", "lane"]
    return top_n_per_key(games, ["puuid"], sort_order, limit, "recency_rank").select(
        "puuid", "recency_rank", "fecha_local", "championName", "lane", "win", "kda"
    )


def rank_by_recency(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Rank each player's games, newest first, and flag those in the baseline."""
    numbered_games = (
        build_player_histories(games, newest_first()).numbered("recency_rank").rows
    )
    in_baseline = (F.col("recency_rank") > recent_games).alias("in_baseline")
    return numbered_games.select("puuid", "recency_rank", *RECENCY_COLUMNS, in_baseline)


def kpi_history(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Compute each player's metrics, deltas and recent wins as of the end of each game."""
    recent_totals = {
        f"recent_{name}": moving_sum(expr, 1 - recent_games, 0)
        for name, expr in terms().items()
    }
    return (
        build_player_histories(games, oldest_first())
        .looking_back(recent_games, **recent_totals)
        .running_sums(**terms())
        .rows.select(
            "puuid",
            F.col("games").alias("game_number"),
            "gameCreation",
            *metrics_with_deltas(),
            F.col("recent_wins").cast("int"),
        )
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Compute each player's streak count, longest streaks and current streak (negative for losses).

    Uses gaps-and-islands grouping: games in a streak share the same result and the same number of
    later games with the opposite result.
    """
    streaks = (
        build_player_histories(games, newest_first())
        .running_sums(place=F.lit(1), wins=F.col("win").cast("int"))
        .rows.groupBy("puuid", "win", F.expr("if(win, place - wins, wins)"))
        .agg(F.expr("sum(if(win, 1, -1)) AS balance"), F.min("place").alias("place"))
    )
    return streaks.groupBy("puuid").agg(
        F.count("*").alias("streaks"),
        F.expr("greatest(max(balance), 0) AS longest_wins"),
        F.expr("greatest(-min(balance), 0) AS longest_losses"),
        F.min_by("balance", "place").alias("current_streak"),
    )


def session_fatigue(
    games: DataFrame, places: int = 5, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate each player's results by game position within a session, capped at ``places``.

    Later games are grouped into the last position, so only a bounded lookback is needed.
    """

    def get_session_position(window: WindowSpec) -> Column:
        start_times = (
            F.lag("gameCreation", offset).over(window) for offset in range(places)
        )
        gaps = (
            F.try_subtract(later, earlier) for later, earlier in pairwise(start_times)
        )
        candidate_positions = (
            F.when(gap.isNull() | (gap > gap_ms), position)
            for position, gap in enumerate(gaps, start=1)
        )
        return F.coalesce(*candidate_positions, F.lit(places))

    return (
        build_player_histories(games, oldest_first())
        .looking_back(places, game_in_session=get_session_position)
        .rows.groupBy("puuid", "game_in_session")
        .agg(*total_aggregates())
        .select("puuid", "game_in_session", "games", *metric_columns())
        .drop("vision")
    )
