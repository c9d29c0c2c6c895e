"""Player KPIs as numeric metrics, dashboard cards and percentile ranks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import two_decimals
from matchlake.gold.figures import (
    RECENT_GAMES,
    metric_columns,
    metrics_with_deltas,
    newest_first,
    total_aggregates,
)
from matchlake.operators.joins import lookup_join
from matchlake.operators.ranking import top_n_per_key
from matchlake.operators.sequences import Sequences
from matchlake.sources.workspace import materialize_with

# Dashboard cards in display order, as (label, metric, unit).
CARDS = (
    ("Winrate Promedio", "win_rate", "%"),
    ("KDA Promedio", "kda", ""),
    ("Vision Score Promedio", "vision", ""),
)


def compute_player_metrics(games: DataFrame) -> DataFrame:
    """Compute each player's game count, win rate, KDA and mean vision score."""
    return (
        games.groupBy("puuid")
        .agg(*total_aggregates())
        .select("puuid", "games", *metric_columns())
    )


def player_kpis(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Return ``compute_player_metrics`` plus each metric's change due to the latest games.

    The baseline is the overall totals minus the recent totals, which avoids a full sort: each
    partition shuffles one row of totals and at most ``recent_games`` games per player.
    """
    overall_totals = games.groupBy("puuid").agg(*total_aggregates())
    latest_games = top_n_per_key(
        games, ["puuid"], newest_first(), recent_games, "recency_rank"
    )
    recent_totals = latest_games.groupBy("puuid").agg(*total_aggregates("recent_"))
    return overall_totals.join(recent_totals, "puuid").select(
        "puuid", "games", *metrics_with_deltas()
    )


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Build three labelled cards per player, each with its metric and delta formatted as text."""
    cards = [
        F.struct(
            F.lit(position).alias("card"),
            F.lit(label).alias("label"),
            F.concat(two_decimals(metric), F.lit(unit)).alias("value_text"),
            F.concat(two_decimals(f"{metric}_delta"), F.lit(unit)).alias("delta_text"),
        )
        for position, (label, metric, unit) in enumerate(CARDS, start=1)
    ]
    return kpis.select("puuid", F.inline(F.array(*cards)))


def player_percentiles(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute ladder rank and metric percentiles for players with at least ``min_games`` games.

    A percentile is the percentage of other eligible players with a strictly lower score.
    """
    metric_names = ["win_rate", "kda", "vision"]
    eligible_players = compute_player_metrics(games).filter(F.col("games") >= min_games)
    scores = eligible_players.unpivot(
        ["puuid", "games"], metric_names, "figure", "score"
    )
    # Sort by ascending score. For win rate, this is the reverse of the ladder order.
    sorted_scores = Sequences.of(
        scores, ["figure"], ["score", "games", F.desc("puuid")]
    )
    ranked_scores, stats = materialize_with(
        sorted_scores.numbered("place").rows, players=F.max("place")
    )
    player_count = stats["players"] or 0

    lower_counts = ranked_scores.groupBy("figure", "score").agg(
        (F.min("place") - 1).alias("below")
    )
    percentile = 100 * F.col("below") / max(player_count - 1, 1)

    def pivot_metric(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("figure") == name, value))

    return (
        lookup_join(ranked_scores, lower_counts, ["figure", "score"])
        .groupBy("puuid")
        .agg(
            pivot_metric("win_rate", player_count + 1 - F.col("place")).alias(
                "ladder_rank"
            ),
            *(
                pivot_metric(name, percentile).alias(f"{name}_percentile")
                for name in metric_names
            ),
        )
    )
