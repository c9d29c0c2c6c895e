"""Champion usage and performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import percent, round_scaled
from matchlake.functions.clock import week_of
from matchlake.operators.joins import lookup_join
from matchlake.operators.ranking import top_n_per_key
from matchlake.sources.workspace import materialize

# Dashboard column labels for the champion pool.
DISPLAY_LABELS = {
    "games": "Partidas Jugadas",
    "championName": "Campeón",
    "win_rate": "Winrate (%)",
    "kd_ratio": "KDA",
}


def filter_known_champions(games: DataFrame) -> DataFrame:
    """Return the games with a non-null champion name."""
    return games.filter("championName IS NOT NULL")


def compute_champion_totals(games: DataFrame) -> DataFrame:
    """Aggregate games, wins, kills and deaths per player and champion."""
    return (
        filter_known_champions(games)
        .groupBy("puuid", "championName")
        .agg(
            F.count("*").alias("games"),
            F.count_if("win").alias("wins"),
            F.sum("kills").alias("total_kills"),
            F.sum("deaths").alias("total_deaths"),
        )
    )


def compute_champion_ratios(games: DataFrame) -> DataFrame:
    """Compute the rounded win rate and K/D ratio (excluding assists) per player and champion."""
    return compute_champion_totals(games).select(
        "puuid",
        "games",
        "championName",
        round_scaled(percent("wins", "games"), 1).alias("win_rate"),
        round_scaled(F.try_divide("total_kills", "total_deaths"), 2).alias("kd_ratio"),
    )


def champion_pool(games: DataFrame) -> DataFrame:
    """Return ``compute_champion_ratios`` with each player's champions ranked, most played first.

    The window runs after aggregation, so its partitions hold one row per champion regardless of
    the player's game count.
    """
    rank_window = Window.partitionBy("puuid").orderBy(F.desc("games"), "championName")
    return compute_champion_ratios(games).withColumn(
        "pool_rank", F.row_number().over(rank_window)
    )


def with_display_labels(pool: DataFrame) -> DataFrame:
    """Rename the champion pool columns to their dashboard labels. Apply this last."""
    return pool.withColumnsRenamed(DISPLAY_LABELS)


def pool_shares(pool: DataFrame) -> DataFrame:
    """Compute each champion's share of a player's games and bar position, least played first."""
    player_window = Window.partitionBy("puuid")
    return pool.select(
        "puuid",
        "championName",
        "games",
        "win_rate",
        "kd_ratio",
        (F.col("games") / F.sum("games").over(player_window)).alias("share"),
        F.row_number()
        .over(player_window.orderBy("games", "championName"))
        .alias("bar_position"),
    )


def champion_leaderboard(
    games: DataFrame, places: int = 10, min_games: int = 5
) -> DataFrame:
    """Return each champion's top players by win rate, requiring ``min_games`` games on it."""
    candidates = compute_champion_ratios(games).filter(F.col("games") >= min_games)
    rank_order = [F.desc("win_rate"), F.desc("games"), "puuid"]
    return top_n_per_key(
        candidates, ["championName"], rank_order, places, "place"
    ).select("championName", "place", "puuid", "games", "win_rate", "kd_ratio")


def pool_versus_field(games: DataFrame) -> DataFrame:
    """Compare each player's results on a champion with those of all other players.

    The other players' totals are the champion's overall totals minus the player's own.
    """
    player_totals = materialize(
        filter_known_champions(games)
        .groupBy("puuid", "championName")
        .agg(
            F.count("*").alias("games"),
            F.count_if("win").alias("wins"),
            F.sum("totalDamageDealtToChampions").alias("damage"),
        )
    )
    overall_totals = player_totals.groupBy("championName").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("games", "wins", "damage"))
    )
    field_games = F.expr("all_games - games")
    return lookup_join(player_totals, overall_totals, ["championName"]).select(
        "puuid",
        "championName",
        "games",
        percent("wins", "games").alias("win_rate"),
        F.try_divide("damage", "games").alias("mean_damage"),
        field_games.alias("field_games"),
        percent(F.expr("all_wins - wins"), field_games).alias("field_win_rate"),
        F.try_divide(F.expr("all_damage - damage"), field_games).alias(
            "field_mean_damage"
        ),
    )


def weekly_champion_trends(games: DataFrame) -> DataFrame:
    """Compute each champion's weekly pick share and win rate, plus the previous week's win rate."""
    weekly_stats = (
        filter_known_champions(games)
        .groupBy(week_of("fecha_local").alias("week_start"), "championName")
        .agg(
            F.count("*").alias("games"),
            F.count_distinct("puuid").alias("players"),
            percent(F.count_if("win"), F.count("*")).alias("win_rate"),
        )
    )
    week_window = Window.partitionBy("week_start")
    champion_window = Window.partitionBy("championName").orderBy(
        F.unix_date("week_start")
    )
    return weekly_stats.select(
        "week_start",
        "championName",
        "games",
        "players",
        (F.col("games") / F.sum("games").over(week_window)).alias("pick_share"),
        "win_rate",
        F.max("win_rate")
        .over(champion_window.rangeBetween(-7, -7))
        .alias("previous_win_rate"),
    )
