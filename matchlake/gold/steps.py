"""Standalone queries for the gold job's individual metrics and intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.gold import champions, history, kpis
from matchlake.silver.queries import ranked_games


def wins_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver games that were won."""
    return ranked_games(spark, data_dir).filter("win")


def skip_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline for the deltas: each player's games excluding the latest five."""
    games = history.rank_by_recency(ranked_games(spark, data_dir))
    return games.filter("in_baseline").drop("in_baseline")


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win rate as a percentage."""
    return kpis.compute_player_metrics(ranked_games(spark, data_dir)).select(
        "puuid", "win_rate"
    )


def overall_kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's KDA (kills and assists per death) over all their games."""
    return kpis.compute_player_metrics(ranked_games(spark, data_dir)).select(
        "puuid", "kda"
    )


def mean_vision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean vision score."""
    return kpis.compute_player_metrics(ranked_games(spark, data_dir)).select(
        "puuid", "vision"
    )


def win_rate_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win rate change due to their latest five games, in percentage points."""
    return kpis.player_kpis(ranked_games(spark, data_dir)).select(
        "puuid", "win_rate_delta"
    )


def kda_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's KDA change due to their latest five games."""
    return kpis.player_kpis(ranked_games(spark, data_dir)).select("puuid", "kda_delta")


def vision_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean vision score change due to their latest five games."""
    return kpis.player_kpis(ranked_games(spark, data_dir)).select(
        "puuid", "vision_delta"
    )


def champion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals used to compute each player's champion pool."""
    return champions.compute_champion_totals(ranked_games(spark, data_dir))


def champion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's champion pool without the rank column."""
    return champions.compute_champion_ratios(ranked_games(spark, data_dir))


def pool_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion pools sorted for export: by player, then game count descending."""
    return champion_ratios(spark, data_dir).orderBy(
        "puuid", F.desc("games"), "championName"
    )


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted champion pools with dashboard column labels."""
    return champions.with_display_labels(pool_by_games(spark, data_dir))


def pool_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, label, length and colour values for each player's champion bar chart."""
    chart_data = champions.pool_shares(champion_ratios(spark, data_dir))
    return chart_data.select(
        "puuid", "bar_position", "championName", "games", "win_rate"
    )
