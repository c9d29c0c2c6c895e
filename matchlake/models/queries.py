"""Entry points that run each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.matches import seats
from matchlake.functions.clock import parse_timestamp_ntz
from matchlake.models import (
    anomalies,
    champions,
    outcomes,
    playstyles,
    recommendations,
    takeovers,
)
from matchlake.silver.cleaning import clean
from matchlake.silver.queries import ranked_games
from matchlake.sources.inputs import Inputs

# Default training cutoff, as a local date. Games from this date on are held out for testing.
TRAIN_BEFORE = "2024-05-01"


def win_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Return each held-out game's result and the win probability predicted from its stats."""
    return outcomes.win_model(ranked_games(spark, data_dir), train_before)


def next_game_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's next-game win probability from their past win rates."""
    return outcomes.next_game_model(ranked_games(spark, data_dir))


def lapse_model(
    spark: SparkSession, data_dir: str, today: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict churn for each active player, so API calls can go to those likely to keep playing."""
    return outcomes.lapse_model(ranked_games(spark, data_dir), today)


def champion_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each champion's effect on win odds, controlling for the rest of both line-ups."""
    responses = Inputs(spark, data_dir).match_responses
    return champions.champion_strength(seats(responses, champions.STRENGTH_FIELDS))


def expected_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress damage dealt on gold earned for each champion."""
    return champions.expected_damage(ranked_games(spark, data_dir))


def champion_recommendations(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Recommend three unplayed champions to each player using collaborative filtering."""
    games = ranked_games(spark, data_dir).filter(
        F.col("fecha_local") < parse_timestamp_ntz(train_before)
    )
    return recommendations.champion_recommendations(games)


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with at least ten games into five playstyles."""
    return playstyles.playstyle_clusters(ranked_games(spark, data_dir))


def unusual_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games whose stats are multivariate outliers."""
    return anomalies.unusual_games(ranked_games(spark, data_dir))


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each established account's strongest change point in play, and flag likely takeovers."""
    return takeovers.suspicious_accounts(ranked_games(spark, data_dir))


def watched_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely takeovers of the watched accounts, including when and how their play changed."""
    return takeovers.suspicious_accounts(clean(Inputs(spark, data_dir).watched_games))
