"""Player ratings adjusted for the strength of teammates and opponents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.gold.lineups import TEAMS, filter_ranked_participants
from matchlake.operators.graphs import STEPS_PER_CHECKPOINT
from matchlake.operators.joins import Lookup, SkewedSide
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules
from matchlake.sources.workspace import materialize

RATING_FIELDS = ("puuid", "teamId", "win")

START_RATING = 1500.0
# A rating lead of this many points corresponds to 10:1 odds of winning.
RATING_SCALE = 400
# Updates are damped as if each player had this many extra games with the expected outcome.
PRIOR_GAMES = 10


def player_ratings(
    participants: DataFrame, steps: int = 10, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute Elo-style ratings, with one batch update over all ranked games per step.

    A player's rating rises when their teams won more often than the mean team ratings predicted.
    """
    # Every step sorts by match, which is much faster on a numeric surrogate key than on matchId.
    match_key = F.min("seat_number").over(Window.partitionBy("matchId"))
    player_games = materialize(
        filter_ranked_participants(participants, "puuid", rules)
        .withColumn("seat_number", F.monotonically_increasing_id())
        .select(match_key.alias("match"), "teamId", "puuid", "win")
    )
    game_count = F.count("*").alias("games")
    initial_ratings = Lookup.of(
        player_games.groupBy("puuid").agg(
            game_count, F.lit(START_RATING).alias("rating")
        )
    )
    # Broadcasting the ratings preserves partitioning, so all steps can reuse one shuffle by match.
    by_player = SkewedSide(
        player_games.repartition("match") if initial_ratings.is_small else player_games,
        ["puuid"],
    )

    residual = F.col("win").cast("double") - _win_probability()
    updated_rating = F.max("rating") + RATING_SCALE * F.sum("surprise") / (
        F.count("*") + PRIOR_GAMES
    )
    ratings = initial_ratings.rows
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            ratings = materialize(ratings)
        ratings = (
            by_player.join(initial_ratings.same_size(ratings))
            .withColumn("surprise", residual)
            .groupBy("puuid")
            .agg(game_count, updated_rating.alias("rating"))
        )
    return ratings


def _win_probability() -> Column:
    """Return a participant's win probability from the mean ``rating`` of each team in the match."""
    team = F.col("teamId")
    match_window = Window.partitionBy("match")
    first_mean, second_mean = (
        F.avg(F.when(team == team_id, F.col("rating"))).over(match_window)
        for team_id in TEAMS
    )
    rating_deficit = (second_mean - first_mean) * F.when(team == TEAMS[0], 1).otherwise(
        -1
    )
    return 1 / (1 + F.pow(10.0, rating_deficit / RATING_SCALE))
