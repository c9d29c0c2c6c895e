"""Entry points that run network analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.bronze.accounts import get_most_requested_account
from matchlake.bronze.matches import seats
from matchlake.network import crawl, duos, ratings, teammates
from matchlake.sources.inputs import Inputs


def duo_win_rates(spark: SparkSession, data_dir: str, min_games: int = 2) -> DataFrame:
    """Return win rates for pairs of tracked players who played ranked games together."""
    return duos.duo_win_rates(Inputs(spark, data_dir).bronze, min_games)


def premade_groups(
    spark: SparkSession, data_dir: str, min_games: int = teammates.PREMADE_GAMES
) -> DataFrame:
    """Return connected groups of players who regularly queue together."""
    return teammates.premade_groups(duo_win_rates(spark, data_dir, min_games))


def teammate_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank centrality in the ranked teammate graph."""
    return teammates.teammate_influence(duo_win_rates(spark, data_dir))


def teammate_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of ranked teammates without merging those linked by a shared account."""
    return teammates.teammate_communities(duo_win_rates(spark, data_dir))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a skill rating for every participant in the fetched ranked matches."""
    responses = Inputs(spark, data_dir).match_responses
    return ratings.player_ratings(seats(responses, ratings.RATING_FIELDS))


def snowball_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate players to track by crawling match lists from the most requested account."""
    inputs = Inputs(spark, data_dir)
    seed = get_most_requested_account(inputs.roster, inputs.account_responses)
    return crawl.snowball_crawl(
        seed, inputs.matchlist_responses, inputs.match_responses
    )
