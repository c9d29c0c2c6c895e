"""Approximate queries over input tables. Reusable summaries are written to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.bronze.match_lists import PLAYER_MATCH_KEY, get_latest_listed_matches
from matchlake.estimates import intervals, neighbours, sketches
from matchlake.operators import bloom
from matchlake.silver.queries import ranked_games
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake


def approx_champion_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players per champion and queue."""
    return sketches.champion_players(Inputs(spark, data_dir).bronze)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 28-day active players from one stored HyperLogLog sketch per day."""
    sketch_table = Lake.scratch(spark, "approx_active_players").table(
        "summaries/daily_players"
    )
    sketch_table.write(sketches.daily_sketches(Inputs(spark, data_dir).bronze))
    return sketches.active_players(sketch_table.read())


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each stat per champion."""
    return sketches.stat_quantiles(ranked_games(spark, data_dir))


def approx_popular_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent complete item builds and estimate the game count of each."""
    return sketches.popular_builds(ranked_games(spark, data_dir))


def approx_stored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which listed matches are definitely new, using a stored Bloom filter of bronze keys."""
    inputs = Inputs(spark, data_dir)
    bloom_table = Lake.scratch(spark, "approx_stored_matches").table(
        "summaries/stored_matches"
    )
    bloom_table.write(bloom.build_bloom_filter(inputs.bronze, PLAYER_MATCH_KEY))
    listed_matches = get_latest_listed_matches(inputs.matchlist_responses)
    return bloom.might_contain(
        bloom_table.read(), listed_matches, PLAYER_MATCH_KEY, "maybe_stored"
    )


def approx_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five players with similar champion pools for each player with at least 20 games."""
    return neighbours.similar_players(ranked_games(spark, data_dir))


def approx_kda_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDA with a 95% confidence interval for each player with at least 30 games."""
    return intervals.kda_intervals(ranked_games(spark, data_dir))
