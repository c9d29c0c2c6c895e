"""Gold queries over a directory of input tables. Queries that write use a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.bronze.fetches import Cutoffs, iter_incremental_batches
from matchlake.bronze.matches import seats
from matchlake.gold import (
    breakdowns,
    champions,
    form,
    history,
    kpis,
    lineups,
    loadouts,
    report,
)
from matchlake.schemas import PLAYER_KPIS
from matchlake.silver import loading
from matchlake.silver.queries import LOAD_CUTOFFS, ranked_games
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.sources.workspace import run_concurrently


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all report tables from the silver table and return a summary of every known player."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "gold_report")
    run_concurrently(
        spark,
        lambda: loading.rebuild(lake, inputs.bronze),
        lambda: lake.profiles.write(inputs.profiles),
    )
    return report.analyse(lake)


def incremental_gold(
    spark: SparkSession, data_dir: str, cuts: Cutoffs = LOAD_CUTOFFS
) -> DataFrame:
    """Maintain a KPI table over incremental loads, refreshing only the players affected by each."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "incremental_gold")
    for batch_number, batch in enumerate(iter_incremental_batches(bronze, cuts), 1):
        loading.load(lake, batch, number=batch_number)
        form.refresh_kpis(lake)
    return form.get_kpi_table(lake).read().select(*PLAYER_KPIS.names, "refreshed_in")


def player_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win rate, KDA and vision, with deltas due to their latest five games."""
    return kpis.player_kpis(ranked_games(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three dashboard cards, formatted for display."""
    return kpis.kpi_cards(player_kpis(spark, data_dir))


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ladder rank and metric percentiles of each player with at least ten games."""
    return kpis.player_percentiles(ranked_games(spark, data_dir))


def champion_pool(
    spark: SparkSession, data_dir: str, display_labels: bool = False
) -> DataFrame:
    """Rank each player's champions, most played first, optionally with dashboard column labels."""
    pool = champions.champion_pool(ranked_games(spark, data_dir))
    return champions.with_display_labels(pool) if display_labels else pool


def pool_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the champion bar chart and treemap."""
    return champions.pool_shares(
        champions.compute_champion_ratios(ranked_games(spark, data_dir))
    )


def champion_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by win rate for each champion."""
    return champions.champion_leaderboard(ranked_games(spark, data_dir))


def pool_versus_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's results on a champion with those of all other players."""
    return champions.pool_versus_field(ranked_games(spark, data_dir))


def weekly_champion_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly pick share and win rate trends for each champion."""
    return champions.weekly_champion_trends(ranked_games(spark, data_dir))


def sort_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's games, newest first, and flag those in the baseline."""
    return history.rank_by_recency(ranked_games(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest five games as a preview of the silver table."""
    return history.get_latest_games(ranked_games(spark, data_dir))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's dashboard KPIs as of the end of each game."""
    return history.kpi_history(ranked_games(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest win and loss streaks and their current streak."""
    return history.win_streaks(ranked_games(spark, data_dir))


def session_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's results by game position within a session."""
    return history.session_fatigue(ranked_games(spark, data_dir))


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's metrics per lane, with their main lane flagged."""
    return breakdowns.lane_performance(ranked_games(spark, data_dir))


def local_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ranked games played and won by hour of the week, in local time."""
    return breakdowns.local_hour_performance(ranked_games(spark, data_dir))


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a metrics cube over champion, lane and month for dashboard lookups."""
    return breakdowns.performance_cube(ranked_games(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort still playing ranked games in each later week."""
    return breakdowns.player_retention(ranked_games(spark, data_dir))


def item_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage rate and win rate per champion and item."""
    return loadouts.item_win_rates(ranked_games(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets that occur in at least 1% of games, with their win rates."""
    return loadouts.frequent_item_sets(ranked_games(spark, data_dir))


def challenge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's challenge metrics, parsed from the JSON strings in bronze."""
    return loadouts.challenge_stats(Inputs(spark, data_dir).bronze)


def perk_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's win rates by perk style, parsed from the JSON strings in bronze."""
    return loadouts.perk_win_rates(Inputs(spark, data_dir).bronze)


def champion_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's matchup count and win rate against each lane opponent."""
    responses = Inputs(spark, data_dir).match_responses
    return lineups.champion_matchups(seats(responses, lineups.MATCHUP_FIELDS))


def team_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's kill participation and share of team damage and gold."""
    responses = Inputs(spark, data_dir).match_responses
    return lineups.compute_team_contribution(
        seats(responses, lineups.CONTRIBUTION_FIELDS)
    )
