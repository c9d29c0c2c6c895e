"""Non-dashboard reports, computed from a lake's tables and written back to the same lake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from matchlake.bronze import quality
from matchlake.estimates import intervals, neighbours, sketches
from matchlake.gold import breakdowns, champions, history, kpis, loadouts
from matchlake.models import anomalies, outcomes, playstyles, recommendations, takeovers
from matchlake.models.champions import expected_damage
from matchlake.network import teammates
from matchlake.network.duos import duo_win_rates
from matchlake.silver import audit, cleaning
from matchlake.sources.lake import Lake

Step = Callable[[DataFrame], DataFrame]

# Maps each report name to its source layer and the transformations to apply, in order.
REPORTS: dict[str, tuple[str, list[Step]]] = {
    "bronze_column_profile": ("bronze", [quality.column_profile]),
    "game_corrections": ("bronze", [quality.corrections]),
    "cleaning_funnel": ("bronze", [cleaning.cleaning_funnel]),
    "late_arrivals": ("bronze", [audit.late_arrivals]),
    "challenge_stats": ("bronze", [loadouts.challenge_stats]),
    "perk_win_rates": ("bronze", [loadouts.perk_win_rates]),
    "duo_win_rates": ("bronze", [duo_win_rates]),
    "premade_groups": (
        "bronze",
        [
            partial(duo_win_rates, min_games=teammates.PREMADE_GAMES),
            teammates.premade_groups,
        ],
    ),
    "teammate_influence": ("bronze", [duo_win_rates, teammates.teammate_influence]),
    "teammate_communities": ("bronze", [duo_win_rates, teammates.teammate_communities]),
    "approx_champion_players": ("bronze", [sketches.champion_players]),
    "approx_active_players": (
        "bronze",
        [sketches.daily_sketches, sketches.active_players],
    ),
    "kpi_history": ("silver", [history.kpi_history]),
    "win_streaks": ("silver", [history.win_streaks]),
    "session_fatigue": ("silver", [history.session_fatigue]),
    "player_percentiles": ("silver", [kpis.player_percentiles]),
    "lane_performance": ("silver", [breakdowns.lane_performance]),
    "local_hour_performance": ("silver", [breakdowns.local_hour_performance]),
    "performance_cube": ("silver", [breakdowns.performance_cube]),
    "player_retention": ("silver", [breakdowns.player_retention]),
    "champion_leaderboard": ("silver", [champions.champion_leaderboard]),
    "pool_versus_field": ("silver", [champions.pool_versus_field]),
    "weekly_champion_trends": ("silver", [champions.weekly_champion_trends]),
    "item_win_rates": ("silver", [loadouts.item_win_rates]),
    "frequent_item_sets": ("silver", [loadouts.frequent_item_sets]),
    "approx_stat_quantiles": ("silver", [sketches.stat_quantiles]),
    "approx_popular_builds": ("silver", [sketches.popular_builds]),
    "approx_similar_players": ("silver", [neighbours.similar_players]),
    "approx_kda_intervals": ("silver", [intervals.kda_intervals]),
    "expected_damage": ("silver", [expected_damage]),
    "next_game_model": ("silver", [outcomes.next_game_model]),
    "playstyle_clusters": ("silver", [playstyles.playstyle_clusters]),
    "champion_recommendations": ("silver", [recommendations.champion_recommendations]),
    "unusual_games": ("silver", [anomalies.unusual_games]),
    "suspicious_accounts": ("silver", [takeovers.suspicious_accounts]),
}


def publish_report(lake: Lake, name: str) -> DataFrame:
    """Recompute a report from current data, overwrite ``reports/<name>`` and read it back."""
    layer, transforms = REPORTS[name]
    df = {"bronze": lake.bronze, "silver": lake.silver}[layer].read()
    for transform in transforms:
        df = transform(df)
    table = lake.table(f"reports/{name}")
    table.write(df)
    return table.read()
