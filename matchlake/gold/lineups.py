"""Reports that need full line-ups, including participants not stored in bronze.

The input is ``bronze.matches.seats``. All participants in a match come from one document, which
bounds the size of each per-match group. The input is already partitioned by match, so grouping
within a match needs no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import percent
from matchlake.schemas import BOT_PUUID
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules, is_ranked

LANES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM")
TEAMS = (100, 200)

MATCHUP_FIELDS = ("teamId", "championName", "lane", "win")
CONTRIBUTION_FIELDS = (
    "puuid",
    "teamId",
    "kills",
    "assists",
    "totalDamageDealtToChampions",
    "goldEarned",
)


def filter_ranked_participants(
    participants: DataFrame, id_col: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return ranked-game participants with a non-null ``id_col`` and result.

    A match is kept only if both teams have at least one such participant.
    """
    match_window = Window.partitionBy("matchId")
    has_both_teams = F.min("teamId").over(match_window) != F.max("teamId").over(
        match_window
    )
    return (
        participants.filter(is_ranked(rules) & F.col("teamId").isin(*TEAMS))
        .dropna(subset=[id_col, "win"])
        .withColumn("has_both_teams", has_both_teams)
        .filter("has_both_teams")
        .select("matchId", "teamId", id_col, "win")
    )


def champion_matchups(
    participants: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the matchup count and win rate per lane, champion and opponent in ranked games."""
    laners = (
        participants.filter(is_ranked(rules) & F.col("lane").isin(*LANES))
        .dropna(subset=["teamId", "championName"])
        .groupBy("matchId", "lane", "teamId", "championName")
        .agg(F.count("*").alias("seats"), F.count_if("win").alias("wins"))
    )
    match_lanes = laners.groupBy("matchId", "lane").agg(
        F.collect_list(F.struct("teamId", "championName", "seats", "wins")).alias(
            "laners"
        )
    )
    matchup_count = F.expr("sum(own.seats * rival.seats)")
    return (
        match_lanes.selectExpr("lane", "laners", "explode(laners) AS own")
        .withColumn(
            "rival",
            F.expr("explode(filter(laners, other -> other.teamId != own.teamId))"),
        )
        .groupBy(
            "lane", "own.championName", F.col("rival.championName").alias("opponent")
        )
        .agg(
            matchup_count.alias("meetings"),
            percent(F.expr("sum(own.wins * rival.seats)"), matchup_count).alias(
                "win_rate"
            ),
        )
    )


def compute_team_contribution(
    participants: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute kill participation, damage share and gold share per human player in ranked games."""
    participant_stats = participants.filter(
        is_ranked(rules) & F.col("teamId").isNotNull()
    ).selectExpr(
        "matchId",
        "teamId",
        "puuid",
        "coalesce(double(kills), 0) AS kills",
        "coalesce(double(assists), 0) AS assists",
        "coalesce(double(totalDamageDealtToChampions), 0) AS damage",
        "coalesce(double(goldEarned), 0) AS gold",
    )
    team_window = Window.partitionBy("matchId", "teamId")
    team_totals = {
        f"team_{name}": F.sum(name).over(team_window)
        for name in ("kills", "damage", "gold")
    }
    return (
        participant_stats.withColumns(team_totals)
        .filter(F.col("puuid") != BOT_PUUID)
        .groupBy("puuid")
        .agg(
            F.count("*").alias("games"),
            F.expr(
                "try_divide(sum(kills + assists), sum(team_kills)) AS kill_participation"
            ),
            F.expr("try_divide(sum(damage), sum(team_damage)) AS damage_share"),
            F.expr("try_divide(sum(gold), sum(team_gold)) AS gold_share"),
        )
    )
