"""Regression models of each champion's effect on win odds and its expected damage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import varies
from matchlake.gold.champions import filter_known_champions
from matchlake.gold.lineups import TEAMS, filter_ranked_participants
from matchlake.operators.joins import Lookup
from matchlake.operators.regression import fit_weights
from matchlake.operators.sequences import Sequences
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules
from matchlake.sources.workspace import materialize

STRENGTH_FIELDS = ("championName", "teamId", "win")


def assign_champion_slots(champions: DataFrame) -> Lookup:
    """Assign each champion a zero-based feature index (``slot``), by descending ``uses``."""
    ranked = Sequences.of(champions, [], [F.desc("uses"), "championName"]).numbered(
        "slot"
    )
    return Lookup.of(ranked.rows.withColumn("slot", F.col("slot") - 1))


def expected_damage(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Fit a least-squares regression of damage on gold per champion, and report its R-squared."""
    damage = "totalDamageDealtToChampions"
    gold = "goldEarned"
    return (
        filter_known_champions(games)
        .groupBy("championName")
        .agg(
            F.count("*").alias("games"),
            F.regr_slope(damage, gold).alias("slope"),
            F.regr_intercept(damage, gold).alias("intercept"),
            F.when(varies(damage) & varies(gold), F.regr_r2(damage, gold)).alias(
                "r_squared"
            ),
            varies(gold).alias("gold_varies"),
        )
        .filter((F.col("games") >= min_games) & F.col("gold_varies"))
        .drop("gold_varies")
    )


def champion_strength(
    participants: DataFrame, penalty: float = 1.0, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each champion's odds ratio for winning, controlling for the others in the match.

    Fits a ridge logistic regression of the match winner on the difference between the line-ups.
    """
    on_first_team = F.col("teamId") == TEAMS[0]
    picks = materialize(
        filter_ranked_participants(participants, "championName", rules)
        .groupBy("matchId", "championName")
        .agg(
            F.count("*").alias("seats"),
            F.sum(F.when(on_first_team, 1).otherwise(-1)).alias("surplus"),
            F.bool_or(on_first_team & F.col("win")).alias("first_team_won"),
        )
    )
    slots = assign_champion_slots(
        picks.groupBy("championName").agg(F.sum("seats").alias("uses"))
    )
    training_df = (
        slots.join_to(picks, ["championName"])
        .groupBy("matchId")
        .agg(
            F.collect_list(F.struct("slot", "surplus")).alias("picks"),
            F.bool_or("first_team_won").cast("double").alias("successes"),
        )
        .selectExpr(
            "picks.slot AS slots",
            "picks.surplus AS amounts",
            "successes",
            "1D AS trials",
        )
    )
    weights = fit_weights(materialize(training_df), np.full(slots.count, penalty))
    odds_ratios = pa.table(
        {"slot": np.arange(slots.count), "odds_factor": np.exp(weights)}
    )
    return slots.rows.join(
        participants.sparkSession.createDataFrame(odds_ratios), "slot"
    ).selectExpr("championName", "uses AS seats", "odds_factor")
