"""Parse players' recent match lists and find matches that still need to be fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.responses import (
    MATCH_SUMMARY_SPEC,
    MATCHLIST_SPEC,
    RECENCY_COLUMNS,
    validate_responses,
    filter_valid_responses,
)
from matchlake.operators.joins import Lookup
from matchlake.operators.ranking import latest_per_key

PLAYER_MATCH_KEY = ["puuid", "matchId"]

# Maximum number of matches the API lists per player.
LIST_LENGTH = 20


def get_latest_listed_matches(matchlist_responses: DataFrame) -> DataFrame:
    """Return the match ids in each player's latest valid list, with a 1-based ``list_position``."""
    latest_lists = latest_per_key(
        filter_valid_responses(matchlist_responses, MATCHLIST_SPEC),
        ["puuid"],
        RECENCY_COLUMNS,
    )
    return (
        latest_lists.selectExpr("puuid", "posexplode(document) AS (offset, matchId)")
        .filter("matchId IS NOT NULL")
        .selectExpr("puuid", "offset + 1 AS list_position", "matchId")
    )


def get_all_listed_matches(matchlist_responses: DataFrame) -> DataFrame:
    """Return the distinct match ids in each valid list, including older lists."""
    return filter_valid_responses(matchlist_responses, MATCHLIST_SPEC).selectExpr(
        "puuid",
        *RECENCY_COLUMNS,
        "explode(array_distinct(array_compact(document))) AS matchId"
    )


def with_stored_flag(listed_matches: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the distinct listed player-match pairs, flagging those in bronze as ``is_stored``."""
    pairs = Lookup.of(listed_matches.select(*PLAYER_MATCH_KEY).distinct())
    stored_pairs = pairs.thin_out(
        bronze.select(*PLAYER_MATCH_KEY), PLAYER_MATCH_KEY
    ).distinct()
    flagged_pairs = pairs.rows.join(
        stored_pairs.withColumn("is_stored", F.lit(True)), PLAYER_MATCH_KEY, "left"
    )
    return flagged_pairs.fillna({"is_stored": False})


def build_fetch_backlog(
    listed_matches: DataFrame, match_responses: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return matches missing from at least one player's history, with their fetch status."""
    missing_pairs = with_stored_flag(listed_matches, bronze).filter("NOT is_stored")
    pending_matches = missing_pairs.groupBy("matchId").agg(
        F.count("*").alias("waiting_players")
    )
    attempt_stats = (
        validate_responses(match_responses, MATCH_SUMMARY_SPEC)
        .groupBy("matchId")
        .agg(
            F.expr("count(document) > 0 AS has_document"),
            F.expr("count_if(document IS NULL) AS failed_tries"),
        )
    )
    backlog = pending_matches.join(attempt_stats, "matchId", "left")
    return backlog.fillna({"has_document": False, "failed_tries": 0})


def find_history_gaps(
    listed_matches: DataFrame, bronze: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Classify each player by the overlap between their match list and stored history.

    A full list with no stored match is a ``gap``: matches may have aged out before being fetched.
    """
    overlap = (
        with_stored_flag(listed_matches, bronze)
        .groupBy("puuid")
        .agg(
            F.count("*").alias("listed_matches"),
            F.count_if("is_stored").alias("stored_matches"),
        )
    )
    tracked_players = (
        bronze.select("puuid").distinct().withColumn("is_tracked", F.lit(True))
    )
    history_state = (
        F.when(F.col("is_tracked").isNull(), "first_load")
        .when(F.col("listed_matches") == F.col("stored_matches"), "current")
        .when(
            (F.col("listed_matches") >= list_length) & (F.col("stored_matches") == 0),
            "gap",
        )
        .otherwise("behind")
    )
    players = overlap.join(tracked_players, "puuid", "left")
    return players.withColumn("history_state", history_state).drop("is_tracked")
