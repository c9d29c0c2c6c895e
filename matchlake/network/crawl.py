"""Discover more players to track by breadth-first search over match lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.matches import seats
from matchlake.bronze.responses import MATCHLIST_SPEC, filter_valid_responses
from matchlake.operators.joins import Lookup, SkewedSide
from matchlake.schemas import BOT_PUUID
from matchlake.sources.workspace import materialize, run_concurrently

# Checkpoint the visited players at this interval to keep query plans short.
_HOPS_PER_CHECKPOINT = 8


def snowball_crawl(
    seeds: DataFrame, matchlist_responses: DataFrame, match_responses: DataFrame
) -> DataFrame:
    """Return every player reachable from ``seeds``, with the minimum number of ``hops``.

    One hop goes from a player to the participants of any match ever seen in their match lists. The
    breadth-first search traverses the player-match graph, so it never generates player pairs.
    ``has_list`` is false if a player's match list is missing; fetching it could extend the search.
    """
    is_player = F.col("puuid") != BOT_PUUID
    matchlists = filter_valid_responses(matchlist_responses, MATCHLIST_SPEC)
    # explode_outer keeps one row, with a null matchId, for an empty list.
    entries = matchlists.select(
        "puuid", F.explode_outer("document").alias("matchId")
    ).distinct()
    participants = (
        seats(match_responses, ["puuid"]).filter(is_player).select("matchId", "puuid")
    )
    player_matches, match_players, frontier = run_concurrently(
        seeds.sparkSession,
        lambda: materialize(entries),
        lambda: materialize(participants),
        lambda: Lookup.of(seeds.filter(is_player).select("puuid").distinct()),
    )

    by_player = SkewedSide(player_matches, ["puuid"])
    by_match = SkewedSide(match_players, ["matchId"])
    hops = 0
    visited = frontier.rows.withColumn("hops", F.lit(hops))
    while frontier.count:
        hops += 1
        matches = Lookup.of(
            by_player.join(frontier, "left_semi").select("matchId").distinct()
        )
        neighbours = by_match.join(matches, "left_semi").select("puuid").distinct()
        frontier = Lookup.of(neighbours.join(visited, "puuid", "left_anti"))
        visited = visited.unionByName(frontier.rows.withColumn("hops", F.lit(hops)))
        if hops % _HOPS_PER_CHECKPOINT == 0:
            visited = materialize(visited)

    players_with_list = (
        player_matches.select("puuid").distinct().withColumn("has_list", F.lit(True))
    )
    return visited.join(players_with_list, "puuid", "left").fillna({"has_list": False})
