"""Pairs of tracked players who are repeatedly on the same ranked team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.fetches import get_latest_fetches
from matchlake.functions.arithmetic import percent
from matchlake.operators.joins import Lookup, lookup_join, union_by_name
from matchlake.operators.ranking import top_n_per_key
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules, is_ranked
from matchlake.sources.workspace import materialize

# A team has five players, but dirty ids can inflate that. Teams above this limit are oversized.
MAX_TEAM_SIZE = 10

_TEAM_KEYS = ["matchId", "teamId"]
_PAIR_KEYS = ["puuid_a", "puuid_b"]


def duo_win_rates(
    bronze: DataFrame, min_games: int = 2, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return games, wins and win rate for pairs with at least ``min_games`` ranked games together.

    Only teams within ``MAX_TEAM_SIZE`` are self-joined directly. Oversized teams, such as rows that
    share a placeholder match id, are still counted exactly but use prefix filtering to limit the
    number of pairs generated.
    """
    members = materialize(
        get_latest_fetches(bronze, ["queueId", "teamId", "win"])
        .filter(is_ranked(rules) & F.col("teamId").isNotNull())
        .selectExpr(*_TEAM_KEYS, "puuid", "coalesce(win, false) AS win")
    )
    team_sizes = members.groupBy(*_TEAM_KEYS).agg(F.count("*").alias("size"))
    oversized = Lookup.of(team_sizes.filter(F.col("size") > MAX_TEAM_SIZE))
    if oversized.count:
        regular_games = _pair_games_in_regular_teams(
            oversized.join_to(members, _TEAM_KEYS, "left_anti")
        )
        pair_games = _add_oversized_team_games(
            regular_games, oversized.join_to(members, _TEAM_KEYS), min_games
        )
    else:
        pair_games = _pair_games_in_regular_teams(members)
    duos = _sum_by_pair(pair_games).filter(F.col("games") >= min_games)
    return duos.withColumn("win_rate", percent("wins", "games"))


def _pair_games_in_regular_teams(members: DataFrame) -> DataFrame:
    """Self-join teammates into pairs. Teams must be within ``MAX_TEAM_SIZE`` to bound fan-out."""
    teammates = _alias_join_side(members, "a").join(
        _alias_join_side(members, "b").hint("merge"), _TEAM_KEYS
    )
    return _to_game_counts(teammates.filter("puuid_a < puuid_b"))


def _add_oversized_team_games(
    regular_games: DataFrame, oversized_members: DataFrame, min_games: int
) -> DataFrame:
    """Add games from oversized teams using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    A player's ``min_games - 1`` largest oversized teams form their suffix. The smallest of
    ``min_games`` shared teams is in neither player's suffix, so candidate generation can skip the
    suffixes without missing a qualifying pair. Suffix games are then looked up for candidates only.
    """
    largest_first = [F.desc("size"), *_TEAM_KEYS]
    suffix = materialize(
        top_n_per_key(
            oversized_members, ["puuid"], largest_first, min_games - 1, "rank"
        )
    )
    prefix = materialize(
        oversized_members.join(suffix, ["puuid", *_TEAM_KEYS], "left_anti")
    )

    prefix_pairs = lookup_join(
        _alias_join_side(prefix, "a"), _alias_join_side(prefix, "b"), _TEAM_KEYS
    ).filter("puuid_a < puuid_b")
    candidates = materialize(
        _sum_by_pair(regular_games.unionByName(_to_game_counts(prefix_pairs)))
    )

    def get_suffix_games(
        side: str, partner_side: str, partner_teams: DataFrame
    ) -> DataFrame:
        probes = lookup_join(
            candidates.select(*_PAIR_KEYS),
            _alias_join_side(suffix, side),
            [f"puuid_{side}"],
        )
        shared_teams = lookup_join(
            probes,
            _alias_join_side(partner_teams, partner_side),
            [f"puuid_{partner_side}", *_TEAM_KEYS],
        )
        return _to_game_counts(shared_teams)

    return union_by_name(
        [
            candidates,
            get_suffix_games("a", "b", oversized_members),
            get_suffix_games("b", "a", prefix),
        ]
    )


def _alias_join_side(members: DataFrame, side: str) -> DataFrame:
    return members.selectExpr(
        *_TEAM_KEYS, f"puuid AS puuid_{side}", f"win AS win_{side}"
    )


def _to_game_counts(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        *_PAIR_KEYS, "1L AS games", "bigint(win_a AND win_b) AS wins"
    )


def _sum_by_pair(games: DataFrame) -> DataFrame:
    return games.groupBy(*_PAIR_KEYS).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )
