"""Look up a player's dashboard data by handle in the stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.handles import SEPARATOR, split_handle
from matchlake.silver.loading import read_player_games
from matchlake.sources.lake import Lake


@dataclass(frozen=True)
class Dashboard:
    """A player's dashboard tables, sorted for display. All are empty if the player has no games."""

    puuid: str
    cards: DataFrame
    champion_pool: DataFrame
    chart: DataFrame
    games: DataFrame


def get_player_dashboard(lake: Lake, handle: str) -> Dashboard:
    """Return the dashboard for a ``nick#tag`` handle, as of the lake's last analysis run."""
    puuid = find_player(lake.known_players.read(), handle)

    def filter_to_player(df: DataFrame) -> DataFrame:
        return df.filter(F.col("puuid") == puuid).drop("puuid")

    return Dashboard(
        puuid,
        cards=filter_to_player(lake.kpi_cards.read()).orderBy("card"),
        champion_pool=filter_to_player(lake.champion_pool.read()).orderBy("pool_rank"),
        chart=filter_to_player(lake.pool_shares.read()).orderBy("bar_position"),
        games=read_player_games(lake.silver, puuid)
        .drop("puuid")
        .orderBy(F.desc("gameCreation")),
    )


def find_player(known_players: DataFrame, handle: str) -> str:
    """Return the puuid of the player most recently seen with ``handle``.

    Matching is case-insensitive, but an exact-case match takes precedence.
    """
    if SEPARATOR not in handle:
        raise ValueError(f"A handle has the form nick{SEPARATOR}tag, unlike {handle!r}")
    nick, tag = split_handle(F.lit(handle))
    name_col = F.col("gameName")
    tag_col = F.col("tagLine")
    player_row = (
        known_players.filter(
            (F.lower(name_col) == F.lower(nick)) & (F.lower(tag_col) == F.lower(tag))
        )
        .orderBy((name_col != nick) | (tag_col != tag), F.desc("seen_in"), "puuid")
        .first()
    )
    if player_row is None:
        raise LookupError(f"No known player has the handle {handle!r}")
    return player_row["puuid"]
