"""Live tables updated incrementally from the bronze stream.

The streaming queries only deduplicate, with state keyed by the full game record so that a highly
active player is spread across all partitions. Each batch of new games is then aggregated and merged
with the stored rows for the affected keys only. ``changed_since`` returns the rows a batch changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import local_time
from matchlake.gold.champions import filter_known_champions
from matchlake.gold.figures import RECENCY_COLUMNS
from matchlake.gold.form import PLAYER_FORM_SCHEMA, update_form
from matchlake.gold.history import SESSION_GAP_MS
from matchlake.operators.sequences import Sequences
from matchlake.schemas import DATE, LONG, STRING, make_struct
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules, select_typed_games
from matchlake.sources.lake import Lake
from matchlake.sources.merges import KeyedTable
from matchlake.sources.table import LoadResult, Progress
from matchlake.sources.workspace import materialize
from matchlake.streaming.repeats import deduplicate_stream
from matchlake.streaming.trigger import append_available_rows, run_trigger

_GAME_KEYS = ["puuid", "matchId", "gameCreation"]

_CHAMPION_DAY_FIELDS = {"local_date": DATE, "championName": STRING}
_DAILY_TOTALS = {
    "games": "1L",
    "wins": "bigint(win)",
    "total_kills": "bigint(kills)",
    "total_deaths": "bigint(deaths)",
}
_CHAMPION_DAYS_SCHEMA = make_struct(
    **_CHAMPION_DAY_FIELDS, **dict.fromkeys(_DAILY_TOTALS, LONG)
)
_SESSIONS_SCHEMA = make_struct(
    puuid=STRING, first_game=LONG, last_game=LONG, games=LONG
)


def stream_new_games(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Append each player's game to the output exactly once, in the trigger where it first appears."""
    return append_available_rows(
        lake, "new_games", deduplicate_stream(bronze.select(*_GAME_KEYS))
    )


def stream_player_kpis(
    lake: Lake, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> KeyedTable:
    """Update each player's KPIs. Late-arriving games are included and ordered by start time."""
    player_kpis = KeyedTable(
        lake.table("live/player_kpis", PLAYER_FORM_SCHEMA), ["puuid"]
    )

    def upsert_kpis(games: DataFrame, progress: Progress) -> LoadResult:
        return player_kpis.upsert(
            update_form(player_kpis.read(only=games.select("puuid")), games), progress
        )

    games = deduplicate_stream(select_typed_games(bronze, rules)).select(
        "puuid", *RECENCY_COLUMNS
    )
    run_trigger(lake, "player_kpis", games, (player_kpis.table, upsert_kpis))
    return player_kpis


def stream_champion_days(
    lake: Lake, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> KeyedTable:
    """Update each champion's daily totals. Late-arriving games count toward the day they started."""
    daily_totals = KeyedTable(
        lake.table("live/champion_days", _CHAMPION_DAYS_SCHEMA),
        list(_CHAMPION_DAY_FIELDS),
    )
    games = deduplicate_stream(
        select_typed_games(filter_known_champions(bronze), rules)
    ).select(
        local_time("gameCreation", rules.zone).cast("date").alias("local_date"),
        "championName",
        *(F.expr(expression).alias(name) for name, expression in _DAILY_TOTALS.items()),
    )
    run_trigger(lake, "champion_days", games, (daily_totals.table, daily_totals.add))
    return daily_totals


def stream_play_sessions(
    lake: Lake, bronze: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> KeyedTable:
    """Update each player's sessions. A late game can extend a session backward or merge two."""
    table = lake.table("live/play_sessions", _SESSIONS_SCHEMA)
    sessions = KeyedTable(table, ["puuid", "first_game"])

    def upsert_sessions(games: DataFrame, progress: Progress) -> LoadResult:
        stored_sessions = sessions.read(only=games.select("puuid"))
        changes = materialize(_session_changes(stored_sessions, games, gap_ms))
        return sessions.upsert(changes.filter("games > 0"), progress, dropping=changes)

    games = deduplicate_stream(bronze.select(*_GAME_KEYS)).drop("matchId")
    run_trigger(lake, "play_sessions", games, (table, upsert_sessions))
    return sessions


def _session_changes(
    stored_sessions: DataFrame, games: DataFrame, gap_ms: int
) -> DataFrame:
    """Merge new games into stored sessions as zero-length intervals and return the changed rows."""
    new_intervals = games.groupBy(
        "puuid", F.col("gameCreation").alias("first_game")
    ).agg(
        F.max("gameCreation").alias("last_game"),
        F.count("*").alias("games"),
        F.lit(True).alias("is_new"),
    )
    intervals = new_intervals.unionByName(
        stored_sessions.withColumn("is_new", F.lit(False))
    )
    idle_ms = F.try_subtract("first_game", "played_until")
    is_session_start = idle_ms.isNull() | (idle_ms > gap_ms)
    sessionized = (
        Sequences.of(intervals, ["puuid"], ["first_game", "is_new"])
        .greatest_before(played_until="last_game")
        .running_sums(session=is_session_start.cast("int"))
        .rows
    )
    # A stored session merged into an earlier one also gets its own group, which becomes a tombstone.
    is_merged = ~F.col("is_new") & ~is_session_start
    group_keys = F.when(is_merged, F.array(F.lit(None), "first_game")).otherwise(
        F.array(F.lit(None))
    )
    is_tombstone = F.col("withdrawn").isNotNull()
    return (
        sessionized.withColumn("withdrawn", F.explode(group_keys))
        .groupBy("puuid", "session", "withdrawn")
        .agg(
            F.min("first_game").alias("first_game"),
            F.max("last_game").alias("last_game"),
            F.when(is_tombstone, 0).otherwise(F.sum("games")).alias("games"),
            (is_tombstone | F.bool_or("is_new")).alias("has_changed"),
        )
        .filter("has_changed")
        .select(*_SESSIONS_SCHEMA.names)
    )
