"""Streaming jobs over a directory of input tables.

Each job runs one trigger and returns its table's current rows. Pass the same ``lake`` again to
resume from the checkpoint and process only new files; if omitted, a new scratch lake is used.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import PLAYER_KPIS, STATS
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.streaming import calls, games, layers


def streaming_profile_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert each account's profile from its latest response, regardless of arrival order."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return layers.stream_profiles(lake, inputs.account_responses).read()


def streaming_bronze_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest new match documents into bronze for all players with a stored profile."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    bronze = layers.stream_bronze(
        lake, inputs.match_responses, Inputs(spark, data_dir).profiles
    )
    metadata_columns = [
        "response_id",
        "seat",
        "puuid",
        "matchId",
        "gameCreation",
        "queueId",
    ]
    return bronze.read().select(
        *metadata_columns, "championName", "lane", "win", *STATS
    )


def streaming_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the silver table incrementally from new bronze files."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return layers.stream_silver(lake, inputs.bronze).read()


def streaming_new_games(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Emit each player's games exactly once, even if they are fetched repeatedly or late."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return games.stream_new_games(lake, inputs.bronze)


def streaming_player_kpis(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update each player's KPIs and five-game deltas from new bronze rows."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return (
        games.stream_player_kpis(lake, inputs.bronze).read().select(*PLAYER_KPIS.names)
    )


def streaming_champion_daily(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update each champion's daily games, wins, kills and deaths from new bronze rows."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return games.stream_champion_days(lake, inputs.bronze).read()


def streaming_play_sessions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Sessionize each player's games, extending and merging sessions as new games arrive."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return games.stream_play_sessions(lake, inputs.bronze).read()


def streaming_call_health(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count rate-limit errors, auth failures and timeouts per endpoint in sliding ten-minute windows."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return calls.stream_call_health(lake, inputs.logs).read()


def streaming_fetch_lag(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the lag between listing and fetching each match, for lags of up to ten minutes."""
    inputs, lake = _setup_inputs_and_lake(spark, data_dir, lake)
    return calls.stream_fetch_lag(
        lake, inputs.matchlist_responses, inputs.match_responses
    )


def _setup_inputs_and_lake(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> tuple[Inputs, Lake]:
    return Inputs(spark, data_dir, streaming=True), lake or Lake.scratch(
        spark, "stream"
    )
