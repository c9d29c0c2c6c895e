"""Individual steps of the bronze job, for tracing row lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from matchlake.bronze.accounts import resolve_profiles
from matchlake.bronze.ingest import (
    MATCH_COLUMNS,
    extract_player_records,
    parse_matches,
    get_requested_matches,
)
from matchlake.bronze.matches import get_latest_documents, explode_participants
from matchlake.operators import casting
from matchlake.operators.joins import lookup_join
from matchlake.schemas import NESTED_FIELDS, prune_participant_schema, make_struct
from matchlake.sources.inputs import Inputs


def player_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each resolved account's listed matches to their latest valid responses."""
    inputs = Inputs(spark, data_dir)
    documents = get_latest_documents(inputs.match_responses, prune_participant_schema())
    joined = lookup_join(
        _get_requested_matches(inputs),
        documents.select("matchId", "response_id"),
        ["matchId"],
    )
    return joined.select("puuid", "matchId", "response_id")


def participant_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the player's own participant record for each match in their match list."""
    inputs = Inputs(spark, data_dir)
    participant = F.from_json(
        "participant", prune_participant_schema("championName", "lane", "win")
    )
    records = extract_player_records(
        _get_requested_matches(inputs), parse_matches(inputs.match_responses)
    )
    return records.select("puuid", "matchId", "seat", F.inline(F.array(participant)))


def attach_match_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match id, start time, queue and fetch time attached to each player record."""
    inputs = Inputs(spark, data_dir)
    records = extract_player_records(
        _get_requested_matches(inputs), parse_matches(inputs.match_responses)
    )
    return records.select("puuid", "seat", *MATCH_COLUMNS)


def nested_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each participant's nested fields to JSON strings, regardless of their schema."""
    variant_schema = make_struct(**dict.fromkeys(NESTED_FIELDS, VariantType()))
    documents = get_latest_documents(
        Inputs(spark, data_dir).match_responses, variant_schema
    )
    participants = explode_participants(documents).select(
        "matchId", "seat", "participant.*"
    )
    return casting.nested_to_json(participants, NESTED_FIELDS)


def _get_requested_matches(inputs: Inputs) -> DataFrame:
    players = resolve_profiles(inputs.roster, inputs.account_responses)
    return get_requested_matches(players, inputs.matchlist_responses)
