"""Parse match documents and extract their participants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchlake.bronze.responses import (
    MATCH_SUMMARY_SPEC,
    RECENCY_COLUMNS,
    ResponseSpec,
    build_match_spec,
    validate_responses,
    filter_valid_responses,
)
from matchlake.operators.ranking import latest_per_key
from matchlake.schemas import STATS, STRING, prune_participant_schema

PARTICIPANT_FIELDS = ("puuid", "teamId", "championName", "lane", "win", *STATS)


def parse_match_documents(
    match_responses: DataFrame, participant_type: DataType
) -> DataFrame:
    """Parse valid match responses and expand their ``info`` fields into columns."""
    documents = filter_valid_responses(
        match_responses, build_match_spec(participant_type)
    )
    return documents.selectExpr("matchId", *RECENCY_COLUMNS, "document.info.*")


def get_latest_documents(
    match_responses: DataFrame, participant_type: DataType
) -> DataFrame:
    """Return each match's latest valid document, pruned to ``participant_type`` pre-shuffle."""
    return latest_per_key(
        parse_match_documents(match_responses, participant_type),
        ["matchId"],
        RECENCY_COLUMNS,
    )


def get_latest_bodies(match_responses: DataFrame) -> DataFrame:
    """Return the raw ``body`` of each match's latest valid response."""
    bodies = validate_responses(match_responses, MATCH_SUMMARY_SPEC).filter(
        "document IS NOT NULL"
    )
    latest = latest_per_key(
        bodies.select("matchId", *RECENCY_COLUMNS, "body"), ["matchId"], RECENCY_COLUMNS
    )
    return latest.drop(*RECENCY_COLUMNS)


def validate_matches(
    match_responses: DataFrame, spec: ResponseSpec = MATCH_SUMMARY_SPEC
) -> DataFrame:
    """Validate all match responses. Only invalid ones keep their body, for the quarantine table."""
    validated_matches = validate_responses(match_responses, spec)
    return validated_matches.withColumn(
        "body", F.expr("if(document IS NULL, body, NULL)")
    )


def get_match_details(validated_matches: DataFrame) -> DataFrame:
    """Summarize each match's latest valid document from the output of ``validate_matches``."""
    summaries = validated_matches.filter("document IS NOT NULL").selectExpr(
        "matchId",
        *RECENCY_COLUMNS,
        "document.info.gameCreation",
        "document.info.queueId",
        "document.info.gameDuration",
        "size(document.info.participants) AS participants",
    )
    latest = latest_per_key(
        summaries, ["matchId"], RECENCY_COLUMNS, usable_responses=F.count("*")
    )
    return latest.drop("fetched_at")


def explode_participants(documents: DataFrame) -> DataFrame:
    """Explode ``participants`` into ``participant`` and its 1-based position, ``seat``."""
    exploded = documents.selectExpr(
        "*", "posexplode(participants) AS (seat, participant)"
    )
    return exploded.withColumn("seat", F.col("seat") + 1).drop("participants")


def seats(
    match_responses: DataFrame, fields: Sequence[str] = PARTICIPANT_FIELDS
) -> DataFrame:
    """Return one row per participant in each match's latest document, parsing only ``fields``."""
    documents = get_latest_documents(match_responses, prune_participant_schema(*fields))
    return explode_participants(documents).selectExpr(
        "matchId", "seat", "gameCreation", "queueId", "participant.*"
    )


def extract_participant_records(match_responses: DataFrame) -> DataFrame:
    """Return each participant of every valid response as a JSON ``record``, with ``fetched_at``."""
    documents = parse_match_documents(match_responses, STRING)
    records = documents.selectExpr("fetched_at", "explode(participants) AS record")
    return records.filter("record IS NOT NULL")
